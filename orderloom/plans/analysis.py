"""Analysis jobs that answer the eight business questions, for an export or for every quarter."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat, explode, lit

from orderloom.operators.frames import literal_frame, union_with_label
from orderloom.plans.layout import BucketedTables, open_layout, write_layout
from orderloom.plans.load import load_warehouse
from orderloom.quality import profile
from orderloom.reporting.business import QUESTIONS, Question
from orderloom.schema import DOUBLE, TABLE_NAMES, Tables
from orderloom.session import run_concurrently
from orderloom.sources.scratch import create_scratch_folder, staged
from orderloom.sources.store import Store
from orderloom.sources.warehouse import list_tables, open_warehouse

log = logging.getLogger(__name__)

ANSWERS_SCHEMA = "question string, row_key string, measure string, value double"
ALL_HISTORY = "all"


def _unpivot_answer(
    answer: DataFrame, question: Question, by: Sequence[str] = ()
) -> DataFrame:
    key = col(question.key) if question.key else lit(None)
    measures = [col(name).cast(DOUBLE) for name in question.measures]
    wide_df = answer.select(*by, key.cast("string").alias("row_key"), *measures)
    return wide_df.unpivot(
        [*by, "row_key"], list(question.measures), "measure", "value"
    )


def compute_answers(tables: Tables) -> DataFrame:
    """Return all eight answers in long format, with one row per question, row key and measure."""
    return union_with_label(
        "question",
        {
            name: _unpivot_answer(question.answer(tables), question)
            for name, question in QUESTIONS.items()
        },
    )


def _with_periods(orders: DataFrame, period: str | None) -> DataFrame:
    """Return one row per bucketed order and period it belongs to. A single quarter scans only three partitions."""
    if period is None:
        quarter = concat(F.year("month"), lit("-Q"), F.quarter("month"))
        return orders.withColumn(
            "period", explode(array_compact(array(lit(ALL_HISTORY), quarter)))
        )
    if period != ALL_HISTORY:
        quarter_match = re.fullmatch(r"(\d{4})-Q([1-4])", period)
        if not quarter_match:
            raise ValueError(
                f"a period is {ALL_HISTORY!r} or a quarter such as '2025-Q1', not {period!r}"
            )
        year = int(quarter_match[1])
        last_month = 3 * int(quarter_match[2])
        orders = orders.filter(
            col("month").between(
                date(year, last_month - 2, 1), date(year, last_month, 1)
            )
        )
    return orders.withColumn("period", lit(period))


def compute_period_answers(
    tables: BucketedTables, period: str | None = None
) -> DataFrame:
    """Return the ``compute_answers`` results for all history and every quarter with orders, or for one ``period``.

    Growth, repeat purchases, thresholds and rankings are computed independently per period. All periods are
    processed together, so the number of table scans does not grow with the number of quarters.
    """
    orders = _with_periods(tables.orders, period)
    answers = {
        name: question.answer(tables.with_orders(orders), by=["period"])
        for name, question in QUESTIONS.items()
    }

    # Periods without sales still need a retention row, with customer counts of zero.
    required_period = literal_frame(
        orders.sparkSession, [(period or ALL_HISTORY,)], "period string"
    )
    periods = orders.select("period").union(required_period).distinct()
    zero_counts = {"repeat_customers": 0, "total_customers": 0}
    answers["customer_retention"] = periods.join(
        answers["customer_retention"], "period", "left"
    ).fillna(zero_counts)

    unpivoted = {
        name: _unpivot_answer(answer, QUESTIONS[name], ["period"])
        for name, answer in answers.items()
    }
    return union_with_label("question", unpivoted).select(
        "period", "question", "row_key", "measure", "value"
    )


def _log_profile(raw: Tables) -> None:
    for table, row_count, duplicate_count in profile.duplicate_counts(raw).collect():
        log.info(
            "%s export: %d rows, of which %d repeat another",
            table,
            row_count,
            duplicate_count,
        )
    log.info(
        "%d accounts belong to %d people",
        *profile.distinct_counts(raw).select("accounts", "people").first(),
    )


def prepare_analysis(raw: Tables, target: str, database: str | None = None) -> Tables:
    """Log an export's profile, load it into ``target``, and return tables optimized for repeated queries.

    The export is parsed once into staging tables. Orders and items are then bucketed once, so that
    queries can join them without a shuffle.
    """
    spark = raw.orders.sparkSession
    staged_tables = Tables.of(
        **dict(
            zip(
                TABLE_NAMES,
                run_concurrently(spark, *(partial(staged, df) for df in raw.values())),
            )
        )
    )
    run_concurrently(
        spark,
        partial(_log_profile, staged_tables),
        partial(load_warehouse, staged_tables, target, database),
    )
    log.info(
        "loaded tables: %s",
        ", ".join(row.table_name for row in list_tables(spark, database).collect()),
    )
    warehouse_tables = open_warehouse(spark, target)
    layout_path = create_scratch_folder(spark, "layout")
    write_layout(warehouse_tables, layout_path)
    return open_layout(Store(spark, layout_path), warehouse_tables)
