"""Customer acquisition, retention and churn. ``orders_fact`` is the output of ``facts.orders_fact``.

A single reseller can place a large share of all orders. To limit skew, windows partitioned by customer
run at daily or monthly grain, which bounds the partition size. Finer grains use a sliced window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
    struct,
    when,
)

from orderloom.functions.numbers import percent
from orderloom.functions.times import (
    day_of,
    days_before,
    days_between,
    calendar_months_between,
    seconds_between,
)
from orderloom.operators.frames import scalar_struct, scalar_aggregate
from orderloom.operators.ordered import SlicedWindow
from orderloom.operators.quantiles import VALUE_COUNT, order_statistics
from orderloom.operators.spans import Span, daily_counts
from orderloom.reporting.facts import filter_dated_orders, filter_known_customers
from orderloom.reporting.kpis import CHURN_DAYS
from orderloom.schema import PERSON_ID, PURCHASED_AT
from orderloom.sources.scratch import checkpoint

_MIN_DAYS_PER_MONTH = 28


def buyer_months(orders_fact: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and first and last purchase times by customer and month."""
    return (
        filter_dated_orders(orders_fact)
        .groupBy(PERSON_ID, "month")
        .agg(
            count("*").alias("orders"),
            F.sum("order_value").alias("revenue"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )


def buyer_totals(orders_fact: DataFrame) -> DataFrame:
    """Aggregate last purchase time, order count and revenue by customer, excluding undated orders."""
    return (
        filter_known_customers(filter_dated_orders(orders_fact))
        .groupBy(PERSON_ID)
        .agg(
            F.max(PURCHASED_AT).alias("last_purchase"),
            count("*").alias("orders"),
            F.sum("order_value").alias("revenue"),
        )
    )


def cohort_retention(orders_fact: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    active = col("active_customers")
    return (
        buyer_months(filter_known_customers(orders_fact))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID)))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            first(active).over(
                Window.partitionBy("cohort_month").orderBy("months_since")
            ),
        )
        .select("cohort_month", "months_since", "cohort_size", active, "revenue")
        .withColumn("retention_pct", percent(active, col("cohort_size")))
    )


def churn_history(orders_fact: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Compute the churn KPI as of the end of each month.

    Only customers with a purchase since the cutoff can be active or too new to be eligible, so each
    customer-month is joined to the next few cutoffs instead of all of them.
    """
    month, cutoff = col("month"), col("cutoff")
    buyers = checkpoint(buyer_months(orders_fact).drop("orders", "revenue"))
    # One row per calendar month, which keeps the broadcast and the final unpartitioned window small.
    cutoffs = buyers.groupBy(month.alias("as_of")).agg(
        days_before(F.max("last_purchase"), churn_days).alias("cutoff")
    )

    customer_window = Window.partitionBy(PERSON_ID).orderBy(month)
    month_offsets = sequence(lit(0), lit(math.ceil(churn_days / _MIN_DAYS_PER_MONTH)))
    buyers_with_cutoffs = (
        filter_known_customers(buyers)
        .withColumns(
            {
                "debut": lag(month).over(customer_window).isNull(),
                "returns": lead(month).over(customer_window),
            }
        )
        .withColumn("ahead", explode(month_offsets))
        .withColumn("as_of", add_months(month, "ahead"))
        .join(broadcast(cutoffs), "as_of")
    )
    is_first_month = col("debut")
    is_latest_month = col("returns").isNull() | (col("returns") > col("as_of"))
    counts = buyers_with_cutoffs.groupBy(col("as_of").alias("month"), cutoff).agg(
        count_if(is_first_month & (col("ahead") == 0)).alias("new"),
        count_if(is_first_month & (col("first_purchase") > cutoff)).alias("too_new"),
        count_if(is_latest_month & (col("last_purchase") >= cutoff)).alias("active"),
    )
    eligible = col("seen") - col("too_new")
    churned = col("seen") - col("active")
    return (
        cutoffs.withColumnRenamed("as_of", "month")
        .join(counts, ["month", "cutoff"], "left")
        .fillna(0, ["new", "too_new", "active"])
        .withColumn("seen", F.sum("new").over(Window.orderBy(month)))
        .select(
            month,
            cutoff,
            eligible.alias("eligible_customers"),
            churned.alias("churned_customers"),
            percent(churned, eligible).alias("churn_rate_pct"),
        )
    )


def rolling_active_customers(
    orders_fact: DataFrame, window_days: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Compute the exact daily count of distinct customers with a purchase in each trailing window.

    A customer is active from a purchase until the window ends or their next purchase. A customer's spans
    never overlap, so the span count equals the distinct customer count.
    """
    day = col("day")
    purchases = (
        filter_known_customers(filter_dated_orders(orders_fact))
        .select(PERSON_ID, day_of(PURCHASED_AT).alias("day"))
        .distinct()
        .withColumn(
            "next_day", lead(day).over(Window.partitionBy(PERSON_ID).orderBy(day))
        )
    )
    spans = {
        f"active_{days}d": Span(day, least("next_day", date_add(day, days)))
        for days in window_days
    }
    return daily_counts(purchases, spans, calendar_from=day)


def repurchase_intervals(orders_fact: DataFrame) -> DataFrame:
    """Number each customer's orders and compute days since the previous order and cumulative spend."""
    window = SlicedWindow(order_by=[PURCHASED_AT, "order_id"], partition_by=[PERSON_ID])
    orders = filter_known_customers(filter_dated_orders(orders_fact)).select(
        "order_id", PERSON_ID, PURCHASED_AT, "order_value"
    )
    return window.scan(
        window.slice(orders),
        totals={"order_number": lit(1), "spend_to_date": col("order_value")},
        previous={"previous_purchase": col(PURCHASED_AT)},
    ).select(
        "order_id",
        PERSON_ID,
        "order_number",
        days_between("previous_purchase", PURCHASED_AT).alias("days_since_previous"),
        "spend_to_date",
    )


def second_order_curve(orders_fact: DataFrame) -> DataFrame:
    """Estimate the cumulative share of customers who have reordered, by days since their first order.

    A simple repeat rate treats recently acquired customers as churned. This Kaplan-Meier estimate instead
    right-censors them at the end of the observation period. Use it to choose a churn threshold.
    """
    order_number = row_number().over(Window.partitionBy(PERSON_ID).orderBy("day"))
    purchases = checkpoint(
        filter_known_customers(filter_dated_orders(orders_fact)).select(
            PERSON_ID, day_of(PURCHASED_AT).alias("day")
        )
    )
    customers = (
        purchases.withColumn("nth", order_number)
        .filter(col("nth") <= 2)
        .groupBy(PERSON_ID)
        .agg(
            F.min("day").alias("first"),
            F.max(when(col("nth") == 2, col("day"))).alias("second"),
        )
        .withColumn(
            "days",
            datediff(
                coalesce("second", scalar_aggregate(purchases, F.max("day"))), "first"
            ),
        )
    )
    survival_probability = product(1 - col("returned") / col("waiting")).over(
        Window.orderBy("days")
    )
    return (
        customers.groupBy("days")
        .agg(count("*").alias("leaving"), count("second").alias("returned"))
        .withColumn("waiting", F.sum("leaving").over(Window.orderBy(desc("days"))))
        .select(
            "days",
            "waiting",
            "returned",
            (1 - survival_probability).alias("returned_share"),
        )
    )


def rfm_scores(orders_fact: DataFrame, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to ``levels`` on recency, frequency and monetary value. Ties share a score.

    A score is ``1 + floor(levels * p)``, where p is the fraction of customers with a strictly lower value.
    This equals one plus the number of quantile thresholds exceeded, so no global ranking is needed.
    """
    customers = checkpoint(buyer_totals(orders_fact))
    # Measure relative to the latest purchase so that recent timestamps spread across many buckets, not a few.
    recency = seconds_between(
        scalar_aggregate(customers, F.max("last_purchase")), "last_purchase"
    )
    measures = {
        "recency": recency,
        "frequency": col("orders"),
        "monetary": col("revenue"),
    }
    values = customers.select(
        *(value.cast("decimal(38,6)").alias(name) for name, value in measures.items())
    )

    ranks = {
        f"cut_{level}": ceil(col(VALUE_COUNT) * level / levels) - 1
        for level in range(1, levels)
    }
    stats = order_statistics(
        values.unpivot([], list(measures), "measure", "value"),
        "value",
        ranks,
        ["measure"],
    )
    thresholds = stats.agg(
        *(
            F.max(when(col("measure") == name, struct(*ranks))).alias(name)
            for name in measures
        )
    )

    def compute_score(name: str) -> Column:
        exceeded_flags = [
            (measures[name] > col(f"cuts.{name}.{threshold}")).cast("int")
            for threshold in ranks
        ]
        return sum(exceeded_flags, lit(1)).alias(f"{name}_score")

    return customers.withColumn("cuts", scalar_struct(thresholds)).select(
        *customers.columns, *map(compute_score, measures)
    )
