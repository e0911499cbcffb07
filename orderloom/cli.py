"""Command-line interface. The exit status is 0 on success, 1 on failure and 3 for a rejected load."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import get_named_queries
from orderloom.plans import analysis
from orderloom.plans.layout import open_layout, write_layout
from orderloom.plans.load import LoadRejectedError, ledger, load_warehouse
from orderloom.plans.refresh import (
    load_and_refresh,
    refresh_from_database,
    refresh_kpis,
)
from orderloom.quality.rejects import quarantine_rejects
from orderloom.quality.reloads import (
    CHANGE_COUNTS,
    compare_exports,
    revenue_restatement,
)
from orderloom.reporting.business import QUESTIONS
from orderloom.schema import Tables
from orderloom.session import build_session
from orderloom.sources import database, snapshot
from orderloom.sources.csv_exports import read_export
from orderloom.sources.store import Store
from orderloom.sources.warehouse import run_sql

log = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_REJECTED = 3
# Maximum rows printed for an ad hoc query without --save. Reports are always printed in full.
PREVIEW_ROWS = 50
_ALL_ROWS = 2**31 - 1


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_OPTIONS = {"action": "append", "default": [], "type": _parse_key_value}
_ARGUMENTS = {
    "export": {"help": "folder with the five <table>_raw.csv exports"},
    "previous": {"help": "folder with the earlier export"},
    "warehouse": {"help": "folder of the warehouse"},
    "dashboard": {"help": "folder for the KPI files"},
    "target": {"help": "folder to write the tables to"},
    "layout": {"help": "folder that the layout command wrote"},
    "store": {"help": "a warehouse, or any other target folder"},
    "statement": {
        "help": "Spark SQL over customers, sellers, products, orders and order_items"
    },
    "name": {"help": "one of the names that 'list' prints"},
    "folder": {
        "help": "a snapshot folder, or a warehouse if the query reads nothing else"
    },
    "--database": {
        "help": "also publish the tables as lasting views in this catalog database"
    },
    "--single-line": {
        "action": "store_true",
        "help": "fail on a field with a line break, which prevents splitting",
    },
    "--layout": {"help": "take orders and items from this layout of the warehouse"},
    "--period": {
        "help": "'all' or a quarter such as 2025-Q1; by default all history and every quarter"
    },
    "--table": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "TABLE=NAME",
        "help": "what a table is called in the database",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--target": {
        "help": "where a feed or stream job keeps its tables from one run to the next"
    },
    "--conf": {**_KEY_VALUE_OPTIONS, "metavar": "KEY=VALUE", "help": "a Spark setting"},
}


def _read_export(spark: SparkSession, args: Namespace) -> Tables:
    return read_export(spark, args.export, multiline=not args.single_line)


def _print_report(report: DataFrame) -> None:
    report.show(_ALL_ROWS, truncate=60)


def _preview_result(result: DataFrame, args: Namespace) -> DataFrame | None:
    """Return the result if --save is set; otherwise print its first rows, with a notice if truncated."""
    return result if args.save else result.show(PREVIEW_ROWS, truncate=60)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean an export, validate its keys and replace the warehouse."""
    return load_warehouse(_read_export(spark, args), args.warehouse, args.database)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute the KPIs and replace the dashboard's CSV and JSON files."""
    tables = snapshot.warehouse(spark, args.warehouse)
    refresh_kpis(
        open_layout(Store(spark, args.layout), tables) if args.layout else tables,
        args.dashboard,
    )


def _refresh_from_database(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard from the database configured in spark.orderloom.database.url."""
    table_names = database.LIVE_TABLE_NAMES | dict(args.table)
    refresh_from_database(
        spark, database.configured_database(spark), args.dashboard, table_names
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load an export, then refresh the dashboard if the load succeeded."""
    load_and_refresh(
        _read_export(spark, args), args.warehouse, args.dashboard, args.database
    )


def _analyse(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Profile and load an export, then answer the eight business questions."""
    tables = analysis.prepare_analysis(
        _read_export(spark, args), args.warehouse, args.database
    )
    if args.save:
        return analysis.compute_answers(tables)
    for name, question in QUESTIONS.items():
        print(name)
        _print_report(question.answer(tables))
    return None


def _review(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the eight business questions from a layout, for all history and every quarter."""
    tables = open_layout(
        Store(spark, args.layout), snapshot.warehouse(spark, args.warehouse)
    )
    return analysis.compute_period_answers(tables, args.period).orderBy(
        "period", "question", "row_key", "measure"
    )


def _ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the number of rows read, dropped and stored by each warehouse load."""
    return ledger(spark, args.warehouse).orderBy("load_number", "table_name", "measure")


def _changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the rows inserted, deleted or updated since the previous export, and report their counts."""
    compare_exports(
        read_export(spark, args.previous), read_export(spark, args.export), args.target
    )
    return Store(spark, args.target).read(CHANGE_COUNTS)


def _restatement(spark: SparkSession, args: Namespace) -> DataFrame:
    """Break down the changes in monthly revenue since the previous export by cause."""
    exports = read_export(spark, args.previous), read_export(spark, args.export)
    return revenue_restatement(*exports).orderBy("month", "cause")


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine the rows rejected during cleaning, and count them by reason."""
    return quarantine_rejects(_read_export(spark, args), args.target)


def _layout(spark: SparkSession, args: Namespace) -> None:
    """Copy orders and items into a storage layout optimized for date filters, order joins and key lookups."""
    write_layout(snapshot.warehouse(spark, args.warehouse), args.target)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replace the five tables in the database configured in spark.orderloom.database.url."""
    database.publish(
        snapshot.warehouse(spark, args.warehouse), database.configured_database(spark)
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a SQL query on the warehouse."""
    return _preview_result(
        run_sql(snapshot.warehouse(spark, args.warehouse), args.statement), args
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query."""
    options = {"target": args.target} if args.target else {}
    return _preview_result(
        get_named_queries()[args.name](spark, args.folder, **options), args
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of superseded releases, which can be expired."""
    for folder in Store(spark, args.store).superseded():
        print(folder)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str]
] = {
    "load": (_load, "export warehouse --database --single-line"),
    "ledger": (_ledger, "warehouse --save"),
    "refresh": (_refresh, "warehouse dashboard --layout"),
    "refresh-from-database": (_refresh_from_database, "dashboard --table"),
    "daily": (_daily, "export warehouse dashboard --database --single-line"),
    "analyse": (_analyse, "export warehouse --database --single-line --save"),
    "audit": (_audit, "export target --single-line"),
    "changes": (_changes, "previous export target"),
    "restatement": (_restatement, "previous export --save"),
    "layout": (_layout, "warehouse target"),
    "review": (_review, "layout warehouse --period --save"),
    "publish": (_publish, "warehouse"),
    "sql": (_sql, "warehouse statement --save"),
    "query": (_query, "name folder --target --save"),
    "superseded": (_superseded, "store"),
}


def _parse(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser("orderloom", description=__doc__)
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Print the named queries and what they return.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in [*arguments.split(), "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if args.command == "query":
        query = get_named_queries().get(args.name)
        if query is None:
            parser.error(f"there is no query called {args.name}; see 'orderloom list'")
        if args.target and "target" not in inspect.signature(query).parameters:
            parser.error(
                f"{args.name} keeps no tables between runs, so it takes no --target"
            )
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parse(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"orderloom {args.command}", settings=dict(args.conf)
        )
        result = args.run(spark, args)
        if args.save:
            result.write.parquet(args.save)
        elif result is not None:
            _print_report(result)
    except LoadRejectedError:
        return EXIT_REJECTED
    except Exception:
        log.exception("%s failed", args.command)
        return EXIT_FAILED
    return 0
