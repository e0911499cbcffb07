"""Exact round-trip tests for readers and writers. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from orderloom.cleaning.tables import deduplicate_products
from orderloom.plans import layout
from orderloom.plans.queries import database_round_trip
from orderloom.reporting import facts
from orderloom.schema import EXPORT_COLUMNS, TABLE_NAMES, Tables
from orderloom.sources import database, scratch, snapshot
from orderloom.sources.csv_exports import (
    MultilineFieldError,
    MissingColumnsError,
    read_export,
    write_export,
)
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.store import Store
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    rows,
    settings,
    write_snapshot,
)


def write_export_files(folder: Path, **csv_by_table: str) -> str:
    for table, columns in EXPORT_COLUMNS.items():
        (folder / f"{table}_raw.csv").write_bytes(
            csv_by_table.get(table, ",".join(columns) + "\n").encode()
        )
    return str(folder)


def test_csv_round_trip_is_lossless(spark, odd, tmp_path):
    write_export(
        Tables(lambda table: snapshot.table(spark, odd, f"{table}_raw")), str(tmp_path)
    )
    restored = read_export(spark, str(tmp_path))
    for table, original in snapshot.export(spark, odd).items():
        assert_same_rows(rows(restored[table]), rows(original))


def test_columns_are_resolved_by_name(spark, tmp_path):
    sellers_csv = '\ufeffseller_state,note,seller_id,seller_city\r\nsp,x,s1,"a ""b"", c"\r\nNA,y,s2,\r\n'
    export = read_export(spark, write_export_files(tmp_path, sellers=sellers_csv))
    assert rows(export.sellers) == [("s1", 'a "b", c', "sp"), ("s2", None, None)]


def test_rejects_header_missing_required_column(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="seller_city"):
        read_export(
            spark,
            write_export_files(tmp_path, sellers="seller_id,seller_state\ns1,SP\n"),
        )


def test_validates_header_of_every_export_file(spark, odd, tmp_path):
    write_export(snapshot.export(spark, odd), str(tmp_path))
    (tmp_path / "sellers_raw.csv" / "stray.csv").write_text(
        "seller_id,seller_state\ns1,SP\n"
    )
    with pytest.raises(Exception, match="seller_city|stray.csv"):
        read_export(spark, str(tmp_path)).sellers.collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_products_without_line_numbers_are_deduplicated_in_file_order(
    spark, tmp_path, multiline
):
    lines = [
        f"p{n},{category},1\n"
        for category in ("toys", "baby", "books")
        for n in range(300)
    ]
    folder = write_export_files(
        tmp_path, products=",".join(EXPORT_COLUMNS["products"]) + "\n" + "".join(lines)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        products = deduplicate_products(read_export(spark, folder, multiline).products)
        assert rows(products.groupBy("product_category_name").count()) == [
            ("toys", 300)
        ]


def test_each_csv_is_splittable_unless_it_has_multiline_fields(spark, tmp_path):
    items = [(f"o{n}", "1", 'a "b"', '5" nail', "1,50", None) for n in range(2_000)]
    lines = [f'{order_id},1,"a ""b""",5" nail,"1,50",\r\n' for order_id, *_ in items]
    folder = write_export_files(
        tmp_path,
        order_items=",".join(EXPORT_COLUMNS["order_items"]) + "\r\n" + "".join(lines),
        sellers='seller_id,seller_state,seller_city\ns"1,SP,"Rio\ns2,RJ,Natal"\n',
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        export = read_export(spark, folder)
        assert export.order_items.select(spark_partition_id()).distinct().count() > 15
        assert_same_rows(rows(export.order_items), items)
        assert rows(export.sellers) == [('s"1', "Rio\ns2,RJ,Natal", "SP")]
    with pytest.raises(MultilineFieldError, match="sellers_raw"):
        read_export(spark, folder, multiline=False)


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.release() as release:
        release.replace("numbers", spark.range(2))
    with pytest.raises(ValueError, match="extra"), store.release() as release:
        release.append("numbers", spark.range(2).withColumn("extra", lit(1)))
    assert Store(spark, str(tmp_path)).version == 1


def test_release_is_not_visible_until_committed(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.release() as release:
        release.replace("numbers", spark.range(2))
    previous_df = store.read("numbers")

    with pytest.raises(ZeroDivisionError), store.release() as release:
        release.replace("numbers", spark.range(5))
        release.notes["share"] = 1 / 0
    assert Store(spark, str(tmp_path)).read("numbers").count() == 2

    with store.release() as release:
        release.replace("numbers", spark.range(7))
        assert Store(spark, str(tmp_path)).read("numbers").count() == 2
    assert Store(spark, str(tmp_path)).read("numbers").count() == 7
    assert previous_df.count() == 2
    assert [
        spark.read.parquet(f"{folder}/numbers").count() for folder in store.superseded()
    ] == [2]


def test_concurrent_writer_cannot_overwrite_committed_release(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.release() as release:
        release.notes["writer"] = "first"
    with pytest.raises(FileExistsError), second_writer.release() as release:
        release.notes["writer"] = "second"
    assert Store(spark, str(tmp_path)).notes == {"writer": "first"}


def test_upsert_rewrites_base_only_when_updates_exceed_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.store.MAX_PARTS", 2)
    table = KeyedTable(
        "sums", ["id"], lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    store = Store(spark, str(tmp_path))

    def upsert_keys(num_keys: int) -> list[str]:
        with store.release() as release:
            table.upsert(release, spark.range(num_keys).withColumn("n", lit(1)))
        return store.parts("sums")

    (base_part,) = upsert_keys(100)
    assert [upsert_keys(3)[0] for _ in range(3)] == [base_part] * 3 and len(
        store.parts("sums")
    ) == 2
    assert dict(rows(table.read(store))) == {
        key: 4 if key < 3 else 1 for key in range(100)
    }
    assert base_part not in upsert_keys(101)
    assert dict(rows(table.read(store))) == {
        key: 5 if key < 3 else 2 for key in range(100)
    } | {100: 1}


def test_appended_batches_are_compacted_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderloom.sources.store.MAX_PARTS", 2)
    store = Store(spark, str(tmp_path))
    parts_history = []
    for batch in range(7):
        with store.release() as release:
            release.append_batch("log", spark.range(batch, batch + 1))
        parts_history.append(store.parts("log"))
    assert [len(parts) for parts in parts_history] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
    ] and parts_history[2][0] == parts_history[-1][0]
    assert sorted(rows(store.read("log"))) == [(batch,) for batch in range(7)]


def test_temporary_folder_uses_configured_location(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.test.shared.folder")
    scratch.get_checkpoint_folder(spark)
    (tmp_path / "not_ours").touch()
    with settings(
        spark, {"spark.test.shared.folder": str(tmp_path)}
    ), scratch.temporary_folder(spark, "x") as folder:
        assert Path(folder).parent == tmp_path and Path(folder).is_dir()
    assert [path.name for path in tmp_path.iterdir()] == ["not_ours"]


@pytest.fixture(scope="module")
def laid_out(spark, odd, tmp_path_factory) -> Store:
    layout_path = str(tmp_path_factory.mktemp("layout"))
    for _ in range(2):
        layout.write_layout(snapshot.warehouse(spark, odd), layout_path, buckets=4)
    return Store(spark, layout_path)


def test_layout_matches_source_after_catalog_tables_are_dropped(spark, odd, laid_out):
    for table in spark.catalog.listTables(pattern="order*_data_*"):
        spark.sql(f"DROP TABLE {table.name}")
    for table in ("orders", "order_items"):
        original = snapshot.warehouse(spark, odd)[table]
        assert_same_rows(
            rows(layout.open_layout(laid_out)[table].select(original.columns)),
            rows(original),
        )


def test_layout_prunes_partitions_and_joins_without_shuffle(spark, laid_out):
    tables = layout.open_layout(laid_out)
    march_tables = tables.with_orders(tables.orders.filter("month = DATE'2024-03-01'"))
    for report in (facts.delivered_lines, facts.valued_orders):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.enabled": False,
            },
        ):
            regular_plan, oversized_plan = executed_plan(report(march_tables)).split(
                "BroadcastHashJoin", 1
            )
        assert (
            "SortMergeJoin" in regular_plan
            and "Exchange" not in regular_plan
            and "SortMergeJoin" not in oversized_plan
        )
        assert "PartitionFilters: [isnotnull(month" in regular_plan


def test_layout_splits_oversized_order_across_files(laid_out):
    oversized = (
        laid_out.read("order_items")
        .filter("oversized")
        .select("order_id", "_metadata.file_path")
        .distinct()
    )
    assert rows(oversized.groupBy("order_id").count()) == [("o0", 4)]


@pytest.fixture
def target(spark):
    with database.trial_database(spark) as embedded_db:
        yield embedded_db


def test_database_round_trip_preserves_values_and_replaces_tables(
    spark, odd, small_sample, target
):
    original = snapshot.warehouse(spark, odd)
    database.publish(snapshot.warehouse(spark, small_sample), target)
    database.publish(original, target)
    for table, restored in database.read_tables(spark, target).items():
        assert restored.dtypes == original[table].dtypes
        assert_same_rows(rows(restored), rows(original[table]))
    min_max_sql = "SELECT MAX(price) a, MIN(order_purchase_timestamp) b FROM orders JOIN order_items USING (order_id)"
    assert rows(database.read_sql(spark, target, min_max_sql)) == [
        (Decimal("1234567.89"), datetime(2024, 1, 31))
    ]


@pytest.mark.parametrize(
    "table, column, kind",
    [
        ("orders", "order_id", "VARCHAR(20)"),
        ("orders", '"order_id"', "CLOB"),
        ("order_items", "id", "BIGINT"),
        ("order_items", "order_id", "VARCHAR(20)"),
    ],
)
def test_unsharded_table_read_is_partitioned_by_key_range(
    spark, target, table, column, kind
):
    def execute_and_read(statement: str):
        with database._transaction(spark, target) as connection:
            database._execute(connection, [statement])
        return database.read_tables(
            spark, database.Database(target.url, connections=4)
        )[table]

    assert rows(execute_and_read(f"CREATE TABLE {table} ({column} {kind})")) == []
    keys = [(n - 5) ** 3 if kind == "BIGINT" else f"o'{n}\\é" for n in range(20)] * 2
    literals = [
        key if kind == "BIGINT" else "'" + key.replace("'", "''") + "'" for key in keys
    ]
    with database._transaction(spark, target) as connection:
        database._execute(
            connection,
            [f"INSERT INTO {table} VALUES ({literal})" for literal in literals],
        )
    restored = execute_and_read(f"INSERT INTO {table} VALUES (NULL)")
    assert_same_rows(rows(restored), [(key,) for key in [*keys, None]])
    assert dict(rows(restored.groupBy(spark_partition_id()).count())) == {
        0: 11,
        1: 10,
        2: 10,
        3: 10,
    }


def test_non_finite_values_are_published_as_null(spark, tmp_path, target, caplog):
    products = [(weight, "toys", float(weight)) for weight in ("nan", "-inf", "1.5")]
    database.publish(
        snapshot.warehouse(spark, write_snapshot(tmp_path, {"wh_products": products})),
        target,
    )
    restored = database.read_tables(spark, target).products.select(
        "product_id", "product_weight_g"
    )
    assert dict(rows(restored)) == {"nan": None, "-inf": None, "1.5": 1.5}
    assert "products.product_weight_g: 2 values are not finite" in caplog.text


def test_failed_publish_preserves_previous_tables(spark, small_sample, target):
    tables = snapshot.warehouse(spark, small_sample)
    database.publish(tables, target)
    duplicate_sellers_df = make_df(
        spark, [("s", None, None)] * 2, tables.sellers.schema
    )
    with pytest.raises(Exception, match="duplicate key"):
        database.publish(
            Tables.of(**{**tables, "sellers": duplicate_sellers_df}), target
        )
    assert database.read_tables(spark, target).sellers.count() == tables.sellers.count()
    table_names_df = database.read_sql(
        spark,
        target,
        "SELECT LOWER(tablename) AS t FROM sys.systables WHERE tabletype = 'T'",
    )
    assert_same_rows(rows(table_names_df), [(table,) for table in TABLE_NAMES])


def test_publish_rewrites_table_when_task_retry_duplicates_rows(
    spark, small_sample, target, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    duplicated_tables = set()

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if table not in duplicated_tables:
            duplicated_tables.add(table)
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    tables = snapshot.warehouse(spark, small_sample)
    database.publish(tables, target)
    assert (
        len(duplicated_tables) == 5
        and database.read_tables(spark, target).orders.count() == tables.orders.count()
    )


def test_timestamps_do_not_shift_with_jvm_time_zone(spark, tmp_path):
    """Timestamps around both DST transitions round-trip unchanged; an external database raises an error instead."""
    timestamps = [
        datetime(2025, month, day, hour, 30)
        for month, day in ((3, 9), (11, 2))
        for hour in range(9)
    ]
    tables = {
        "wh_customers": [("c", None, None, None, None)],
        "wh_orders": [(str(ts), "c", "delivered", *[ts] * 5) for ts in timestamps],
        "wh_order_items": [
            (n, str(ts), 1, "p", None, Decimal(1), None)
            for n, ts in enumerate(timestamps)
        ],
    }
    time_zone_class = spark._jvm.java.util.TimeZone
    original_time_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    try:
        restored = database_round_trip(spark, write_snapshot(tmp_path, tables))
        assert (
            sorted(row.order_purchase_timestamp for row in restored.collect())
            == timestamps
        )
        with pytest.raises(RuntimeError, match="America/New_York"):
            database.read_sql(
                spark, database.Database("jdbc:derby:memory:elsewhere"), "VALUES 1"
            )
    finally:
        time_zone_class.setDefault(original_time_zone)
