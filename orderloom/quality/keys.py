"""Primary and foreign key checks. Parquet enforces no constraints, so the load runs these instead."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, struct, when

from orderloom.functions.numbers import total
from orderloom.operators.frames import explode_rows, union_all
from orderloom.schema import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey, Tables

# Sentinel that tags primary key values. Foreign key values are tagged with the index of their foreign key.
_OWNER_MARKER = -1


def _compute_key_metrics(
    tables: Tables, primary_keys: Mapping[str, str], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Compute primary key and referential integrity metrics for each table that owns a key.

    A single aggregation counts each key value in its own table and its child tables, so each table is
    scanned once and no join is needed. Each foreign key's metrics are in a ``foreign_<index>`` struct.
    """

    def extract_key_values(table: str) -> DataFrame:
        pk_specs = (
            [(table, primary_keys[table], _OWNER_MARKER)]
            if table in primary_keys
            else []
        )
        key_specs = pk_specs + [
            (key.parent, key.column, index)
            for index, key in enumerate(foreign_keys)
            if key.child == table
        ]
        rows = [
            (owner, col(column).cast("string"), index)
            for owner, column, index in key_specs
        ]
        return tables[table].select(
            explode_rows(["owner", "value", "foreign_key"], rows)
        )

    is_not_null = col("value").isNotNull()
    own_rows = col("own_rows")
    is_duplicate = is_not_null & (own_rows > 1)
    is_orphan = is_not_null & (own_rows == 0)

    def build_fk_metrics(index: int) -> Column:
        child_rows = col("child_rows")[index]
        return struct(
            F.sum(when(is_not_null, child_rows)).alias("checked_rows"),
            F.sum(when(is_orphan, child_rows)).alias("orphan_rows"),
            count_if(is_orphan & (child_rows > 0)).alias("missing_keys"),
        ).alias(f"foreign_{index}")

    pk_count = count_if(col("foreign_key") == _OWNER_MARKER)
    fk_counts = [
        count_if(col("foreign_key") == index) for index in range(len(foreign_keys))
    ]
    return (
        union_all(
            map(
                extract_key_values,
                dict.fromkeys([*primary_keys, *(key.child for key in foreign_keys)]),
            )
        )
        .groupBy("owner", "value")
        .agg(pk_count.alias("own_rows"), array(*fk_counts).alias("child_rows"))
        .groupBy("owner")
        .agg(
            F.sum(when(~is_not_null, own_rows)).alias("null_keys"),
            count_if(is_duplicate).alias("repeated_keys"),
            F.sum(when(is_duplicate, own_rows - 1)).alias("surplus_rows"),
            *map(build_fk_metrics, range(len(foreign_keys))),
        )
    )


def _key_metric(table: str, metric: str) -> Column:
    """Select one table's metric from ``_compute_key_metrics``, defaulting to 0 for an empty table."""
    return total(when(col("owner") == table, col(metric)))


def check_primary_keys(
    tables: Tables, keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """Count each table's null-key rows, duplicate keys and extra rows beyond the first per key."""
    metric_names = ["null_keys", "repeated_keys", "surplus_rows"]
    rows = [
        (table, *(_key_metric(table, name) for name in metric_names)) for table in keys
    ]
    checks = _compute_key_metrics(tables, keys, ()).select(
        explode_rows(["table_name", *metric_names], rows)
    )
    return checks.withColumn("passed", col("null_keys") + col("repeated_keys") == 0)


def check_foreign_keys(
    tables: Tables, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count non-null references, orphan rows and distinct missing parent keys for each foreign key."""
    metric_names = ["checked_rows", "orphan_rows", "missing_keys"]
    rows = [
        (
            f"{key.child}.{key.column}",
            *(
                _key_metric(key.parent, f"foreign_{index}.{name}")
                for name in metric_names
            ),
        )
        for index, key in enumerate(keys)
    ]
    metrics = _compute_key_metrics(
        tables, {key.parent: key.column for key in keys}, keys
    )
    return metrics.select(
        explode_rows(["foreign_key", *metric_names], rows)
    ).withColumn("passed", col("orphan_rows") == 0)


def key_violations(
    tables: Tables, primary_keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """Return the total number of primary and foreign key violations for each warehouse table."""
    violations = {
        table: _key_metric(table, "null_keys") + _key_metric(table, "surplus_rows")
        for table in PRIMARY_KEYS
    }
    for index, key in enumerate(FOREIGN_KEYS):
        violations[key.child] += _key_metric(key.parent, f"foreign_{index}.orphan_rows")
    metrics = _compute_key_metrics(tables, primary_keys, FOREIGN_KEYS)
    return metrics.select(
        explode_rows(["table_name", "key_violations"], violations.items())
    )
