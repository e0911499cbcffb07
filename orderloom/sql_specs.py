"""Independent DuckDB SQL reference queries that the tests compare the Spark results against.

Each spec is stored in the ``sql`` folder of the package that defines the query, and reads snapshot tables
by name. A ``-- uses: a, b`` line makes the specs ``a`` and ``b`` available to it as CTEs. The name
``next_a`` refers to the spec ``a`` run against the next export.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MUTABLE_EXPORTS_PATTERN = re.compile(
    r"\b(customers|products|orders|order_items)_raw\b"
)


def _read_spec_text(name: str) -> str:
    if name.startswith("next_"):
        return _MUTABLE_EXPORTS_PATTERN.sub(
            r"\g<0>_next", sql_spec(name.removeprefix("next_"))
        )
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one statement called {name}, found {len(paths)}")
    return paths[0].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a spec's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_spec_text(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            spec for dep in direct_deps for spec in (*_resolve_dependencies(dep), dep)
        )
    )


def sql_spec(name: str) -> str:
    """Return the named spec as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_spec_text(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_spec_text(name)})"
        if ctes
        else _read_spec_text(name)
    )


def sql_spec_after_load(name: str) -> str:
    """Build a query that runs the named spec against the cleaned exports instead of the warehouse.

    The query returns no rows if the load would be rejected for key violations.
    """
    sql_by_table = {
        f"wh_{table}": sql_spec(f"clean_{table}")
        for table in ("customers", "products", "orders")
    }
    sql_by_table["wh_order_items"] = sql_spec("loaded_items")
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in sql_by_table.items())
    key_check_sql = f"SELECT sum(key_violations) = 0 FROM (\n{sql_spec('load_report')})"
    return f"WITH {ctes}\nSELECT * FROM (\n{sql_spec(name)})\nWHERE ({key_check_sql})"


def sql_spec_by_period(name: str) -> str:
    """Build a query that runs the named spec for all history and each quarter, using only that period's orders."""
    quarter_expr = (
        "year(order_purchase_timestamp) || '-Q' || quarter(order_purchase_timestamp)"
    )
    period_orders_cte = (
        f"WITH wh_orders AS (FROM all_orders WHERE period IN ('all', {quarter_expr}))"
    )
    periods_sql = f"WITH all_orders AS (FROM wh_orders)\nSELECT * FROM (\n{sql_spec('order_periods')})"
    return f"{periods_sql},\nLATERAL ({period_orders_cte} SELECT * FROM (\n{sql_spec(name)}))"
