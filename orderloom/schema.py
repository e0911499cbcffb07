"""Names, schemas and keys of the order tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderloom.operators.joins import join_lookup

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()

# A person can have multiple accounts, so retention is measured on this column, not on customer_id.
PERSON_ID = "customer_unique_id"
CATEGORY = "product_category_name"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

# Row position in the products export. Determines which row is kept when deduplicating products.
FILE_ORDER = "line_no"


def _build_schema(*leading_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *leading_fields,
            *(StructField(name, dtype) for name, dtype in column_types.items()),
        ]
    )


WAREHOUSE_SCHEMAS = {
    "customers": _build_schema(
        customer_id=STRING,
        customer_unique_id=STRING,
        customer_city=STRING,
        customer_state=STRING,
        customer_zip_code_prefix=LONG,
    ),
    "sellers": _build_schema(seller_id=STRING, seller_city=STRING, seller_state=STRING),
    "products": _build_schema(
        product_id=STRING, product_category_name=STRING, product_weight_g=DOUBLE
    ),
    "orders": _build_schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP),
    ),
    "order_items": _build_schema(
        id=LONG,
        order_id=STRING,
        order_item_id=LONG,
        product_id=STRING,
        seller_id=STRING,
        price=MONEY,
        freight_value=DOUBLE,
    ),
}
TABLE_NAMES = tuple(WAREHOUSE_SCHEMAS)

# Exports contain the warehouse columns as strings, except the item's surrogate key, assigned at load time.
EXPORT_COLUMNS = {
    table: [name for name in schema.names if name != "id"]
    for table, schema in WAREHOUSE_SCHEMAS.items()
}
EXPORT_SCHEMAS = {
    table: _build_schema(**dict.fromkeys(names, STRING))
    for table, names in EXPORT_COLUMNS.items()
}
EXPORT_SCHEMAS["products"] = _build_schema(
    StructField(FILE_ORDER, LONG), *EXPORT_SCHEMAS["products"]
)

ORDER_FEED_SCHEMA = _build_schema(
    StructField("change_id", LONG),
    *WAREHOUSE_SCHEMAS["orders"],
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
ITEM_FEED_SCHEMA = _build_schema(
    *WAREHOUSE_SCHEMAS["order_items"], created_at=TIMESTAMP, received_at=TIMESTAMP
)
LEDGER_SCHEMA = _build_schema(
    load_number=IntegerType(), table_name=STRING, measure=STRING, row_count=LONG
)


class ForeignKey(NamedTuple):
    """A foreign key: ``column`` in the ``child`` table references the same-named column in ``parent``."""

    child: str
    column: str
    parent: str


PRIMARY_KEYS = {
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "id",
}
EXPORT_KEYS = {
    table: key for table, key in PRIMARY_KEYS.items() if key in EXPORT_COLUMNS[table]
}
FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
)


class Tables(Mapping[str, DataFrame]):
    """A lazy mapping from table name to DataFrame for the five order tables, raw or cleaned.

    ``load_table`` is called once per table on first access, so unused tables never trigger a file
    listing. ``Tables(spark.table)`` reads the tables from the catalog.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Wrap existing DataFrames. Tables that a job does not read may be omitted."""
        return cls(dataframes.__getitem__)

    def join_lines(
        self,
        orders: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
        one_per_order: bool = False,
    ) -> DataFrame:
        """Join order items to rows derived from ``self.orders``, using a strategy suited to their storage layout.

        ``aggregate`` pre-aggregates the items within each order. Set ``one_per_order`` if it returns one row
        per order: the join key is then no longer skewed, and the join reuses the aggregation's shuffle.
        """
        items = aggregate(self.order_items) if aggregate else self.order_items
        return (
            orders.join(items, "order_id")
            if one_per_order
            else join_lookup(items, orders, "order_id")
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def orders(self) -> DataFrame:
        return self["orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]
