"""Declared schemas and keys of the retail table set.

Every job reads its tables under these declarations instead of trusting what a
file says about itself, so a renamed column or a changed type fails loudly at
load time rather than producing a quietly wrong report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)
"""Stored money: list prices and paid unit prices."""

MONEY_SUM = DecimalType(38, 4)
"""Exact sums of money."""


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORY_TABLES: dict[str, StructType] = {
    "category": _schema(("id", LongType()), ("name", StringType())),
    "product_category": _schema(("product_id", LongType()), ("category_id", LongType())),
}
"""Kinds of goods: read by the jobs that need them, not part of the operational table set."""

TABLES: dict[str, StructType] = {
    "market": _schema(
        ("id", LongType()), ("name", StringType()), ("city", StringType()), ("opened_on", DateType())
    ),
    "product_title": _schema(("id", LongType()), ("title", StringType())),
    "product": _schema(("id", LongType()), ("product_title_id", LongType()), ("price", MONEY)),
    "person": _schema(
        ("id", LongType()), ("surname", StringType()), ("name", StringType()), ("birth_date", DateType())
    ),
    "customer_account": _schema(
        ("person_id", LongType()), ("card_number", StringType()), ("registered_at", TimestampNTZType())
    ),
    "customer_order": _schema(
        ("id", LongType()),
        ("customer_id", LongType()),
        ("market_id", LongType()),
        ("operation_time", TimestampNTZType()),
        ("loaded_at", TimestampNTZType()),
    ),
    "order_details": _schema(
        ("customer_order_id", LongType()),
        ("product_id", LongType()),
        ("price_with_discount", MONEY),
        ("product_amount", IntegerType()),
    ),
    "product_change": _schema(
        ("change_id", LongType()),
        ("product_id", LongType()),
        ("op", StringType()),
        ("product_title_id", LongType()),
        ("price", MONEY),
        ("changed_at", TimestampNTZType()),
    ),
    "export_line": _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType())),
}
"""The table set, in an order where every parent precedes its children."""


@dataclass(frozen=True)
class ForeignKey:
    """One child column referencing one parent column."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column} -> {self.parent}.{self.parent_column}"


PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "market": ("id",),
    "product_title": ("id",),
    "product": ("id",),
    "person": ("id",),
    "customer_account": ("person_id",),
    "customer_order": ("id",),
}
"""Declared primary keys. Receipt lines have none."""

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("product", "product_title_id", "product_title", "id"),
    ForeignKey("customer_account", "person_id", "person", "id"),
    ForeignKey("customer_order", "customer_id", "customer_account", "person_id"),
    ForeignKey("customer_order", "market_id", "market", "id"),
    ForeignKey("order_details", "customer_order_id", "customer_order", "id"),
    ForeignKey("order_details", "product_id", "product", "id"),
)
"""Declared foreign keys, parents before children."""

EXPORT_COLUMNS = ("customer_order_id", "product_id", "price_with_discount", "product_amount")
"""Column names line of a receipt-line export file."""

EXPORT_TYPES = ("INTEGER", "INTEGER", "DOUBLE", "INTEGER")
"""Type names line of a receipt-line export file."""
