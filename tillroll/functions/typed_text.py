"""Field rules of the chain's typed text layout.

A typed text file has a names line, a types line, then one record per line,
with comma-separated fields and an empty field for null. These expressions
validate and convert single fields; they stay inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

BYTE_ORDER_MARK = "﻿"

INTEGER_PATTERN = r"^-?[0-9]+\z"
"""An optional minus and ASCII digits."""

PRICE_PATTERN = r"^[0-9]+(\.[0-9]{0,4})?\z"
"""ASCII digits, optionally a dot and up to four decimals."""


def type_name(dtype: DataType) -> str:
    """The layout's type name for a Spark type."""
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        return "INTEGER"
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return "DOUBLE"
    if isinstance(dtype, StringType):
        return "CHAR"
    if isinstance(dtype, DateType):
        return "DATE"
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return "TIMESTAMP"
    if isinstance(dtype, BooleanType):
        return "BOOLEAN"
    raise TypeError(f"no typed-text name for {dtype.simpleString()}")


READ_TYPES: dict[str, DataType] = {
    "INTEGER": LongType(), "INT": LongType(), "BIGINT": LongType(),
    "DOUBLE": DoubleType(), "REAL": DoubleType(), "FLOAT": DoubleType(), "NUMERIC": DoubleType(),
    "CHAR": StringType(), "VARCHAR": StringType(), "TEXT": StringType(),
    "DATE": DateType(), "TIMESTAMP": TimestampNTZType(), "BOOLEAN": BooleanType(),
}
"""Spark type for each type name accepted when reading."""


def empty_to_null(field: Column) -> Column:
    return F.when(field != "", field)


def integer_field(field: Column, dtype: str = "bigint") -> tuple[Column, Column]:
    """(value, ok): an optional minus and digits that fit ``dtype``; null stays null."""
    value = field.try_cast(dtype)
    ok = field.isNull() | (field.rlike(INTEGER_PATTERN) & value.isNotNull())
    return value, ok


def price_field(field: Column, dtype: str = "decimal(18,4)") -> tuple[Column, Column]:
    """(value, ok): digits with up to four decimals that fit ``dtype``; null stays null."""
    value = field.try_cast(dtype)
    ok = field.isNull() | (field.rlike(PRICE_PATTERN) & value.isNotNull())
    return value, ok


def escape_line_breaks(text: Column) -> Column:
    """Line feeds, carriage returns and backslashes as ``\\n``, ``\\r`` and ``\\\\``, so that a record stays on one line."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"),
                     F.lit("\\r"))


def restore_line_breaks(text: Column) -> Column:
    """Undo ``escape_line_breaks``."""
    between = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(between, "\\")


def render(column: str, dtype: DataType) -> Column:
    """Text of one value for writing; null becomes an empty field.

    Numbers are written in plain notation: decimals and integers as Spark
    prints them, doubles in their shortest form unless that uses an exponent,
    in which case they go through a wide decimal. Line breaks in strings are
    escaped. Strings holding a comma or a quote are quoted with doubled inner
    quotes, and an empty string is written as ``""`` so that it reads back as
    empty, not null.
    """
    col = F.col(column)
    if isinstance(dtype, (DoubleType, FloatType)):
        text = col.cast("string")
        plain = F.regexp_replace(F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", ""),
                                 r"\.$", "")
        return F.when(text.contains("E") & plain.isNotNull(), plain).otherwise(text)
    if isinstance(dtype, StringType):
        text = escape_line_breaks(col)
        needs_quotes = text.rlike('[,"]') | (text == "")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(needs_quotes, quoted).otherwise(text)
    return col.cast("string")
