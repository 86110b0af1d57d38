"""Bulk table changes as DataFrame rewrites.

Parquet tables are immutable, so each change returns the new version of the
table; jobs write it to a new folder and never over the input. Every
assignment of an update sees the old row, as in SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillroll.schema import ForeignKey
from tillroll.session import ensure_checkpoint_dir


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``, which may carry only some of the table's columns; the rest become null.

    Unknown columns are an error. Values are cast to the table's types, and no
    key is checked.
    """
    unknown = [c for c in rows.columns if c not in table.columns]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the table")
    types = {f.name: f.dataType for f in table.schema.fields}
    filled = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c)
                           for c in table.columns])
    return table.unionByName(filled)


def update_where(table: DataFrame, assignments: Mapping[str, Column], predicate: Column | None = None) -> DataFrame:
    """``UPDATE table SET c = expr, ... [WHERE predicate]``.

    Rows where the predicate is false or unknown keep their values. All new
    values are computed from the old row, and cast back to the column's type.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    unknown = [c for c in assignments if c not in types]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the table")
    hit = F.coalesce(predicate, F.lit(False)) if predicate is not None else F.lit(True)
    return table.withColumns({c: F.when(hit, expr.cast(types[c])).otherwise(F.col(c))
                              for c, expr in assignments.items()})


def delete_where(table: DataFrame, predicate: Column | None = None) -> DataFrame:
    """``DELETE FROM table [WHERE predicate]``: rows where it is unknown stay."""
    if predicate is None:
        return table.limit(0)
    return table.where(~F.coalesce(predicate, F.lit(False)))


def create_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Shape ``df`` to a declared schema: exactly its columns, values cast to its types."""
    names = [f.name for f in schema.fields]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"the schema repeats columns {repeated}")
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"the data lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def add_column(table: DataFrame, name: str, dtype: DataType | str, default: object = None) -> DataFrame:
    """``ALTER TABLE ADD COLUMN``: a new last column holding ``default`` on every row."""
    if name in table.columns:
        raise ValueError(f"column {name} already exists")
    return table.withColumn(name, F.lit(default).cast(dtype))


def rename_column(table: DataFrame, old: str, new: str) -> DataFrame:
    """``ALTER TABLE RENAME COLUMN old TO new``, keeping the column's position."""
    if old not in table.columns:
        raise ValueError(f"column {old} does not exist")
    if new in table.columns:
        raise ValueError(f"column {new} already exists")
    return table.withColumnRenamed(old, new)


def drop_column(table: DataFrame, name: str) -> DataFrame:
    """``ALTER TABLE DROP COLUMN``."""
    if name not in table.columns:
        raise ValueError(f"column {name} does not exist")
    return table.drop(name)


def check_foreign_key(tables: Mapping[str, DataFrame], fk: ForeignKey, order: Sequence[str]) -> None:
    """The declaration rules: the parent is declared first, its column exists and has the child's type."""
    if fk.parent not in tables or fk.child not in tables:
        raise ValueError(f"{fk.name}: both tables must be given")
    if fk.parent != fk.child and order.index(fk.parent) > order.index(fk.child):
        raise ValueError(f"{fk.name}: the parent table must be declared before the child")
    parent_types = {f.name: f.dataType for f in tables[fk.parent].schema.fields}
    child_types = {f.name: f.dataType for f in tables[fk.child].schema.fields}
    if fk.parent_column not in parent_types:
        raise ValueError(f"{fk.name}: the parent has no column {fk.parent_column}")
    if fk.column not in child_types:
        raise ValueError(f"{fk.name}: the child has no column {fk.column}")
    if parent_types[fk.parent_column] != child_types[fk.column]:
        raise ValueError(f"{fk.name}: the columns have different types")


def cascade_deletes(tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey], root: str,
                    predicate: Column, order: Sequence[str] | None = None,
                    keep: Callable[[DataFrame, str], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Delete rows of ``root`` matching ``predicate`` and, along every foreign key, their descendants.

    Tables are visited parents first. For each foreign key the deleted parent
    keys select the child rows to delete with a semi join, and an anti join
    keeps the rest; rows with a null reference or a reference to a surviving
    or unknown parent stay. Returns the remaining version of every table that
    lost rows or might have (the root and its descendants).

    ``keep(keys, table)``, when given, stores each table's deleted keys (for
    example as a written table) before its children use them, so every level
    starts from stored data instead of recomputing its ancestors.
    """
    order = list(order or tables)
    for fk in foreign_keys:
        check_foreign_key(tables, fk, order)
        if fk.parent == fk.child:
            raise ValueError(f"{fk.name}: use cascade_self_reference for a table referencing itself")
    keep = keep or (lambda keys, _: keys)
    referenced = {(fk.parent, fk.parent_column) for fk in foreign_keys}

    def deleted_keys(name: str, rows: DataFrame) -> dict[str, DataFrame]:
        columns = sorted({c for t, c in referenced if t == name})
        return {c: keep(rows.select(c).where(F.col(c).isNotNull()).distinct(), f"{name}.{c}") for c in columns}

    deleted: dict[str, dict[str, DataFrame]] = {
        root: deleted_keys(root, tables[root].where(F.coalesce(predicate, F.lit(False))))}
    remaining: dict[str, DataFrame] = {root: delete_where(tables[root], predicate)}
    for name in order:
        gone_rows = None
        for fk in (k for k in foreign_keys if k.child == name and k.parent in deleted):
            gone_keys = deleted[fk.parent][fk.parent_column].select(F.col(fk.parent_column).alias(fk.column))
            current = remaining.get(name, tables[name])
            newly = current.join(gone_keys, fk.column, "left_semi").select(*current.columns)
            gone_rows = newly if gone_rows is None else gone_rows.unionByName(newly)
            remaining[name] = current.join(gone_keys, fk.column, "left_anti").select(*current.columns)
        if gone_rows is not None and name != root:
            deleted[name] = deleted_keys(name, gone_rows)
    return remaining


def cascade_self_reference(table: DataFrame, key: str, parent_column: str, predicate: Column) -> DataFrame:
    """Cascade a delete through a table whose ``parent_column`` references its own ``key``.

    Repeats the semi join one level at a time until a level deletes nothing.
    Every level deletes keys that no level before it did, so the loop ends
    however deep the table is, also when rows refer to each other in a circle.
    """
    ensure_checkpoint_dir(table.sparkSession)
    frontier = table.where(F.coalesce(predicate, F.lit(False))).select(key).distinct().checkpoint(eager=True)
    gone = frontier
    while True:
        children = (table.join(frontier.select(F.col(key).alias(parent_column)), parent_column, "left_semi")
                    .select(*table.columns)
                    .join(gone, key, "left_anti").select(key).distinct().checkpoint(eager=True))
        if children.isEmpty():
            return table.join(gone, key, "left_anti").select(*table.columns)
        gone = gone.unionByName(children).checkpoint(eager=True)
        frontier = children
