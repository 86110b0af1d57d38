"""Null rules of the membership filters, table changes and key audits on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_tables
from tillroll.operators import audits, changes, membership, reconcile
from tillroll.schema import FOREIGN_KEYS, TABLES


def keys(df, column="k"):
    return sorted((r[column] for r in df.collect()), key=lambda v: (v is not None, v))


@pytest.fixture(scope="module")
def left(spark):
    return spark.createDataFrame([(1,), (2,), (None,)], "k bigint")


@pytest.fixture(scope="module")
def right(spark):
    return spark.createDataFrame([(1,), (None,)], "r bigint")


def test_in_and_exists_keep_matches(left, right):
    assert keys(membership.in_set(left, "k", right, "r")) == [1]
    assert keys(membership.exists_match(left, "k", right, "r")) == [1]


def test_not_in_with_null_in_nested_keeps_nothing(left, right):
    assert keys(membership.not_in_set(left, "k", right, "r")) == []


def test_not_in_with_empty_nested_keeps_everything(left, right):
    assert keys(membership.not_in_set(left, "k", right.limit(0), "r")) == [None, 1, 2]


def test_not_in_without_nulls_drops_null_keys(spark, left):
    right = spark.createDataFrame([(1,)], "r bigint")
    assert keys(membership.not_in_set(left, "k", right, "r")) == [2]


def test_not_exists_keeps_null_keys(left, right):
    assert keys(membership.not_exists_match(left, "k", right, "r")) == [None, 2]


def test_exists_keeps_each_row_once(spark, left):
    right = spark.createDataFrame([(1,), (1,), (1,)], "r bigint")
    assert keys(membership.exists_match(left, "k", right, "r")) == [1]


def test_value_counts_reports_zero_for_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    counts = {r.c: r.n for r in audits.value_counts(df, "c").collect()}
    assert counts == {"a": 2, None: 0}


def test_update_assignments_see_the_old_row(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = changes.update_where(df, {"a": F.col("b"), "b": F.col("a")})
    assert [tuple(r) for r in out.collect()] == [(2, 1)]


def test_update_keeps_rows_where_predicate_is_unknown(spark):
    df = spark.createDataFrame([(1, 5), (None, 5)], "k int, v int")
    out = changes.update_where(df, {"v": F.col("v") + 1}, F.col("k") < 10)
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([(1, 6), (None, 5)], key=str)


def test_delete_keeps_unknown_rows(left):
    assert keys(changes.delete_where(left, F.col("k") == 1)) == [None, 2]


def test_cascade_delete_of_one_customer(spark):
    t = edge_tables(spark)
    names = ["customer_account", "customer_order", "order_details"]
    fks = [fk for fk in FOREIGN_KEYS if fk.child in names and fk.parent in names]
    remaining = changes.cascade_deletes({n: t[n] for n in names}, fks, "customer_account",
                                        F.col("person_id") == 1, names)
    assert keys(remaining["customer_account"], "person_id") == [2, 3, 4, 5, 6, 7]
    assert keys(remaining["customer_order"], "id") == [2, 3, 4, 5, 6, 7]
    assert remaining["order_details"].count() == t["order_details"].count() - 3


def test_cascade_through_a_self_reference(spark):
    tree = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None), (5, 4)], "id bigint, parent bigint")
    kept = changes.cascade_self_reference(tree, "id", "parent", F.col("id") == 1)
    assert keys(kept, "id") == [4, 5]


def test_cascade_has_no_depth_limit(spark):
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(67)] + [(100, None)], "id bigint, parent bigint")
    assert keys(changes.cascade_self_reference(chain, "id", "parent", F.col("id") == 0), "id") == [100]


def test_products_of_large_counts_do_not_overflow(spark):
    from tillroll.functions.money import above_mean, exact_product
    large = spark.createDataFrame([(6_000_000_000,), (4_000_000_000,)], "n bigint")
    total = 5_000_000_000 * 5_000_000_000 // 5
    assert keys(large.where(above_mean(F.col("n"), 5_000_000_000, total)), "n") == [4_000_000_000, 6_000_000_000]
    assert keys(large.where(exact_product(F.col("n"), F.lit(5_000_000_000)) > exact_product(F.lit(5_000_000_000), F.lit(5_000_000_000))),
                "n") == [6_000_000_000]


def test_column_changes_refuse_bad_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        changes.add_column(df, "a", "int")
    with pytest.raises(ValueError):
        changes.rename_column(df, "missing", "c")
    with pytest.raises(ValueError):
        changes.rename_column(df, "a", "b")
    with pytest.raises(ValueError):
        changes.drop_column(df, "missing")
    assert changes.rename_column(df, "a", "c").columns == ["c", "b"]


def test_create_table_refuses_repeated_columns(spark):
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("id", LongType())])
    with pytest.raises(ValueError):
        changes.create_table(spark.createDataFrame([(1,)], "id bigint"), schema)


def test_insert_rows_fills_missing_columns_and_rejects_unknown(spark):
    t = edge_tables(spark)
    new = spark.createDataFrame([(100, None)], "id bigint, price decimal(18,4)")
    out = changes.insert_rows(t["product"], new)
    assert out.count() == 8 and out.where("id = 100 and product_title_id is null").count() == 1
    with pytest.raises(ValueError):
        changes.insert_rows(t["product"], spark.createDataFrame([(1,)], "colour bigint"))


def test_key_audits(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert {r.k: r.n for r in audits.primary_key_violations(df, ["k"]).collect()} == {1: 2, None: 2}
    assert [(r.k, r.n) for r in audits.unique_violations(df, ["k"]).collect()] == [(1, 2)]


def test_foreign_key_orphans_and_declaration_rules(spark):
    t = edge_tables(spark)
    orphans = audits.foreign_key_orphans(t["product"], "product_title_id", t["product_title"], "id")
    assert keys(orphans, "id") == [1]
    bad = {"product_title": t["product_title"].withColumn("id", F.col("id").cast("int")), "product": t["product"]}
    with pytest.raises(ValueError):
        audits.integrity_report(bad, {}, [fk for fk in FOREIGN_KEYS if fk.child == "product"])


def test_compare_rows_reports_surplus_per_side(spark):
    x = spark.createDataFrame([("x",), ("x",), (None,)], "v string")
    y = spark.createDataFrame([("x",), (None,), (None,)], "v string")
    out = {(r.v, r.side, r.surplus) for r in reconcile.compare_rows(x, y).collect()}
    assert out == {("x", "left", 1), (None, "right", 1)}


def test_compare_shape(spark):
    a = spark.createDataFrame([(1, "a")], "id bigint, v string")
    b = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    row = reconcile.compare_shape(a, b).first()
    assert (row.left_rows, row.right_rows, row.same_names, row.same_types) == (1, 2, True, False)


def test_with_position_numbers_rows_in_order(spark):
    df = spark.range(0, 1000, 1, 7).orderBy(F.desc("id"))
    positioned = reconcile.with_position(df).collect()
    assert sorted((r.position, r.id) for r in positioned) == [(i, 999 - i) for i in range(1000)]


def test_declared_tables_cover_every_foreign_key():
    for fk in FOREIGN_KEYS:
        assert fk.column in TABLES[fk.child].names and fk.parent_column in TABLES[fk.parent].names
