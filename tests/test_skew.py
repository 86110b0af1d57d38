"""Every job with a stated result stays right when one key holds about a third of all rows.

The skewed table set is built from the smallest table set: one receipt gets
as many extra carrier-bag lines as the table already has, half of the
receipts move to customer 1 and market 1, and half of the catalogue changes
move to product 1.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_rows
from tests.test_oracles import CASES, ORDERED, job_for
from tillroll.schema import CATEGORY_TABLES, TABLES
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    source = str(data_root() / "sf0.001")
    target = tmp_path_factory.mktemp("skewed")
    tables = {name: read_table(spark, source, name, schema) for name, schema in (TABLES | CATEGORY_TABLES).items()}
    details = tables["order_details"]
    hot_receipt = tables["customer_order"].agg(F.min("id")).first()[0]
    copies = details.count()
    extra = (spark.range(copies).select(F.lit(hot_receipt).alias("customer_order_id"), F.lit(1).cast("bigint")
                                        .alias("product_id"), F.lit("0.1000").cast("decimal(18,4)")
                                        .alias("price_with_discount"), (F.col("id") % 3 + 1).cast("int")
                                        .alias("product_amount")))
    tables["order_details"] = details.unionByName(extra)
    tables["customer_order"] = tables["customer_order"].withColumns({
        "customer_id": F.when(F.col("id") % 2 == 0, F.lit(1).cast("bigint")).otherwise(F.col("customer_id")),
        "market_id": F.when(F.col("id") % 2 == 1, F.lit(1).cast("bigint")).otherwise(F.col("market_id"))})
    tables["product_change"] = tables["product_change"].withColumn(
        "product_id", F.when(F.col("change_id") % 2 == 0, F.lit(1).cast("bigint")).otherwise(F.col("product_id")))
    for name, df in tables.items():
        df.write.parquet(str(Path(target) / f"{name}.parquet"))
    return str(target)


def test_one_receipt_holds_a_third_of_the_lines(spark, skewed_dir):
    details = read_table(spark, skewed_dir, "order_details")
    top = details.groupBy("customer_order_id").count().agg(F.max("count")).first()[0]
    assert top * 2 >= details.count()


@pytest.mark.parametrize("sql_file", CASES, ids=[p.stem for p in CASES])
def test_job_matches_sql_under_skew(spark, skewed_dir, sql_file):
    names, expected = duckdb_rows(skewed_dir, sql_file.read_text())
    result = job_for(sql_file.stem)(spark, skewed_dir)
    assert result.columns == names
    assert_same_rows([tuple(r) for r in result.collect()], expected, ordered=sql_file.stem in ORDERED)
