"""Jobs over a table-set folder: each reads the tables it needs and returns a DataFrame.

Every function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``), reads its inputs under the declared schemas,
runs one operator or report, and returns the result. Jobs that change a table
write its new version to a fresh folder under the shared folder (or to
``out_dir``) and return the stored version read back; they never write over
their input.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.literals import wall_clock
from tillroll.functions.money import above_mean, population_mean
from tillroll.functions.patterns import ilike_no_escape
from tillroll.operators import (
    audits,
    campaigns,
    catalogue,
    changes,
    customers,
    forecasts,
    membership,
    merge,
    people,
    reconcile,
    sales,
)
from tillroll.plans import reports
from tillroll.schema import CATEGORY_TABLES, FOREIGN_KEYS, MONEY_SUM, PRIMARY_KEYS, TABLES
from tillroll.session import new_folder, stage
from tillroll.sources import tables as src
from tillroll.sources.tables import read_table, table_path, write_new


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or new_folder(spark, label)


def _cardless(customer_account: DataFrame) -> DataFrame:
    """Person ids of accounts without a card."""
    return customer_account.where(F.col("card_number").isNull()).select("person_id")


# ------------------------------------------------------------------ reports

def _stored_report(spark: SparkSession, result: DataFrame, order: list[str], keep: list[str], label: str,
                   out_dir: str | None) -> DataFrame:
    path = _out(spark, out_dir, label)
    return write_new(result, path).orderBy(*order).select(*keep)


def products_above_min_multiple(spark: SparkSession, tables_dir: str, factor: float | int | str | Decimal = 2,
                                out_dir: str | None = None) -> DataFrame:
    """Products priced at least ``factor`` times the cheapest product; stored, then returned in order."""
    product, title = _t(spark, tables_dir, "product", "product_title")
    result = reports.products_above_min_multiple(product, title, factor)
    return _stored_report(spark, result, ["price", "product", "id"], ["id", "product", "price"],
                          "products_above_min_multiple", out_dir)


def customers_above_avg_spend(spark: SparkSession, tables_dir: str, born_from: object = "2000-01-01",
                              born_to: object = "2010-12-31", out_dir: str | None = None) -> DataFrame:
    """Card holders born in the period who out-spent the average card holder; stored, then returned in order.

    The stored result keeps ``person_id``, the last sort key, so the order of
    people with equal totals and surnames survives storage.
    """
    person, account, order, details = _t(spark, tables_dir, "person", "customer_account", "customer_order",
                                         "order_details")
    result = reports.customers_above_avg_spend(person, account, order, details, born_from, born_to,
                                               keep_person_id=True)
    return _stored_report(spark, result, ["total_expenses", "surname", "person_id"],
                          ["surname", "name", "total_expenses"], "customers_above_avg_spend", out_dir)


def orders_above_avg_lines(spark: SparkSession, tables_dir: str, start: object = dt.datetime(2021, 1, 1),
                           end_exclusive: object = dt.datetime(2022, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Receipts of the period with more items than the all-time average; stored, then returned in order."""
    order, details = _t(spark, tables_dir, "customer_order", "order_details")
    result = reports.orders_above_avg_lines(order, details, start, end_exclusive)
    return _stored_report(spark, result, ["items_count", "order_id"], ["order_id", "items_count"],
                          "orders_above_avg_lines", out_dir)


def orders_above_avg_lines_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts of any year with more items than the all-time average, with their year."""
    return reports.orders_above_avg_lines_all_years(*_t(spark, tables_dir, "customer_order", "order_details"))


def products_above_title_min_multiple(spark: SparkSession, tables_dir: str,
                                      factor: float | int | str | Decimal = 2) -> DataFrame:
    """Products priced at least ``factor`` times the cheapest product with the same title id."""
    return reports.products_above_title_min_multiple(*_t(spark, tables_dir, "product"), factor=factor)


def markets_above_avg_revenue(spark: SparkSession, tables_dir: str, start: object = dt.datetime(2021, 1, 1),
                              end_exclusive: object = dt.datetime(2022, 1, 1)) -> DataFrame:
    """Markets whose revenue in the period beats the average market of the period."""
    return reports.markets_above_avg_revenue(*_t(spark, tables_dir, "customer_order", "order_details"),
                                             start, end_exclusive)


def products_above_avg_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products sold in more units than the average catalogue product."""
    return reports.products_above_avg_units(*_t(spark, tables_dir, "order_details", "product"))


def customers_above_avg_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card holders whose mean receipt total beats the mean receipt total of all card holders."""
    return reports.customers_above_avg_basket(*_t(spark, tables_dir, "customer_account", "customer_order",
                                                  "order_details"))


def markets_below_avg_card_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets whose share of card-holder receipts is below the chain-wide share."""
    return reports.markets_below_avg_card_share(*_t(spark, tables_dir, "customer_account", "customer_order"))


def late_receipt_share_by_market(spark: SparkSession, tables_dir: str, max_delay_hours: int = 24) -> DataFrame:
    """Markets whose share of receipts loaded late is above the chain-wide share."""
    return reports.late_receipt_share_by_market(*_t(spark, tables_dir, "customer_order"),
                                                max_delay_hours=max_delay_hours)


# ------------------------------------------------------------------ tables

def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and register the whole table set; one row per table with its row count."""
    return src.load_tables(spark, tables_dir)


def copy_tables(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy the table set to a new folder and continue on the copy; rows copied per table."""
    return src.copy_tables(spark, tables_dir, _out(spark, target_dir, "table-copy"))


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the receipt-lines table."""
    return read_table(spark, tables_dir, "order_details")


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of receipt lines."""
    return read_table(spark, tables_dir, "order_details").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ filters and joins

def filter_in_list(spark: SparkSession, tables_dir: str, markets: tuple[int, ...] = (1, 2, 3),
                   excluded_customers: tuple[int, ...] = (1,)) -> DataFrame:
    """Receipts of the listed markets whose customer is not in the excluded list (SQL null rules)."""
    order, = _t(spark, tables_dir, "customer_order")
    return (order.where(F.col("market_id").isin(*markets) & ~F.col("customer_id").isin(*excluded_customers))
            .select("id", "customer_id", "market_id", "operation_time"))


def filter_like(spark: SparkSession, tables_dir: str, include: str = "red%", exclude: str = "%water%") -> DataFrame:
    """Titles matching ``include`` and not ``exclude``, ignoring case, with no escape character."""
    title, = _t(spark, tables_dir, "product_title")
    return title.where(ilike_no_escape("title", include) & ~ilike_no_escape("title", exclude)).select("id", "title")


def filter_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymous receipts."""
    order, = _t(spark, tables_dir, "customer_order")
    return order.where(F.col("customer_id").isNull()).select("id", "market_id", "operation_time")


def filter_compare_range(spark: SparkSession, tables_dir: str, low: object = 10, high: object = 20) -> DataFrame:
    """Products with ``low <= price < high``, compared exactly."""
    product, = _t(spark, tables_dir, "product")
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    return product.where((F.col("price") >= lo) & (F.col("price") < hi))


def people_born_between(spark: SparkSession, tables_dir: str, born_from: object = "2000-01-01",
                        born_to: object = "2010-12-31") -> DataFrame:
    """People born in ``[born_from, born_to]``, both bounds inclusive; unknown birth dates never qualify."""
    person, = _t(spark, tables_dir, "person")
    return person.where(F.col("birth_date").between(wall_clock(born_from, "date"), wall_clock(born_to, "date")))


def receipt_lines_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every receipt line with its market, customer and product title, joined along the foreign keys.

    Inner joins: lines of missing receipts, of unknown products and of
    untitled products drop out. Products get their titles first, so the lines
    move twice: to their receipt and to their product. They are looked up in
    hash tables of receipts and products and never sorted, so a task holds none of them.
    """
    details, order, product, title = _t(spark, tables_dir, "order_details", "customer_order", "product",
                                        "product_title")
    receipts = order.select(F.col("id").alias("customer_order_id"), "market_id", "customer_id")
    products = product.select(F.col("id").alias("product_id"), "product_title_id")
    titles = title.select(F.col("id").alias("product_title_id"), "title")
    titled = products.join(titles, "product_title_id")
    return (details.join(receipts.hint("shuffle_hash"), "customer_order_id").join(titled.hint("shuffle_hash"), "product_id")
            .select("customer_order_id", "market_id", "customer_id", "product_id", "title", "price_with_discount",
                    "product_amount"))


def left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every receipt with its number of lines, 0 when it has none."""
    order, details = _t(spark, tables_dir, "customer_order", "order_details")
    counts = details.groupBy(F.col("customer_order_id").alias("order_id")).agg(F.count(F.lit(1)).alias("n"))
    return (order.select(F.col("id").alias("order_id")).join(counts, "order_id", "left")
            .select("order_id", F.coalesce("n", F.lit(0)).alias("line_count")))


def in_set_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose customer's account has no card."""
    order, account = _t(spark, tables_dir, "customer_order", "customer_account")
    return membership.in_set(order, "customer_id", _cardless(account), "person_id").select("id", "customer_id")


def not_in_set_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose customer is NOT IN the cardless set, with SQL's null-aware semantics."""
    order, account = _t(spark, tables_dir, "customer_order", "customer_account")
    return membership.not_in_set(order, "customer_id", _cardless(account), "person_id").select("id", "customer_id")


def exists_filter(spark: SparkSession, tables_dir: str, product_id: int = 1) -> DataFrame:
    """Receipts with at least one line of ``product_id``, each receipt once."""
    order, details = _t(spark, tables_dir, "customer_order", "order_details")
    lines = details.where(F.col("product_id") == product_id)
    return membership.exists_match(order, "id", lines, "customer_order_id").select("id", "market_id")


def not_exists_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with no matching cardless account; anonymous receipts are kept."""
    order, account = _t(spark, tables_dir, "customer_order", "customer_account")
    return membership.not_exists_match(order, "customer_id", _cardless(account), "person_id").select(
        "id", "customer_id")


# ------------------------------------------------------------------ aggregates and set operations

def select_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (surname, name) pairs as stored."""
    person, = _t(spark, tables_dir, "person")
    return person.select("surname", "name").distinct()


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per customer value; the null group reports 0."""
    order, = _t(spark, tables_dir, "customer_order")
    return audits.value_counts(order, "customer_id")


def _union_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    account, person = _t(spark, tables_dir, "customer_account", "person")
    young = person.where(F.col("birth_date") >= F.lit(dt.date(2010, 1, 1))).select(F.col("id").alias("person_id"))
    return _cardless(account), young


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People without a card together with people born in or after 2010, without repeats."""
    a, b = _union_inputs(spark, tables_dir)
    return a.union(b).distinct()


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People without a card together with people born in or after 2010, keeping repeats."""
    a, b = _union_inputs(spark, tables_dir)
    return a.union(b)


def global_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, exact mean and highest list price, and the number of priced products."""
    product, = _t(spark, tables_dir, "product")
    n = F.count("price")
    return product.agg(F.min("price").cast("double").alias("min_price"),
                       F.try_divide(F.sum("price").cast("double"), n).alias("avg_price"),
                       F.max("price").cast("double").alias("max_price"), n.alias("priced"))


# ------------------------------------------------------------------ table changes

def insert_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the catalogue's inserted products, given without a title id."""
    product, feed = _t(spark, tables_dir, "product", "product_change")
    new = (feed.where(F.lower("op") == "insert").dropDuplicates(["change_id"])
           .select(F.col("product_id").alias("id"), "price"))
    return write_new(changes.insert_rows(product, new), _out(spark, out_dir, "product"))


def update_where(spark: SparkSession, tables_dir: str, threshold: object = 1, increment: object = 1,
                 out_dir: str | None = None) -> DataFrame:
    """Raise prices below ``threshold`` by ``increment``."""
    product, = _t(spark, tables_dir, "product")
    price = F.col("price")
    new = changes.update_where(product, {"price": price + F.lit(Decimal(str(increment)))},
                               price < F.lit(Decimal(str(threshold))))
    return write_new(new, _out(spark, out_dir, "product"))


def update_where_above_mean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower by one the prices strictly above the exact mean price (taken before the change)."""
    product, = _t(spark, tables_dir, "product")
    n, total = population_mean(product, "price")
    new = changes.update_where(product, {"price": F.col("price") - F.lit(1)}, above_mean(F.col("price"), n, total))
    return write_new(new, _out(spark, out_dir, "product"))


def delete_where(spark: SparkSession, tables_dir: str, below_customer: int = 100,
                 out_dir: str | None = None) -> DataFrame:
    """Delete receipts with ``customer_id < below_customer``; anonymous receipts stay."""
    order, = _t(spark, tables_dir, "customer_order")
    return write_new(changes.delete_where(order, F.col("customer_id") < below_customer),
                     _out(spark, out_dir, "customer_order"))


def delete_where_in_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete receipts of customers whose account has no card."""
    order, account = _t(spark, tables_dir, "customer_order", "customer_account")
    return write_new(membership.delete_in_set(order, "customer_id", _cardless(account), "person_id"),
                     _out(spark, out_dir, "customer_order"))


def delete_cascade(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cardless accounts, their receipts and those receipts' lines; return the remaining lines.

    The deleted keys of each parent are stored (under ``deleted/``) before
    its children use them, and the remaining tables are written parents
    first, so every step starts from stored data.
    """
    names = ["customer_account", "customer_order", "order_details"]
    tables = dict(zip(names, _t(spark, tables_dir, *names)))
    keys = [fk for fk in FOREIGN_KEYS if fk.child in names and fk.parent in names]
    target = _out(spark, out_dir, "cascade")
    remaining = changes.cascade_deletes(tables, keys, "customer_account", F.col("card_number").isNull(), names,
                                        keep=lambda df, label: write_new(df, f"{target}/deleted/{label}"))
    stored = {name: write_new(remaining[name], table_path(target, name)) for name in names}
    return stored["order_details"]


def create_table(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None,
                 name: str = "product_copy") -> DataFrame:
    """Store the product table as a new table under its declared schema; refuse an existing name."""
    product, = _t(spark, tables_dir, "product")
    shaped = changes.create_table(product, TABLES["product"])
    return write_new(shaped, table_path(_out(spark, catalog_dir, "catalog"), name))


def add_column(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add ``discontinued`` (false) to every product."""
    product, = _t(spark, tables_dir, "product")
    return write_new(changes.add_column(product, "discontinued", "boolean", False), _out(spark, out_dir, "product"))


def rename_column(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rename ``product_amount`` to ``quantity`` in the receipt lines."""
    details, = _t(spark, tables_dir, "order_details")
    return write_new(changes.rename_column(details, "product_amount", "quantity"),
                     _out(spark, out_dir, "order_details"))


def drop_column(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove ``loaded_at`` from the receipts."""
    order, = _t(spark, tables_dir, "customer_order")
    return write_new(changes.drop_column(order, "loaded_at"), _out(spark, out_dir, "customer_order"))


def purge_receipts_before(spark: SparkSession, tables_dir: str, cutoff: object = dt.datetime(2019, 1, 1),
                          out_dir: str | None = None) -> DataFrame:
    """Retention: delete receipts sold before ``cutoff`` and their lines; return the remaining lines."""
    order, details = _t(spark, tables_dir, "customer_order", "order_details")
    old = F.col("operation_time") < wall_clock(cutoff, "timestamp_ntz")
    target = _out(spark, out_dir, "retention")
    write_new(changes.delete_where(order, old), table_path(target, "customer_order"))
    gone = order.where(old).select(F.col("id").alias("customer_order_id"))
    kept_lines = details.join(gone, "customer_order_id", "left_anti").select(*details.columns)
    return write_new(kept_lines, table_path(target, "order_details"))


def apply_product_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the catalogue change feed into the product table; latest change per product wins."""
    product, feed = _t(spark, tables_dir, "product", "product_change")
    return write_new(merge.apply_changes(product, feed), _out(spark, out_dir, "product"))


# ------------------------------------------------------------------ audits

def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt-line groups of the key (customer_order_id, product_id) that repeat or hold a null."""
    details, = _t(spark, tables_dir, "order_details")
    return audits.primary_key_violations(details, ["customer_order_id", "product_id"])


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People sharing (surname, name, birth_date) as stored; rows with a null never conflict."""
    person, = _t(spark, tables_dir, "person")
    return audits.unique_violations(person, ["surname", "name", "birth_date"])


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose non-null customer has no account."""
    order, account = _t(spark, tables_dir, "customer_order", "customer_account")
    return audits.foreign_key_orphans(order, "customer_id", account, "person_id").select("id", "customer_id")


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every declared primary and foreign key of the table set."""
    names = [n for n in TABLES if n not in ("product_change", "export_line")]
    tables = dict(zip(names, _t(spark, tables_dir, *names)))
    return audits.integrity_report(tables, PRIMARY_KEYS, FOREIGN_KEYS)


# ------------------------------------------------------------------ sales

def receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt with lines: lines, items and exact total."""
    return sales.receipt_totals(*_t(spark, tables_dir, "customer_order", "order_details"))


def spend_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identified customer: receipts with lines and exact total spend."""
    return sales.spend_by_customer(*_t(spark, tables_dir, "customer_order", "order_details"))


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: lines sold, units and exact revenue, zero when unsold."""
    return sales.product_sales_summary(*_t(spark, tables_dir, "product", "order_details"))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on no receipt line."""
    return sales.unsold_products(*_t(spark, tables_dir, "product", "order_details"))


def idle_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card holders who never bought anything."""
    return sales.idle_customers(*_t(spark, tables_dir, "customer_account", "customer_order"))


def market_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and month: receipts, anonymous receipts and exact revenue."""
    return sales.market_monthly_sales(*_t(spark, tables_dir, "customer_order", "order_details"))


def top_products_per_market(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each market."""
    return sales.top_products_per_market(*_t(spark, tables_dir, "customer_order", "order_details"), k=k)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many receipts have each number of items."""
    return sales.basket_size_distribution(*_t(spark, tables_dir, "customer_order", "order_details"))


def customer_order_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identified customer: first and last purchase and number of receipts."""
    return sales.customer_order_span(*_t(spark, tables_dir, "customer_order"))


def late_receipts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and sale date: receipts loaded more than a day late, and the longest delay."""
    return sales.late_receipts_report(*_t(spark, tables_dir, "customer_order"))


def approx_distinct_customers_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: approximate number of distinct identified customers."""
    return sales.approx_distinct_customers_by_market(*_t(spark, tables_dir, "customer_order"))


def approx_receipt_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: approximate median, 90th and 99th percentile of receipt totals."""
    return sales.approx_receipt_total_quantiles(*_t(spark, tables_dir, "customer_order", "order_details"))


# ------------------------------------------------------------------ reconciliation

def compare_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines against their distinct rows: the exactly repeated lines and their surplus."""
    details, = _t(spark, tables_dir, "order_details")
    return reconcile.compare_rows(details, details.distinct())


def products_above_category_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced above the mean price of their category."""
    kinds = [read_table(spark, tables_dir, name, CATEGORY_TABLES[name]) for name in ("product_category", "category")]
    return reports.products_above_category_avg_price(read_table(spark, tables_dir, "product"), *kinds)


def category_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, units and revenue by market, category and year, with every subtotal and the grand total."""
    kinds = [read_table(spark, tables_dir, name, CATEGORY_TABLES[name]) for name in ("product_category", "category")]
    return sales.category_sales_cube(*_t(spark, tables_dir, "customer_order", "order_details"), *kinds)


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every product, the ``k`` products most often on the same receipt."""
    return sales.products_bought_together(*_t(spark, tables_dir, "customer_order", "order_details"), k=k)


# ------------------------------------------------------------------ customers and catalogue over time

def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, the share that bought in each later month."""
    return customers.cohort_retention(*_t(spark, tables_dir, "customer_order"))


def repeat_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's median time between receipts, beside the median over all customers' gaps."""
    return customers.purchase_gaps(*_t(spark, tables_dir, "customer_order"))


def merge_duplicate_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accounts of people registered twice; return each remaining account with its receipts.

    The new accounts and receipts are stored as tables of ``out_dir``, and
    ``merged_account`` lists every account that went away with its survivor.
    """
    person, account, order = _t(spark, tables_dir, "person", "customer_account", "customer_order")
    target = _out(spark, out_dir, "merged-customers")
    assigned = write_new(customers.account_survivors(account, person), f"{target}/assigned")
    moved = write_new(assigned.where(F.col("person_id") != F.col("survivor")).select("person_id", "survivor"),
                      table_path(target, "merged_account"))
    merged = customers.merge_accounts(assigned)
    write_new(merged.select(*account.columns), table_path(target, "customer_account"))
    receipts = write_new(customers.move_receipts(order, moved), table_path(target, "customer_order"))
    counts = receipts.groupBy(F.col("customer_id").alias("person_id")).agg(F.count(F.lit(1)).alias("receipts"))
    return (merged.join(counts, "person_id", "left")
            .select("person_id", "card_number", "accounts", F.coalesce("receipts", F.lit(0)).alias("receipts")))


def product_price_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each product's title and price with the period in which they held, from the change feed."""
    history = catalogue.price_history(*_t(spark, tables_dir, "product", "product_change"))
    return write_new(history, _out(spark, out_dir, "price-history"))


def sales_above_list_price(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per market: receipt lines charged above the list price of their time, and the overcharge.

    The lines themselves are stored with their list price.
    """
    product, feed, order, details = _t(spark, tables_dir, "product", "product_change", "customer_order",
                                       "order_details")
    history = catalogue.price_history(product, feed)
    lines = write_new(catalogue.lines_above_list_price(history, order, details), _out(spark, out_dir, "overcharged"))
    excess = (F.col("price_with_discount") - F.col("list_price")) * F.col("product_amount")
    return lines.groupBy("market_id").agg(F.count(F.lit(1)).alias("lines"),
                                          F.sum(excess).cast(MONEY_SUM).alias("overcharge"))


def misspelled_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who were probably registered twice, with a typing error in surname, first name or birth date."""
    return people.misspelled_duplicates(*_t(spark, tables_dir, "person"))


def shopping_trips(spark: SparkSession, tables_dir: str, gap_hours: int = 2) -> DataFrame:
    """Receipts that a customer makes shortly after one another, also at different markets, as one trip each."""
    return customers.shopping_trips(*_t(spark, tables_dir, "customer_order", "order_details"), gap_hours=gap_hours)


def frequent_product_sets(spark: SparkSession, tables_dir: str, min_baskets: int = 20) -> DataFrame:
    """All sets of three or more products that are often bought on the same receipt."""
    return sales.frequent_product_sets(*_t(spark, tables_dir, "customer_order", "order_details"), min_baskets=min_baskets)


def active_customers_trend(spark: SparkSession, tables_dir: str, days: int = 28, summaries_dir: str | None = None) -> DataFrame:
    """Day by day, about how many different customers each market and the chain had in the last ``days`` days.

    The daily summaries are stored; ``operators.customers.active_customers`` answers any other period from them.
    """
    summaries = customers.daily_customer_summaries(*_t(spark, tables_dir, "customer_order"))
    return customers.active_customers_trend(write_new(summaries, _out(spark, summaries_dir, "customer-summaries")), days)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they buy."""
    return campaigns.customer_value_scores(*_t(spark, tables_dir, "customer_order", "order_details"))


def personal_offers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each card holder: never bought by them, but often bought with what they buy."""
    product, account, order, details = _t(spark, tables_dir, "product", "customer_account", "customer_order", "order_details")
    companions = stage(sales.products_bought_together(order, details), "companions")
    return campaigns.personal_offers(companions, product, account, order, details, k)


def price_change_effect(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """For every price change in the catalogue, the units sold in the ``days`` days before and after it."""
    product, feed, order, details = _t(spark, tables_dir, "product", "product_change", "customer_order", "order_details")
    history = stage(catalogue.price_history(product, feed), "price-history")
    return catalogue.price_change_effect(history, order, details, days)


def forget_inactive_customers(spark: SparkSession, tables_dir: str, cutoff: object = dt.datetime(2021, 1, 1),
                              out_dir: str | None = None) -> DataFrame:
    """Erase people whose account is older than ``cutoff`` and unused since; return all receipts, theirs as anonymous ones.

    The remaining people and accounts and the receipts are stored as tables of
    ``out_dir``. Running the job on its own result changes nothing.
    """
    person, account, order = _t(spark, tables_dir, "person", "customer_account", "customer_order")
    target = _out(spark, out_dir, "remaining-customers")
    forgotten = stage(customers.inactive_accounts(account, order, cutoff), "inactive-accounts")
    write_new(membership.delete_in_set(person, "id", forgotten, "person_id"), table_path(target, "person"))
    write_new(membership.delete_in_set(account, "person_id", forgotten, "person_id"), table_path(target, "customer_account"))
    return write_new(customers.anonymise_receipts(order, forgotten), table_path(target, "customer_order"))


def weekly_demand_forecast(spark: SparkSession, tables_dir: str, start: object = dt.datetime(2022, 12, 5)) -> DataFrame:
    """Units of each product category that every market will probably sell in each of the four weeks from ``start``."""
    category, product_category = [read_table(spark, tables_dir, name, CATEGORY_TABLES[name]) for name in ("category", "product_category")]
    market, order, details = _t(spark, tables_dir, "market", "customer_order", "order_details")
    return forecasts.weekly_demand_forecast(market, category, product_category, order, details, start)
