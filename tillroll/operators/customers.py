"""Customers over time: who comes back, how often, and which accounts are one person's."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.literals import wall_clock
from tillroll.operators.reconcile import with_position
from tillroll.operators.sales import receipt_spend
from tillroll.operators.sequences import with_next, with_run
from tillroll.schema import MONEY_SUM
from tillroll.session import stage

MICROSECONDS_PER_DAY = 86_400_000_000.0


def cohort_retention(customer_order: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the cohort's ``customers``, how many were ``active``, their share.

    Each customer is reduced to the set of months in which they bought, which
    is combined before the shuffle and stays small however often they buy.
    """
    month = F.year("operation_time") * 12 + F.month("operation_time") - 1
    active_months = (customer_order.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                     .agg(F.collect_set(month).alias("months")))
    active = (active_months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("month_no"))
              .agg(F.count(F.lit(1)).alias("active")))
    # every customer is active in their first month, so the largest count is the cohort's size
    size = F.max("active").over(Window.partitionBy("first"))
    first_day = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return active.select(first_day.alias("cohort"), "month_no", size.alias("customers"), "active",
                         (F.col("active") / size).alias("retention"))


def _middle(position: Column, count: Column) -> Column:
    """Whether a 0-based position is the middle one of ``count`` sorted values, or one of the middle two."""
    return (position == F.floor((count - 1) / 2)) | (position == F.floor(count / 2))


def purchase_gaps(customer_order: DataFrame) -> DataFrame:
    """Per customer with two or more receipts: ``gaps``, their median in days and the median of all customers' gaps.

    Medians are exact. Values are sorted in ranges over the whole cluster and
    the middle ones picked by number, so a very frequent customer needs no
    task of their own.
    """
    visits = customer_order.where(F.col("customer_id").isNotNull()).select("customer_id", "operation_time")
    elapsed = F.expr("timestampdiff(MICROSECOND, operation_time, next_time)") / F.lit(MICROSECONDS_PER_DAY)
    gaps = stage(with_next(visits, "customer_id", "operation_time", "next_time").where("next_time IS NOT NULL")
                 .select("customer_id", elapsed.alias("days")), "purchase-gaps")
    ranked = with_position(gaps.orderBy("customer_id", "days"))
    spans = ranked.groupBy("customer_id").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("gaps"))
    own = (ranked.join(spans, "customer_id").where(_middle(F.col("position") - F.col("start"), F.col("gaps")))
           .groupBy("customer_id", "gaps").agg(F.avg("days").alias("median_gap_days")))
    everyone = with_position(gaps.select("days").orderBy("days"))
    chain = everyone.where(_middle(F.col("position"), F.lit(gaps.count()))).agg(F.avg("days")).first()[0]
    return own.withColumn("chain_median_gap_days", F.lit(chain).cast("double"))


def account_survivors(customer_account: DataFrame, person: DataFrame) -> DataFrame:
    """Every account with ``survivor``, the smallest person id among the accounts of the same person.

    People are the same when surname, name and birth date are known and equal,
    letter case and surrounding spaces aside.
    """
    identity = ["_surname", "_name", "birth_date"]
    known = (person.select(F.col("id").alias("person_id"), F.lower(F.trim("surname")).alias("_surname"),
                           F.lower(F.trim("name")).alias("_name"), "birth_date").dropna()
             .join(customer_account.select("person_id"), "person_id", "left_semi"))
    repeated = (known.groupBy(*identity).agg(F.min("person_id").alias("survivor"), F.max("person_id").alias("_last"))
                .where(F.col("survivor") < F.col("_last")))
    moves = known.join(repeated, identity).select("person_id", "survivor")
    return (customer_account.join(moves, "person_id", "left")
            .withColumn("survivor", F.coalesce("survivor", "person_id")))


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """One account per survivor, with the first card among its accounts, and how many ``accounts`` it was."""
    first_card = F.min(F.when(F.col("card_number").isNotNull(), F.struct("person_id", "card_number")))
    return (accounts.groupBy("survivor")
            .agg(first_card["card_number"].alias("card_number"),
                 F.min_by("registered_at", "person_id").alias("registered_at"), F.count(F.lit(1)).alias("accounts"))
            .withColumnRenamed("survivor", "person_id"))


def move_receipts(customer_order: DataFrame, moved: DataFrame) -> DataFrame:
    """The receipts with those of merged-away accounts (``person_id``) given to their ``survivor``."""
    owner = moved.select(F.col("person_id").alias("customer_id"), "survivor")
    return (customer_order.join(owner, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("survivor", "customer_id")).select(*customer_order.columns))


def inactive_accounts(customer_account: DataFrame, customer_order: DataFrame, cutoff: object) -> DataFrame:
    """``person_id`` of the accounts registered before ``cutoff`` without a receipt since, each once.

    An account whose time of registration is unknown does not count as inactive.
    """
    since = wall_clock(cutoff, "timestamp_ntz")
    active = customer_order.where(F.col("operation_time") >= since).select(F.col("customer_id").alias("person_id"))
    return (customer_account.where(F.col("person_id").isNotNull()).groupBy("person_id")
            .agg(F.max("registered_at").alias("registered_at")).where(F.col("registered_at") < since)
            .select("person_id").join(active, "person_id", "left_anti"))


def anonymise_receipts(customer_order: DataFrame, forgotten: DataFrame) -> DataFrame:
    """The receipts, those of the ``forgotten`` people (``person_id``, each once) without their customer."""
    gone = forgotten.select(F.col("person_id").alias("customer_id"), F.lit(True).alias("_gone"))
    return (customer_order.join(gone, "customer_id", "left")
            .withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*customer_order.columns))


def shopping_trips(customer_order: DataFrame, order_details: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Receipts of a customer less than ``gap_hours`` apart as one trip, at whatever markets.

    Per trip: ``customer_id``, ``trip_start`` and ``trip_end`` (its first and last
    receipt), ``receipts``, ``markets`` and exact ``spend``. A customer with very many
    receipts is spread over many tasks.
    """
    visits = customer_order.where(F.col("customer_id").isNotNull()).join(
        receipt_spend(order_details).withColumnRenamed("customer_order_id", "id"), "id", "left")
    visits = visits.select("customer_id", "operation_time", "market_id", "spend")

    def new_trip(before: Callable[[str], Column]) -> Column:
        parted = F.col("operation_time") >= before("operation_time") + F.make_dt_interval(hours=F.lit(gap_hours))
        return F.coalesce((F.col("customer_id") != before("customer_id")) | parted, F.lit(True))

    return (with_run(visits, ["customer_id", "operation_time"], new_trip, "trip").groupBy("customer_id", "trip")
            .agg(F.min("operation_time").alias("trip_start"), F.max("operation_time").alias("trip_end"),
                 F.count(F.lit(1)).alias("receipts"), F.size(F.collect_set("market_id")).cast("long").alias("markets"),
                 F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"))
            .drop("trip"))


def daily_customer_summaries(customer_order: DataFrame, precision: int = 14) -> DataFrame:
    """Per market and day with receipts: a sketch of the identified customers, which can be merged with others.

    A sketch takes 2 ** ``precision`` bytes at most, whatever the number of
    customers; 14 gives a standard error below 1 %.
    """
    return (customer_order.groupBy("market_id", F.col("operation_time").cast("date").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", precision).alias("customers")))


def active_customers(summaries: DataFrame, first_day: object, last_day: object) -> DataFrame:
    """Estimate the different customers of a period, both days included, from daily summaries alone.

    One row per market with receipts in the period, and one with a null ``market_id`` for all markets together.
    """
    period = summaries.where(F.col("day").between(wall_clock(first_day, "date"), wall_clock(last_day, "date")))
    return (period.cube("market_id").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))
            .select("market_id", "active_customers"))


def active_customers_trend(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For every day from the first to the last of ``summaries``: the different customers of the last ``days`` days.

    One row per market and day, and one per day with a null ``market_id`` for all
    markets together. The work depends on the number of markets and days only.
    """
    chain = summaries.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    known = summaries.unionByName(chain.withColumn("market_id", F.lit(None).cast("bigint")))
    span = (summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.collect_set("market_id").alias("markets"))
            .where("first IS NOT NULL"))
    markets = F.array_append("markets", F.lit(None).cast("bigint"))
    calendar = (span.select(F.explode(F.sequence("first", "last")).alias("day"), markets.alias("markets"))
                .select("day", F.explode("markets").alias("market_id")))
    daily = calendar.alias("c").join(known.alias("k"), F.expr("c.day = k.day AND c.market_id <=> k.market_id"), "left")
    recent = Window.partitionBy("c.market_id").orderBy(F.unix_date("c.day")).rangeBetween(1 - days, 0)
    merged = daily.select("c.market_id", "c.day", F.hll_union_agg("customers").over(recent).alias("customers"))
    return merged.select("market_id", "day", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("active_customers"))
