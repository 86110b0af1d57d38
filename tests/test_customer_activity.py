"""Trips, active customers, product sets, misspelled people and live revenue: edges that the SQL comparison does not reach."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_rows
from tests.test_oracles import STREAM_SQL
from tests.test_streams_and_runs import rows, staged_source
from tillroll.operators import customers, people, sales
from tillroll.operators.sequences import with_run
from tillroll.plans import jobs
from tillroll.schema import TABLES
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs as streams


def test_runs_cross_the_chunks_they_are_counted_in(spark):
    rng = random.Random(1)
    values = sorted(rng.randrange(300) for _ in range(500))
    table = spark.createDataFrame([(v,) for v in values], "v int")
    found = with_run(table, ["v"], lambda before: F.coalesce(F.col("v") > before("v") + 1, F.lit(True)), "run", chunk_rows=7)
    expected, run = Counter(), 0
    for before, value in zip([-9, *values], values):
        run += value > before + 1
        expected[value, run] += 1
    assert Counter((r.v, r.run) for r in found.collect()) == expected


def test_trips_part_at_exactly_two_hours(spark):
    at = dt.datetime(2021, 5, 1, 10)
    steps = [dt.timedelta(0), dt.timedelta(hours=1, minutes=59, seconds=59, microseconds=999_999), dt.timedelta(hours=2), dt.timedelta(0)]
    times = [at + sum(steps[:i + 1], dt.timedelta(0)) for i in range(4)]
    orders = spark.createDataFrame([(i, 5, 1 + i % 2, t, t) for i, t in enumerate(times)], TABLES["customer_order"])
    trips = customers.shopping_trips(orders, spark.createDataFrame([], TABLES["order_details"])).orderBy("trip_start").collect()
    assert [(t.trip_start, t.trip_end, t.receipts, t.markets, t.spend) for t in trips] == [
        (times[0], times[1], 2, 2, 0), (times[2], times[3], 2, 2, 0)]


def test_active_customers_are_within_five_percent(spark, small_dir, tmp_path):
    order = read_table(spark, small_dir, "customer_order")
    visits = [(r.market_id, r.day, r.customer_id) for r in order.select("market_id", F.to_date("operation_time").alias("day"), "customer_id").collect()]
    days = [day for _, day, _ in visits]
    seen = defaultdict(set)
    for market, day, customer in visits:
        if customer is not None:
            for later in range(28):
                seen[market, day + dt.timedelta(later)].add(customer)
                seen[None, day + dt.timedelta(later)].add(customer)
    found = {(r.market_id, r.day): r.active_customers for r in jobs.active_customers_trend(spark, small_dir, summaries_dir=str(tmp_path / "s")).collect()}
    span = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    assert set(found) == {(market, day) for market in {None, *(m for m, _, _ in visits)} for day in span}
    assert all(abs(n - len(seen[key])) <= 0.05 * len(seen[key]) for key, n in found.items())

    year = {r.market_id: r.active_customers for r in customers.active_customers(
        spark.read.parquet(str(tmp_path / "s")), "2021-01-01", "2021-12-31").collect()}
    exact = len({c for _, day, c in visits if day.year == 2021 and c is not None})
    assert abs(year[None] - exact) <= 0.05 * exact and len(year) > 1


def test_product_sets_equal_counting_all_of_them(spark):
    rng = random.Random(2)
    baskets = [rng.sample(range(1, 9), rng.randrange(0, 7)) for _ in range(150)]
    lines = [(order, product, 1, 1) for order, basket in enumerate(baskets) for product in [*basket, *basket[:1], None]]
    lines += [(999, product, 1, 1) for product in range(1, 9)] * 30  # a receipt that does not exist
    details = spark.createDataFrame(lines, "customer_order_id long, product_id long, price_with_discount int, product_amount int")
    counts = Counter(tuple(found) for basket in baskets for n in range(3, 9) for found in combinations(sorted(basket), n))
    for least in (1, 5, 20, 1000):
        found = sales.frequent_product_sets(spark.range(150), details, min_baskets=least)
        assert {tuple(r.products): r.baskets for r in found.collect()} == {s: n for s, n in counts.items() if n >= least}


def typed_wrong(a, b):
    """Whether one letter added, left out, replaced or swapped with its neighbour turns ``a`` into ``b``."""
    if len(a) == len(b):
        off = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_keys_of_misspelled_names_are_not_broadcast(spark):
    values = spark.range(100).selectExpr("concat('name', id) AS surname", "'a' AS name", "'2000-01-01' AS birth_date")
    near = people.one_error_apart(values, ["name", "birth_date"], "surname")
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_misspelled_people_equal_comparing_all(spark):
    rng = random.Random(3)
    born = [dt.date(1990, 1, 10), dt.date(1990, 10, 10), dt.date(1990, 1, 1), dt.date(1991, 1, 10), None]
    people_rows = [(i, rng.choice(["", " "]) + "".join(rng.choices("aAé", k=rng.randrange(0, 5))), rng.choice(["", "b", "Bb", "bc", "cb", None]), rng.choice(born))
                   for i in range(250)]
    expected = set()
    known = [(i, s.strip(" ").lower(), n.strip(" ").lower(), str(b)) for i, s, n, b in people_rows if None not in (s, n, b)]
    for (i, *a), (j, *b) in combinations(known, 2):
        off = [k for k in range(3) if a[k] != b[k]]
        if len(off) == 1 and typed_wrong(a[off[0]], b[off[0]]):
            expected.add((i, j, ["surname", "name", "birth_date"][off[0]]))
    found = people.misspelled_duplicates(spark.createDataFrame(people_rows, TABLES["person"])).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_live_revenue_whatever_arrives_first(spark, small_dir, tmp_path):
    lines_glob, lines_dir, more_lines = staged_source(spark, small_dir, tmp_path / "lines", "order_details")
    receipts_glob, receipts_dir, more_receipts = staged_source(spark, small_dir, tmp_path / "receipts", "customer_order")
    state = str(tmp_path / "state")

    def run():
        return streams.market_revenue_stream(spark, small_dir, state, 1, receipts_glob, lines_glob)

    partial = rows(run())
    for files, folder in ((more_lines, lines_dir), (more_receipts, receipts_dir)):
        for file in files:
            shutil.copy(file, folder / file.name)
        final = rows(run())
    expected = duckdb_rows(small_dir, (STREAM_SQL / "market_revenue_stream.sql").read_text())[1]
    assert 0 < sum(r[2] for r in partial) < sum(r[2] for r in expected)
    assert_same_rows(final, expected)
    assert_same_rows(rows(run()), expected)
