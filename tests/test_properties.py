"""Operators against brute-force Python on random small inputs that include nulls and repeats."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import above_mean, population_mean
from tillroll.operators import audits, membership, merge, reconcile
from tillroll.sources.typed_csv import NAMES_LINE, TYPES_LINE, classify_records, redelivered_files

FEW = settings(max_examples=12, deadline=None)
keys = st.lists(st.one_of(st.none(), st.integers(0, 4)), max_size=8)


def col_values(df, name):
    return Counter(r[name] for r in df.collect())


@FEW
@given(left=keys, right=keys)
def test_membership_filters_follow_sql_null_rules(spark, left, right):
    l_df = spark.createDataFrame([(k,) for k in left], "k bigint")
    r_df = spark.createDataFrame([(k,) for k in right], "r bigint")
    present = {k for k in right if k is not None}
    has_null = any(k is None for k in right)
    expect_in = Counter(k for k in left if k is not None and k in present)
    expect_not_in = Counter(k for k in left if not right or (
        k is not None and not has_null and k not in present))
    expect_not_exists = Counter(k for k in left if k is None or k not in present)
    assert col_values(membership.in_set(l_df, "k", r_df, "r"), "k") == expect_in
    assert col_values(membership.exists_match(l_df, "k", r_df, "r"), "k") == expect_in
    assert col_values(membership.not_in_set(l_df, "k", r_df, "r"), "k") == expect_not_in
    assert col_values(membership.not_exists_match(l_df, "k", r_df, "r"), "k") == expect_not_exists


rows2 = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.sampled_from("ab"))),
                 max_size=10)


@FEW
@given(left=rows2, right=rows2)
def test_compare_rows_is_the_multiset_difference(spark, left, right):
    schema = "k bigint, v string"
    out = reconcile.compare_rows(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema))
    got = {(r.k, r.v, r.side): r.surplus for r in out.collect()}
    lc, rc = Counter(left), Counter(right)
    want = {**{(*row, "left"): n for row, n in (lc - rc).items()},
            **{(*row, "right"): n for row, n in (rc - lc).items()}}
    assert got == want


@FEW
@given(values=rows2)
def test_key_audits_and_value_counts(spark, values):
    df = spark.createDataFrame(values, "k bigint, v string")
    groups = Counter(values)
    pk = {(r.k, r.v): r.n for r in audits.primary_key_violations(df, ["k", "v"]).collect()}
    assert pk == {g: n for g, n in groups.items() if n > 1 or None in g}
    uq = {(r.k, r.v): r.n for r in audits.unique_violations(df, ["k", "v"]).collect()}
    assert uq == {g: n for g, n in groups.items() if n > 1 and None not in g}
    vc = {r.k: r.n for r in audits.value_counts(df, "k").collect()}
    assert vc == {k: (0 if k is None else sum(1 for x, _ in values if x == k)) for k, _ in values}


money = st.one_of(st.none(), st.decimals(min_value=0, max_value=50, places=4, allow_nan=False))


@FEW
@given(values=st.lists(money, max_size=10))
def test_exact_mean_comparison(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,4)")
    n, total = population_mean(df, "v")
    got = Counter(r.v for r in df.where(above_mean(F.col("v"), n, total)).collect())
    present = [v for v in values if v is not None]
    mean = Fraction(sum(present, Decimal(0))) / len(present) if present else None
    assert got == Counter(v for v in present if mean is not None and Fraction(v) > mean)


change = st.tuples(st.integers(1, 4), st.sampled_from(["insert", "UPDATE", "delete", "Delete"]),
                   st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 3))


@FEW
@given(products=st.lists(st.integers(1, 5), unique=True, max_size=5), feed=st.lists(change, max_size=8))
def test_latest_change_wins_whatever_the_arrival_order(spark, products, feed):
    import datetime as dt
    table = spark.createDataFrame([(p, 1, Decimal("1.0000")) for p in products],
                                  "id bigint, product_title_id bigint, price decimal(18,4)")
    rows = [(i + 1, pid, op, title, Decimal("2.0000"), dt.datetime(2020, 1, 1) + dt.timedelta(days=day))
            for i, (pid, op, title, day) in enumerate(feed)]
    changes = spark.createDataFrame(rows + rows[:2], "change_id bigint, product_id bigint, op string, "
                                    "product_title_id bigint, price decimal(18,4), changed_at timestamp_ntz")
    want = {p: (1, Decimal("1.0000")) for p in products}
    latest = {}
    for change_id, pid, op, title, price, at in rows:
        if pid not in latest or (at, change_id) > latest[pid][0]:
            latest[pid] = ((at, change_id), op.lower(), title, price)
    for pid, (_, op, title, price) in latest.items():
        if op == "delete":
            want.pop(pid, None)
        else:
            want[pid] = (title, price)
    got = {r.id: (r.product_title_id, r.price) for r in merge.apply_changes(table, changes).collect()}
    assert got == want


field = st.one_of(st.sampled_from(["", " ", "7", " 12 ", "-3", "+3", "0012", "N/A", "1,5", "3.5", "3.", "3.12345",
                                   "99999999999999999999", "2147483648", "abc", ".5", "-0"]),
                  st.integers(-5, 99999).map(str))
record = st.lists(field, min_size=1, max_size=6).map(",".join)


def brute_force_parse(line: str):
    parts = line.split(",")
    if len(parts) != 4:
        return "bad"
    vals = [p.strip(" ") or None for p in parts]

    def integer(v, bits):
        return v is None or (re.fullmatch(r"-?[0-9]+", v) is not None and -2 ** (bits - 1) <= int(v) < 2 ** (bits - 1))

    def price(v):
        return v is None or (re.fullmatch(r"[0-9]+(\.[0-9]{0,4})?", v) is not None and Decimal(v) < Decimal(10) ** 14)

    ok = integer(vals[0], 64) and integer(vals[1], 64) and price(vals[2]) and integer(vals[3], 32)
    if not ok:
        return "bad"
    return (None if vals[0] is None else int(vals[0]), None if vals[1] is None else int(vals[1]),
            None if vals[2] is None else Decimal(vals[2]), None if vals[3] is None else int(vals[3]))


@FEW
@given(lines=st.lists(record, min_size=1, max_size=10))
def test_record_parsing_matches_a_plain_parser(spark, lines):
    rows = [("f", i + 3, line) for i, line in enumerate(lines)]
    parsed = classify_records(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    got = {r.line_no: ("bad" if r.reason else (r.customer_order_id, r.product_id, r.price_with_discount,
                                                 r.product_amount)) for r in parsed.collect()}
    want = {no: brute_force_parse(line) for _, no, line in rows if line != ""}
    assert got == want


@FEW
@given(files=st.lists(st.lists(st.sampled_from(["1,2,3,4", "5,6,7,8", ""]), max_size=3), min_size=1, max_size=5))
def test_redelivery_means_same_lines_as_a_smaller_name(spark, files):
    named = {f"f{i}": [NAMES_LINE, TYPES_LINE, *body] for i, body in enumerate(files)}
    rows = [(name, i + 1, line) for name, body in named.items() for i, line in enumerate(body)]
    got = {r.file_name for r in redelivered_files(
        spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()}
    want = {name for name, body in named.items() if any(other < name and named[other] == body for other in named)}
    assert got == want
