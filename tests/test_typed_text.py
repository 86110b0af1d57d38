"""The typed text layout: export parsing rules, re-delivery detection and round trips of our own files."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.sources.typed_csv import (
    NAMES_LINE,
    TYPES_LINE,
    number_lines,
    parse_exports,
    read_typed_text,
    redelivered_files,
    write_typed_text,
)

BOM = "﻿"


def export_rows(files: dict[str, list[str]]):
    return [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def lines(spark):
    # made-up export files for the test
    files = {
        "a.csv": [NAMES_LINE, TYPES_LINE, "1,2,3.5,4", " 5 , 6 ,7, 8 ", "9,,1.2345,1", "-3,4,0.1,2", ""],
        "b.csv": [BOM + NAMES_LINE, TYPES_LINE, "10,11,12,13"],
        "c.csv": ["id,product,price,amount", TYPES_LINE, "1,2,3,4"],
        "d.csv": [NAMES_LINE, TYPES_LINE, "N/A,1,2,3", "1,abc,2,3", "1,2,1,5,3", "1,2,3", "free text",
                  "1,2,3.12345,1", "1,2,-3,1", "1,2,3,99999999999", "99999999999999999999,1,1,1", "1,2,+3,1",
                  "1,2,3,4,"],
        "e.csv": [NAMES_LINE, TYPES_LINE, "1,2,3.5,4", " 5 , 6 ,7, 8 ", "9,,1.2345,1", "-3,4,0.1,2", ""],
        "f.csv": [NAMES_LINE, TYPES_LINE, "1,2,3.5,4"],
    }
    return spark.createDataFrame(export_rows(files), "file_name string, line_no int, line string")


def test_records_follow_the_field_rules(lines):
    records, rejects = parse_exports(lines)
    got = sorted((r.file_name, r.line_no, r.customer_order_id, r.product_id, r.price_with_discount,
                  r.product_amount) for r in records.where(F.col("file_name").isin("a.csv", "b.csv")).collect())
    assert got == [("a.csv", 3, 1, 2, Decimal("3.5"), 4), ("a.csv", 4, 5, 6, Decimal("7"), 8),
                   ("a.csv", 5, 9, None, Decimal("1.2345"), 1), ("a.csv", 6, -3, 4, Decimal("0.1"), 2),
                   ("b.csv", 3, 10, 11, Decimal("12"), 13)]


def test_malformed_lines_and_bad_files_are_quarantined(lines):
    records, rejects = parse_exports(lines)
    assert records.where(F.col("file_name") == "d.csv").count() == 0
    bad = {(r.file_name, r.line_no) for r in rejects.collect()}
    assert {("d.csv", n) for n in range(3, 14)} <= bad
    assert {("c.csv", n) for n in (1, 2, 3)} <= bad
    assert all(r.reason for r in rejects.collect())


def test_redeliveries_are_exact_copies_of_a_smaller_name(lines):
    assert {(r.file_name, r.original) for r in redelivered_files(lines).collect()} == {("e.csv", "a.csv")}


def test_round_trip_of_our_own_layout(spark, tmp_path):
    # made-up values covering nulls, an empty string, a comma, a quote and a row equal to the type line
    rows = [(1, "plain", 1.5), (2, None, None), (3, "", 0.25), (4, "a,b", 1e-7), (5, 'say "hi"', 1.5e19),
            (6, "INTEGER,CHAR,DOUBLE", -2.0)]
    df = spark.createDataFrame(rows, "id bigint, label string, value double").repartition(3)
    write_typed_text(df, str(tmp_path / "out"))
    back, rejects = read_typed_text(spark, str(tmp_path / "out"))
    assert rejects.count() == 0
    assert back.schema.simpleString() == "struct<id:bigint,label:string,value:double>"
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert "E" not in text.replace("INTEGER,CHAR,DOUBLE", "")


def test_round_trip_of_an_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "id bigint, price decimal(18,4)")
    write_typed_text(df, str(tmp_path / "empty"))
    back, _ = read_typed_text(spark, str(tmp_path / "empty"))
    assert back.count() == 0 and back.columns == ["id", "price"]


def test_sorted_results_keep_their_order(spark, tmp_path):
    df = spark.range(0, 5000, 1, 4).select((F.col("id") * 7 % 5000).alias("v")).orderBy("v")
    write_typed_text(df, str(tmp_path / "sorted"))
    back, _ = read_typed_text(spark, str(tmp_path / "sorted"), with_position=True)
    ordered = [r.v for r in back.orderBy("file_name", "line_no").collect()]
    assert ordered == list(range(5000))


def test_line_numbers_follow_each_file(spark, tmp_path):
    for name, count in (("x.txt", 3), ("y.txt", 5)):
        (tmp_path / "lines").mkdir(exist_ok=True)
        (tmp_path / "lines" / name).write_text("".join(f"{name}-{i}\n" for i in range(1, count + 1)))
    got = {(r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in
           number_lines(spark, str(tmp_path / "lines")).collect()}
    assert got == {(n, i, f"{n}-{i}") for n, c in (("x.txt", 3), ("y.txt", 5)) for i in range(1, c + 1)}


def test_numbers_ending_in_a_line_break_are_malformed(spark):
    from tillroll.functions.typed_text import integer_field, price_field
    fields = spark.createDataFrame([("4",), ("4\r",), ("2\n",)], "f string")
    assert [tuple(r) for r in fields.select(integer_field(F.col("f"))[1], price_field(F.col("f"))[1]).collect()] == [
        (True, True), (False, False), (False, False)]


def test_line_breaks_and_lone_nulls_read_back_unchanged(spark, tmp_path):
    # made-up titles with every character that the layout treats specially
    titles = ["one\ntwo", "carriage\r\nreturn", "back\\slash", "\\n as typed", "\\\\\n", 'say "a,b"\n', " spaced ", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id bigint, title string")
    write_typed_text(df, str(tmp_path / "titles"))
    records, rejects = read_typed_text(spark, str(tmp_path / "titles"))
    assert rejects.count() == 0
    assert [r.title for r in records.orderBy("id").collect()] == titles
    write_typed_text(df.select("title"), str(tmp_path / "alone"))
    alone, _ = read_typed_text(spark, str(tmp_path / "alone"))
    assert sorted(str(r.title) for r in alone.collect()) == sorted(map(str, titles))
