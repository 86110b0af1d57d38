"""Streaming jobs resume from their checkpoint without losing or repeating input; batch runs are restartable."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.operators.merge import apply_changes
from tillroll.plans import exports, jobs, runs
from tillroll.session import committed, remove_folder, shared_dir
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs as streams


def split_table(spark, tables_dir, name, target, parts):
    """Store one table as ``parts`` files in ``target/<name>.parquet/`` and return the file paths."""
    df = read_table(spark, tables_dir, name)
    folder = target / f"{name}.parquet"
    df.repartition(parts).write.parquet(str(folder))
    return sorted(folder.glob("part-*.parquet"))


def staged_source(spark, small_dir, tmp_path, name, parts=4):
    """A table set whose ``name`` table arrives in two halves: the first half now, the rest later."""
    full = tmp_path / "full"
    files = split_table(spark, small_dir, name, full, parts)
    arriving = tmp_path / "arriving" / f"{name}.parquet"
    arriving.mkdir(parents=True)
    for f in files[: parts // 2]:
        shutil.copy(f, arriving / f.name)
    rest = files[parts // 2:]
    glob = str(tmp_path / "arriving" / f"{{{name}.parquet}}")
    return glob, arriving, rest


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_spend_resumes_without_double_counting(spark, small_dir, tmp_path):
    glob, arriving, rest = staged_source(spark, small_dir, tmp_path, "order_details")
    state = str(tmp_path / "state")
    first = streams.order_spend_stream(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    assert first.count() > 0
    for f in rest:
        shutil.copy(f, arriving / f.name)
    final = streams.order_spend_stream(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    expected = jobs.spend_by_customer(spark, small_dir).select("customer_id", "total_expenses")
    assert_same_rows(rows(final), rows(expected))
    snapshots = sorted(p.name for p in (tmp_path / "state" / "snapshots").iterdir())
    assert len(snapshots) == 2
    again = streams.order_spend_stream(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    assert_same_rows(rows(again), rows(expected))
    assert sorted(p.name for p in (tmp_path / "state" / "snapshots").iterdir()) == snapshots


def test_catalogue_stream_applies_late_changes_by_time(spark, small_dir, tmp_path):
    glob, arriving, rest = staged_source(spark, small_dir, tmp_path, "product_change")
    state = str(tmp_path / "state")
    streams.product_change_stream(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    for f in rest:
        shutil.copy(f, arriving / f.name)
    final = streams.product_change_stream(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    product, feed = read_table(spark, small_dir, "product"), read_table(spark, small_dir, "product_change")
    assert_same_rows(rows(final), rows(apply_changes(product, feed)))


def test_hourly_receipts_resume_and_set_late_receipts_aside(spark, small_dir, tmp_path):
    glob, arriving, rest = staged_source(spark, small_dir, tmp_path, "customer_order")
    state = tmp_path / "state"
    streams.market_hourly_receipts_stream(spark, small_dir, str(state), max_files_per_trigger=1, source_glob=glob)
    for f in rest:
        shutil.copy(f, arriving / f.name)
    final = streams.market_hourly_receipts_stream(spark, small_dir, str(state), max_files_per_trigger=1,
                                                  source_glob=glob)
    order = read_table(spark, small_dir, "customer_order")
    assert final.agg(F.sum("receipts") + F.sum("late")).first()[0] == order.count()
    late_total = final.agg(F.sum("late")).first()[0]
    assert spark.read.parquet(str(state / "late")).count() == late_total > 0


def test_export_stream_resumes(spark, small_dir, tmp_path):
    glob, arriving, rest = staged_source(spark, small_dir, tmp_path, "export_line")
    state = str(tmp_path / "state")
    streams.export_stream_ingest(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    for f in rest:
        shutil.copy(f, arriving / f.name)
    final = streams.export_stream_ingest(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    again = streams.export_stream_ingest(spark, small_dir, state, max_files_per_trigger=1, source_glob=glob)
    batch = streams.export_stream_ingest(spark, small_dir, str(tmp_path / "one-go"))
    assert_same_rows(rows(final), rows(batch))
    assert_same_rows(rows(again), rows(batch))


def test_ingest_rerun_appends_no_file_twice(spark, small_dir, tmp_path):
    state = str(tmp_path / "ingest")
    first = exports.ingest_order_exports(spark, small_dir, state)
    second = exports.ingest_order_exports(spark, small_dir, state)
    assert second.count() == first.count()
    assert spark.read.parquet(f"{state}/quarantine/*").where("reason is not null").count() > 0


def test_reports_run_records_errors_and_continues(spark, small_dir, tmp_path, monkeypatch):
    from tillroll.plans import reports

    def broken(*_):
        raise RuntimeError("made-up failure for the test")

    patched = dict(reports.REPORTS)
    patched["customers_above_avg_spend"] = (patched["customers_above_avg_spend"][0], broken)
    monkeypatch.setattr(runs, "REPORTS", patched)
    out = {r.report: r for r in runs.market_reports_run(spark, small_dir, str(tmp_path / "reports")).collect()}
    assert out["customers_above_avg_spend"].row_count is None and "made-up" in out["customers_above_avg_spend"].error
    assert out["orders_above_avg_lines"].row_count == jobs.orders_above_avg_lines(spark, small_dir).count()
    assert (tmp_path / "reports" / "orders_above_avg_lines").exists()


def test_grading_compares_reports_with_their_sql_and_keeps_differences(spark, small_dir, tmp_path, monkeypatch):
    from tillroll.plans import reports
    assert all(r.passed for r in runs.grade_report_results(spark, small_dir).collect())

    def miscounted(order, details):
        report = reports.orders_above_avg_lines(order, details)
        return report.withColumn("items_count", F.col("items_count") + F.when(F.col("order_id") % 7 == 0, 1).otherwise(0))

    def broken(*_):
        raise RuntimeError("made-up failure for the test")

    patched = dict(reports.REPORTS)
    patched["orders_above_avg_lines"] = (patched["orders_above_avg_lines"][0], miscounted)
    patched["customers_above_avg_spend"] = (patched["customers_above_avg_spend"][0], broken)
    monkeypatch.setattr(runs, "REPORTS", patched)
    graded = {r.report: r for r in runs.grade_report_results(spark, small_dir, out_dir=str(tmp_path / "out")).collect()}
    assert {name for name, r in graded.items() if r.passed} == {"products_above_min_multiple"}
    differing = spark.read.parquet(str(tmp_path / "out" / "orders_above_avg_lines"))
    assert differing.count() == graded["orders_above_avg_lines"].different_rows > 0
    assert differing.where("actual.c1 = expected.c1 + 1").count() == differing.count()


def test_export_stream_sets_each_line_aside_once(spark, small_dir, tmp_path):
    from tillroll.schema import TABLES
    # made-up export with a wrong types line, beside the stored ones
    wrong = [("exports/wrong.csv", 1, "customer_order_id,product_id,price_with_discount,product_amount"),
             ("exports/wrong.csv", 2, "TEXT"), ("exports/wrong.csv", 3, "1,1,1.0,1")]
    lines = read_table(spark, small_dir, "export_line")
    (lines.unionByName(spark.createDataFrame(wrong, TABLES["export_line"]))
     .write.parquet(str(tmp_path / "tables" / "export_line.parquet")))
    glob, state = str(tmp_path / "tables" / "{export_line.parquet}"), tmp_path / "state"
    streams.export_stream_ingest(spark, small_dir, str(state), source_glob=glob)
    first = spark.read.parquet(str(state / "quarantine" / "*"))
    stored = first.count()
    assert first.where("file_name = 'exports/wrong.csv'").count() == 3 < stored
    streams.export_stream_ingest(spark, small_dir, str(state), source_glob=glob)
    assert spark.read.parquet(str(state / "quarantine" / "*")).count() == stored


def test_sql_batch_reports_errors_per_statement(spark, small_dir):
    out = {r.statement: r for r in runs.run_sql(spark, small_dir, {
        "good": "SELECT COUNT(*) FROM product", "bad": "SELECT no_such_column FROM product"}).collect()}
    assert out["good"].row_count == 1 and out["good"].error is None
    assert out["bad"].row_count is None and out["bad"].error


def test_sql_batch_runs_every_value_and_keeps_results(spark, small_dir, tmp_path):
    from tillroll.sources.sql_batch import read_result
    statements = {"divided": "SELECT id / 0 FROM product", "raised": "SELECT raise_error('boom') FROM product",
                  "both/ids": "SELECT id, id, NULL AS nothing, price FROM product ORDER BY price DESC, id",
                  "empty": "SELECT id FROM product WHERE id < 0"}
    out = {r.statement: r for r in runs.run_sql(spark, small_dir, statements, results_dir=str(tmp_path / "r")).collect()}
    assert "DIVIDE_BY_ZERO" in out["divided"].error and "boom" in out["raised"].error
    assert (out["both/ids"].column_names, out["both/ids"].column_types) == ("id,id,nothing,price", "bigint,bigint,void,decimal(18,4)")
    assert (out["empty"].row_count, out["empty"].column_names) == (0, "id")
    stored, direct = read_result(spark, str(tmp_path / "r"), "both/ids"), spark.sql(statements["both/ids"])
    assert stored.dtypes == direct.dtypes and rows(stored) == rows(direct)


def test_reports_go_on_without_a_table_that_others_need(spark, small_dir, tmp_path):
    from tillroll.schema import TABLES
    for name in set(TABLES) - {"person"}:
        read_table(spark, small_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = {r.report: r.error for r in runs.market_reports_run(spark, str(tmp_path)).collect()}
    assert "person" in out.pop("customers_above_avg_spend") and set(out.values()) == {None}


def test_ingest_ignores_runs_that_stopped_while_committing(spark, small_dir, tmp_path):
    state = tmp_path / "state"
    first = exports.ingest_order_exports(spark, small_dir, str(state)).count()
    commit = next((state / "registry").iterdir())
    (commit / "_SUCCESS").unlink()  # as if the run had stopped before its last file was written
    assert exports.ingest_order_exports(spark, small_dir, str(state)).count() == first
    assert exports.ingest_order_exports(spark, small_dir, str(state)).count() == first


def test_ingest_starts_before_any_export_arrives(spark, small_dir, tmp_path):
    from tillroll.schema import TABLES
    for name in TABLES:
        table = read_table(spark, small_dir, name)
        (table.limit(0) if name == "export_line" else table).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    state = str(tmp_path / "state")
    before = exports.ingest_order_exports(spark, str(tmp_path / "none"), state).count()
    after = exports.ingest_order_exports(spark, small_dir, state).count()
    assert before == read_table(spark, small_dir, "order_details").count() < after


def test_a_half_written_snapshot_does_not_block_the_stream(spark, small_dir, tmp_path):
    state = tmp_path / "state"
    expected = rows(streams.order_spend_stream(spark, small_dir, str(state)))
    for success in (state / "snapshots").rglob("_SUCCESS"):
        success.unlink()  # as if the run had stopped while writing its snapshot
    assert_same_rows(rows(streams.order_spend_stream(spark, small_dir, str(state))), expected)


def test_sql_batch_from_a_folder_of_files(spark, small_dir, tmp_path):
    (tmp_path / "sql").mkdir()
    (tmp_path / "sql" / "b_count.sql").write_text("\ufeffSELECT COUNT(*) FROM order_details;\n", encoding="utf-8")
    (tmp_path / "sql" / "a_markets.sql").write_text("SELECT * FROM market", encoding="utf-8")
    out = runs.run_sql(spark, small_dir, sql_dir=str(tmp_path / "sql")).collect()
    markets = read_table(spark, small_dir, "market").count()
    assert [(r.statement, r.row_count, r.error) for r in out] == [("a_markets", markets, None), ("b_count", 1, None)]


def test_copy_refuses_an_existing_target(spark, small_dir, tmp_path):
    (tmp_path / "exists").mkdir()
    with pytest.raises(FileExistsError):
        jobs.copy_tables(spark, small_dir, str(tmp_path / "exists"))


def test_load_tables_names_the_table_that_does_not_match(spark, small_dir, tmp_path):
    from tillroll.schema import TABLES
    from tillroll.sources.tables import SchemaMismatch, load_tables
    for name in TABLES:
        df = read_table(spark, small_dir, name)
        if name == "product":
            df = df.withColumn("price", F.col("price").cast("double"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="table product"):
        load_tables(spark, str(tmp_path))


def test_ingest_in_two_runs_equals_one_run(spark, small_dir, tmp_path):
    from tillroll.schema import TABLES
    lines = read_table(spark, small_dir, "export_line")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first_half = set(names[: len(names) // 2])
    part, whole = tmp_path / "part", tmp_path / "whole"
    for name in TABLES:
        df = read_table(spark, small_dir, name)
        df.write.parquet(str(whole / f"{name}.parquet"))
        if name == "export_line":
            df = df.where(F.col("file_name").isin(*first_half))
        df.write.parquet(str(part / f"{name}.parquet"))
    state = str(tmp_path / "state")
    exports.ingest_order_exports(spark, str(part), state)
    two_runs = exports.ingest_order_exports(spark, str(whole), state)
    one_run = exports.ingest_order_exports(spark, str(whole), str(tmp_path / "fresh"))
    assert_same_rows(rows(two_runs), rows(one_run))
    outcomes = spark.read.parquet(f"{state}/registry/*").groupBy("file_name").count()
    assert outcomes.where("count > 1").count() == 0 and outcomes.count() == len(names)


def test_load_tables_names_a_missing_table(spark, small_dir, tmp_path):
    from tillroll.schema import TABLES
    from tillroll.sources.tables import SchemaMismatch, load_tables
    for name in TABLES:
        if name != "person":
            read_table(spark, small_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="table person"):
        load_tables(spark, str(tmp_path))


def test_report_runs_leave_only_their_results(spark, small_dir, tmp_path):
    before = committed(spark, shared_dir(spark))
    run = runs.market_reports_run(spark, small_dir, str(tmp_path / "reports"))
    assert run.where("error IS NOT NULL").isEmpty()
    assert committed(spark, shared_dir(spark)) == before


def test_only_own_folders_are_removed(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        remove_folder(spark, str(tmp_path / "kept"))
    assert (tmp_path / "kept").exists()
