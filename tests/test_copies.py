"""Repair of stored copies: equal afterwards, and only differing ranges are written."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillroll.operators.copies import RangedCopy, differing_keys, differing_parts

COLUMNS = "id long, product long, n int"


def table(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def contents(df):
    return Counter(tuple(r) for r in df.collect())


def changed(rng, rows):
    """Some rows dropped, repeated, changed and added."""
    kept = [row for row in rows if rng.random() > 0.05]
    kept += rng.choices(rows, k=3)
    return [(i, None if rng.random() < 0.03 else p, n) for i, p, n in kept] + [(rng.randrange(2000), 1, 1)]


def test_random_tables_are_equal_after_each_repair(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(2000)]), rng.choice([None, 1, 2]), rng.randrange(3)) for _ in range(900)]
    copy = RangedCopy(str(tmp_path / "copy"), table(spark, []).schema, "id", keys_per_part=100)
    copy.store(table(spark, rows))
    for _ in range(3):
        new = changed(rng, rows)
        report = {r.id: (r.source_lines, r.copy_lines) for r in copy.repair(table(spark, new)).collect()}
        before, after = ({key: Counter(row for row in side if row[0] == key) for key in {r[0] for r in [*rows, *new]}} for side in (rows, new))
        assert report == {key: (after[key].total(), before[key].total()) for key in before if before[key] != after[key]}
        assert contents(copy.read(spark)) == Counter(new)
        rows = new


def test_only_differing_ranges_are_written(spark, tmp_path):
    rows = [(i, i % 7, 1) for i in range(1000)]
    copy = RangedCopy(str(tmp_path / "copy"), table(spark, []).schema, "id", keys_per_part=100)
    copy.store(table(spark, rows))
    copy.repair(table(spark, [row for row in rows if not 300 <= row[0] < 400 and row[0] != 555]))
    first, second = sorted((tmp_path / "copy" / "rows").iterdir())
    assert len(list(first.glob("part=*"))) == 10
    assert [p.name for p in second.glob("part=*")] == ["part=5"]  # range 3 is empty now
    assert copy.read(spark).count() == 899
    copy.repair(copy.read(spark))
    assert len(list((tmp_path / "copy" / "rows").iterdir())) == 2


def test_rows_are_computed_once_to_store_them(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    copy = RangedCopy(str(tmp_path / "copy"), table(spark, []).schema, "id", keys_per_part=10)
    copy.store(table(spark, [(i, 1, 1) for i in range(50)]).mapInArrow(counted, COLUMNS))
    assert read.value == 50 and copy.read(spark).count() == 50


def test_rows_are_compared_with_one_shuffle(spark):
    side = table(spark, [(1, 1, 1)])
    plan = differing_keys(side, side, "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_stopped_repair_changes_nothing(spark, tmp_path):
    rows = [(i, 1, 1) for i in range(50)]
    copy = RangedCopy(str(tmp_path / "copy"), table(spark, []).schema, "id", keys_per_part=10)
    copy.store(table(spark, rows))
    copy.repair(table(spark, rows[:20]))
    newest = max((tmp_path / "copy" / "parts").iterdir())
    (newest / "_SUCCESS").unlink()  # as if the run had stopped before its list of ranges was complete
    assert contents(copy.read(spark)) == Counter(rows)
    assert copy.repair(table(spark, rows[:20])).count() == 30
    assert contents(copy.read(spark)) == Counter(rows[:20])


def test_refuses_a_second_first_copy_and_a_missing_one(spark, tmp_path):
    copy = RangedCopy(str(tmp_path / "copy"), table(spark, []).schema, "id")
    with pytest.raises(FileNotFoundError):
        copy.read(spark)
    copy.store(table(spark, []))
    assert copy.read(spark).isEmpty() and copy.repair(table(spark, [(1, 1, 1)])).count() == 1
    with pytest.raises(FileExistsError):
        copy.store(table(spark, []))


def test_checksums_tell_where_a_null_is_and_how_often_rows_repeat(spark):
    def parts(rows):
        return spark.createDataFrame(rows, "a long, b long, part long")
    left = parts([(1, None, 1), (2, 2, 2), (2, 2, 2), (3, 3, 3), (4, 4, 3)])
    right = parts([(None, 1, 1), (2, 2, 2), (4, 4, 3), (3, 3, 3)])
    assert sorted(r.part for r in differing_parts(left, right).collect()) == [1, 2]
