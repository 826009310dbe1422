"""Keyed merges on the worked write-mode cases, plus reruns and a hot key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstar.operators.merge import (
    dedupe_keep_last,
    insert_if_absent,
    keep_last_per_key,
    last_by_day,
    new_rows,
    replace_date_range,
    upsert_by_dated_key,
    upsert_by_key,
    without_equal_parts,
)

SCHEMA = "transaction_id string, transaction_date date, qty int"
BATCH_SCHEMA = "transaction_id string, transaction_date date, qty int, src_seq long"


def _day(n):
    return dt.date(2025, 1, n)


def _stored(spark):
    return spark.createDataFrame([("a", _day(1), 1), ("b", _day(2), 1), ("c", _day(3), 1), ("e", None, 1)], SCHEMA)


def _batch(spark):
    rows = [("a", _day(1), 5, 1), ("a", _day(1), 6, 2), ("d", _day(1), 7, 3), (None, _day(1), 9, 4)]
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def _rows(df):
    return sorted((r[0], r[1].day if r[1] else None, r[2]) for r in df.select("transaction_id", "transaction_date", "qty").collect())


def test_replace_date_range(spark):
    out = replace_date_range(_stored(spark), _batch(spark), _day(1), _day(2))
    assert _rows(out) == [("a", 1, 6), ("c", 3, 1), ("d", 1, 7), ("e", None, 1)]
    assert _rows(replace_date_range(out, _batch(spark), _day(1), _day(2))) == _rows(out)


def test_replace_with_empty_batch_changes_nothing(spark):
    empty = spark.createDataFrame([], BATCH_SCHEMA)
    assert _rows(replace_date_range(_stored(spark), empty, _day(1), _day(2))) == _rows(_stored(spark))


def test_upsert_by_key(spark):
    out = upsert_by_key(_stored(spark), _batch(spark))
    assert _rows(out) == [("a", 1, 6), ("b", 2, 1), ("c", 3, 1), ("d", 1, 7), ("e", None, 1)]
    assert _rows(upsert_by_key(out, _batch(spark))) == _rows(out)


def test_upsert_by_dated_key_matches_plain_upsert(spark):
    assert _rows(upsert_by_dated_key(_stored(spark), _batch(spark))) == _rows(upsert_by_key(_stored(spark), _batch(spark)))


def test_insert_if_absent_first_wins_and_stored_never_change(spark):
    out = insert_if_absent(_stored(spark), _batch(spark), "transaction_id", [F.col("src_seq")])
    assert _rows(out) == [("a", 1, 1), ("b", 2, 1), ("c", 3, 1), ("d", 1, 7), ("e", None, 1)]


def test_new_rows(spark):
    assert _rows(new_rows(_batch(spark).where("transaction_id is not null"), _stored(spark))) == [("d", 1, 7)]


def test_hot_key_collapses_before_the_shuffle(spark):
    # One key holding most rows: the per-key pick must be a partial aggregate.
    hot = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("src_seq"),
    )
    last = keep_last_per_key(hot, "k")
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert last.where("k = 'hot'").first().src_seq == 199_997
    assert last.count() == 40_001


def test_only_parts_that_differ_are_left_to_compare(spark):
    common = spark.range(2000).selectExpr("string(id) a", "string(null) b", "id % 7 day")
    ours = common.union(spark.sql("SELECT * FROM VALUES ('x', NULL, 1), ('y', 'y', NULL), ('z', 'z', 3), ('z', 'z', 3) t(a, b, day)"))
    theirs = common.union(spark.sql("SELECT * FROM VALUES (NULL, 'x', 1), ('y', 'y', NULL), ('z', 'z', 3) t(a, b, day)"))
    a, b = without_equal_parts(ours, theirs, "day")
    assert a.count() < 50 and b.count() < 50
    assert sorted(map(tuple, a.exceptAll(b).collect())) == [("x", None, 1), ("z", "z", 3)]
    assert [tuple(r) for r in b.exceptAll(a).collect()] == [(None, "x", 1)]


def test_last_lines_by_day_are_those_by_id_after_one_shuffle(spark):
    # Made-up lines: ids of two days, some repeated, and one without an id.
    rows = [(None if i == 9 else f"{i % 7}_2025010{i % 2 + 1}", i, f"v{i}") for i in range(40)]
    lines = spark.createDataFrame(rows, "transaction_id string, src_seq long, value string")
    found = last_by_day(lines)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(found.collect()) == sorted(dedupe_keep_last(lines).collect())
