"""Loads that meet late, repeated or unusable lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.columns import SALES_COLUMNS
from tillstar.functions import parse_date
from tillstar.functions.parsing import normalize_id, strict_time
from tillstar.operators.merge import replace_date_range
from tillstar.operators.reports import forecast_store_revenue
from tillstar.plans import jobs
from tillstar.sources import tables as store

DAY = dt.date(2025, 3, 10)


def _lines(spark, *rows):
    """Cleaned lines made up of (till number, quantity, feed position)."""
    df = spark.createDataFrame(list(rows), "transaction_id string, transaction_qty int, src_seq bigint")
    df = df.withColumn("transaction_id", F.concat("transaction_id", F.lit(f"_{DAY:%Y%m%d}")))
    fixed = {"transaction_date": F.lit(DAY), "transaction_time": F.lit("08:00:00"), "unit_price": F.lit(10.0)}
    for c in SALES_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, fixed.get(c, F.lit(None).cast("string")))
    return df.select(*SALES_COLUMNS, "src_seq")


def test_an_older_line_never_replaces_a_newer_one(spark, scratch):
    table = f"{scratch}/sales"
    first, second = _lines(spark, ("1", 1, 10), ("2", 1, 11)), _lines(spark, ("1", 5, 20))
    for batch in (first, second, first):
        jobs.upsert_sales(spark, table, batch)
    assert {r.transaction_id: r.transaction_qty for r in jobs.read_sales(spark, table).collect()} == {"1_20250310": 5, "2_20250310": 1}


def test_a_load_that_stops_halfway_shows_none_of_its_days(spark, scratch, monkeypatch):
    table, lines = f"{scratch}/sales", _lines(spark, ("1", 1, 1))
    later = lines.withColumns({"transaction_date": F.date_add("transaction_date", 1), "transaction_id": F.lit("1_20250311")})
    jobs.upsert_sales(spark, table, lines)
    batch, place, placed = lines.withColumn("transaction_qty", F.lit(7)).union(later), store._place_partition, []

    def stop_at_the_second(*args):
        if placed:
            raise OSError("stopped by the test")
        placed.append(place(*args))

    quantities = lambda: sorted(r.transaction_qty for r in jobs.read_sales(spark, table).collect())
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(store, "_place_partition", stop_at_the_second)
        jobs.upsert_sales(spark, table, batch)
    assert placed and quantities() == [1]
    jobs.upsert_sales(spark, table, batch)
    assert quantities() == [1, 7]


def test_a_table_without_its_record_of_loads_is_not_taken_for_empty(spark, scratch):
    _lines(spark, ("1", 1, 1)).write.parquet(f"{scratch}/sales/transaction_date=2025-03-10/version=000001")
    with pytest.raises(RuntimeError, match="no record of its loads"):
        jobs.read_sales(spark, f"{scratch}/sales")


def test_an_id_of_another_date_is_refused(spark, scratch):
    table, lines = f"{scratch}/sales", _lines(spark, ("1", 1, 1))
    jobs.upsert_sales(spark, table, lines)
    moved = lines.withColumn("transaction_date", F.date_add("transaction_date", 1))
    for load in (lambda: jobs.upsert_sales(spark, table, moved), lambda: jobs.replace_sales_range(spark, table, moved, DAY, DAY + dt.timedelta(days=1))):
        with pytest.raises(ValueError, match="1 transaction id"):
            load()
    assert jobs.read_sales(spark, table).count() == 1


def test_lines_without_an_id_leave_a_merge_unchanged_but_empty_a_replaced_range(spark, scratch):
    stored, nameless = _lines(spark, ("1", 1, 1), ("2", 1, 2)), _lines(spark, (None, 1, 3))
    assert replace_date_range(stored, nameless, DAY, DAY).count() == 2
    table = f"{scratch}/sales"
    jobs.write_sales(stored.drop("src_seq"), table)
    jobs.replace_sales_range(spark, table, nameless.limit(0), DAY, DAY)
    assert jobs.read_sales(spark, table).count() == 2
    jobs.replace_sales_range(spark, table, nameless, DAY, DAY)
    assert jobs.read_sales(spark, table).count() == 0


def test_every_form_of_iso_timestamp_gives_its_date(spark):
    texts = ["2025-01-05T08:10:11Z", "2025-01-05T08:10:11+02:00", "2025-01-05T08:10", "2025-01-05 08:10:11.123456789", "2025-01-05 25:10:11", "2025-01-05x"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_date("t").alias("d")).orderBy("i").collect()
    assert [r.d for r in got] == [dt.date(2025, 1, 5)] * 4 + [None, None]


def test_ids_are_cut_at_the_point_and_may_be_long(spark):
    cases = {"5.99999999999": "5", "12345678901234567890": "12345678901234567890", " 007.0 ": "7", "-0.5": "0", "-3.2": "-3", "1e3": "1000", "x": None, "": None, ".": None}
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", normalize_id("t").alias("v")).collect()
    assert {r.t: r.v for r in got} == cases


def test_a_time_followed_by_a_line_break_is_refused(spark):
    got = spark.createDataFrame([("08:05:09",), ("08:05:09\n",)], "t string").select(strict_time("t").alias("v")).collect()
    assert sorted(r.v or "" for r in got) == ["", "08:05:09"]


def test_a_store_with_little_history_is_forecast_at_its_mean(spark):
    rows = [("new", DAY + dt.timedelta(days=i), 1, 10.0 * (i + 1)) for i in range(3)]
    sales = spark.createDataFrame(rows, "store_location string, transaction_date date, transaction_qty int, unit_price double")
    out = forecast_store_revenue(sales, 2).collect()
    assert [(r.forecast_revenue, r.model) for r in out] == [(20.0, "mean")] * 2
