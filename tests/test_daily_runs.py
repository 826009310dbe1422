"""Daily runs, late deliveries and repairs over small made-up sales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.columns import SALES_COLUMNS, SEQ
from tillstar.functions import calendar_labels, duration_to_time
from tillstar.operators.merge import upsert_by_key
from tillstar.plans import jobs
from tillstar.sources import tables as store


def _lines(spark, rows):
    """Raw lines made up of (feed position, date text, till number, quantity)."""
    df = spark.createDataFrame([tuple(map(str, r)) for r in rows], "src_seq string, transaction_date string, transaction_id string, transaction_qty string")
    rest = {"transaction_time": "08:00:00", "store_id": "1", "store_location": "Soho", "product_id": "2", "unit_price": "1.5", "product_category": "Tea", "product_type": "Green", "product_detail": "Mint"}
    return df.withColumns({c: F.lit(v) for c, v in rest.items()}).select(*SALES_COLUMNS, SEQ)


def _stored(spark, path) -> dict:
    return {r.transaction_id: r.transaction_qty for r in jobs.read_sales(spark, path).collect()}


def test_a_star_catches_up_on_dates_of_any_year(spark, scratch):
    table, warehouse = f"{scratch}/table", f"{scratch}/warehouse"
    jobs.backfill_table(spark, _lines(spark, [(1, "2024-12-20", 1, 1), (2, "2024-12-27", 2, 1), (3, "2025-01-02", 3, 1)]), table, None, None)
    ops = jobs.read_sales(spark, table)
    jobs.backfill_star_bulk(spark, ops, warehouse, "2024-12-20", "2024-12-20")
    assert jobs.catch_up_star(spark, ops, warehouse).count() == 2


def test_the_newest_line_wins_in_any_order_of_loads(spark, scratch):
    old, new = _lines(spark, [(1, "2025-01-02", 1, 1), (2, "2025-01-02", 2, 1)]), _lines(spark, [(9, "2025-01-02", 1, 7)])
    loads = {
        "upsert": lambda rows, t: jobs.backfill_table(spark, rows, t, None, None),
        "range": lambda rows, t: jobs.backfill_files(spark, rows, t, "2025-01-02", "2025-01-02"),
    }
    for name, load in loads.items():
        table = f"{scratch}/{name}"
        load(old.unionByName(new), table)
        jobs.backfill_table(spark, old, table, None, None)  # a replayed delivery
        assert _stored(spark, table) == {"1_20250102": 7, "2_20250102": 1}


@pytest.fixture()
def star(spark, scratch):
    """A table of 16 days with one sale each, and a star loaded from it."""
    table, warehouse = f"{scratch}/table", f"{scratch}/warehouse"
    jobs.backfill_table(spark, _lines(spark, [(i, f"2025-01-{i:02d}", i, i) for i in range(1, 17)]), table, None, None)
    return table, warehouse


def test_a_bad_day_is_found_by_halving(spark, star, monkeypatch):
    table, warehouse = star
    load, calls = jobs.load_star, []

    def failing(spark, sales, warehouse):
        calls.append(sales)
        if not sales.where("transaction_date = DATE '2025-01-07'").isEmpty():
            raise RuntimeError("made to fail by the test")
        return load(spark, sales, warehouse)

    monkeypatch.setattr(jobs, "load_star", failing)
    report = jobs.backfill_star_daily(spark, jobs.read_sales(spark, table), warehouse, "2025-01-01", "2025-01-16").collect()
    assert {r.load_date.day: r.status for r in report} == {d: "failed" if d == 7 else "loaded" for d in range(1, 17)}
    assert len(calls) == 9 and jobs.read_facts(spark, warehouse).count() == 15


def test_a_repair_writes_only_the_days_that_differ(spark, star):
    table, warehouse = star
    jobs.catch_up_star(spark, jobs.read_sales(spark, table), warehouse)
    late = [(100, "2025-01-05", 5, 50), (101, "2025-01-09", 900, 1)]
    settled = {r.sale_date.day: r for r in jobs.settle_late_sales(spark, _lines(spark, late), table, warehouse).collect()}
    assert {d: (r.added, r.removed, r.corrected) for d, r in settled.items()} == {5: (0, 0, 1), 9: (1, 0, 0)}
    assert settled[5].revenue_after == pytest.approx(10 * settled[5].revenue_before)
    loads = store.committed_loads(spark, f"{warehouse}/fact_sales")
    rewritten = [n for n in store.list_children(spark, loads[-1]) if n.startswith("date_id=")]
    assert len(loads) == 2 and len(rewritten) == 2 and jobs.read_facts(spark, warehouse).count() == 17
    assert jobs.settle_late_sales(spark, _lines(spark, late), table, warehouse).count() == 0
    assert len(store.committed_loads(spark, f"{warehouse}/fact_sales")) == 2
    # A day whose sales are all gone ends up without facts.
    gone = jobs.read_sales(spark, table).where("transaction_date <> DATE '2025-01-03'")
    assert jobs.repair_star(spark, gone, warehouse).count() == 16


def test_a_column_that_the_batch_lacks_becomes_null(spark):
    stored = spark.createDataFrame([("a", 1, "x")], "transaction_id string, n int, note string")
    batch = spark.createDataFrame([("a", 2, 1), ("b", 3, 2)], "transaction_id string, n int, src_seq long")
    assert sorted(map(tuple, upsert_by_key(stored, batch).collect())) == [("a", 2, None), ("b", 3, None)]


def test_times_from_durations_and_calendar_labels(spark):
    row = spark.range(1).select(duration_to_time(F.expr("INTERVAL '25:01:02' HOUR TO SECOND")).alias("t"), duration_to_time(F.expr("CAST(NULL AS INTERVAL DAY TO SECOND)")).alias("none")).first()
    assert (row.t, row.none) == ("01:01:02", None)
    labels = spark.range(1).select(*[v.alias(k) for k, v in calendar_labels(F.lit(dt.date(2025, 3, 9))).items()]).first()
    assert tuple(labels) == ("March", 1)
