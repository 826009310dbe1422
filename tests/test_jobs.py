"""Load jobs on real test tables: reruns, empty batches, stops and restarts, star keys."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillstar.columns import SALES_COLUMNS
from tillstar.functions import parse_date
from tillstar.plans import jobs
from tillstar.sources import tables as store
from tillstar.sources.folder import feed, operational, warehouse


def _rows(df):
    return sorted(map(tuple, df.select(*df.columns).collect()), key=repr)


@pytest.fixture()
def sales_table(spark, tables, scratch):
    path = f"{scratch}/sales"
    jobs.write_sales(operational(spark, tables), path)
    return path


def test_write_and_read_back_a_sales_table(spark, tables, sales_table):
    assert _rows(jobs.read_sales(spark, sales_table)) == _rows(operational(spark, tables).select(*SALES_COLUMNS))


def test_backfill_twice_equals_once(spark, tables, sales_table):
    raw = feed(spark, tables)
    jobs.backfill_files(spark, raw, sales_table, "2025-03-10", "2025-03-25")
    once = _rows(jobs.read_sales(spark, sales_table))
    jobs.backfill_files(spark, raw, sales_table, "2025-03-10", "2025-03-25")
    assert _rows(jobs.read_sales(spark, sales_table)) == once
    counts = jobs.count_ids(spark, sales_table).first()
    assert counts.rows == counts.distinct_ids == len(once)


def test_empty_batch_changes_nothing(spark, tables, sales_table):
    before = _rows(jobs.read_sales(spark, sales_table))
    report = jobs.backfill_files(spark, feed(spark, tables), sales_table, "2024-06-01", "2024-06-30")
    assert report.status == "empty batch"
    assert _rows(jobs.read_sales(spark, sales_table)) == before


def test_replace_empties_stored_days_the_batch_lacks(spark, tables, sales_table):
    # Only lines of 10 March survive in this feed, so 11 March must come out empty.
    raw = feed(spark, tables).where(parse_date("transaction_date") == F.lit(dt.date(2025, 3, 10)))
    jobs.backfill_files(spark, raw, sales_table, "2025-03-10", "2025-03-11")
    days = {r[0] for r in jobs.read_sales(spark, sales_table).select("transaction_date").distinct().collect()}
    assert dt.date(2025, 3, 10) in days and dt.date(2025, 3, 11) not in days and dt.date(2025, 3, 9) in days


def test_upsert_twice_equals_once(spark, tables, sales_table):
    raw = feed(spark, tables)
    jobs.backfill_table(spark, raw, sales_table, "2025-03-10", "2025-03-25")
    once = _rows(jobs.read_sales(spark, sales_table))
    jobs.backfill_table(spark, raw, sales_table, "2025-03-10", "2025-03-25")
    assert _rows(jobs.read_sales(spark, sales_table)) == once


def test_lines_are_not_compared_with_rows_that_no_feed_line_made(spark, tables, sales_table, monkeypatch):
    written, staged = [], store.staged
    monkeypatch.setattr(store, "staged", lambda df, name: written.append(name) or staged(df, name))
    for expected in ([], ["outdated"]):  # the second load meets the rows of the first
        jobs.backfill_table(spark, feed(spark, tables), sales_table, "2025-03-10", "2025-03-11")
        assert written == expected


def test_a_join_with_a_table_without_rows_moves_nothing(spark, tables, scratch):
    none = store.read_partitioned(spark, f"{scratch}/none", jobs.STORED_SCHEMA, jobs.DATE)
    sales = operational(spark, tables)
    kept = sales.join(none.select("transaction_id"), "transaction_id", "left_anti").unionByName(sales.join(none.select("transaction_id"), "transaction_id"))
    assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_stopped_catch_up_resumes_to_the_same_file(spark, tables, scratch):
    raw = feed(spark, tables)
    a, b = f"{scratch}/a", f"{scratch}/b"
    jobs.catch_up_files(spark, raw, a)
    first = jobs.catch_up_files(spark, raw, b, max_runs=5)
    assert [r.status for r in first] == ["loaded"] * 5
    jobs.catch_up_files(spark, raw, b)
    assert _rows(jobs.read_sales(spark, a)) == _rows(jobs.read_sales(spark, b))


@pytest.fixture()
def star(spark, tables, scratch):
    path = f"{scratch}/warehouse"
    jobs.write_star(spark, path, warehouse(spark, tables))
    return path


def test_star_load_twice_adds_nothing_and_keeps_keys(spark, tables, star):
    ops = operational(spark, tables)
    jobs.backfill_star_bulk(spark, ops, star, "2025-03-01", "2025-03-10")
    dims = {d: _rows(df) for d, df in jobs.read_dimensions(spark, star).items()}
    again = jobs.backfill_star_bulk(spark, ops, star, "2025-03-01", "2025-03-10")
    assert again.facts_added.count() == 0
    assert {d: _rows(df) for d, df in jobs.read_dimensions(spark, star).items()} == dims


def test_star_daily_equals_bulk(spark, tables, scratch):
    ops = operational(spark, tables)
    bulk, daily = f"{scratch}/bulk", f"{scratch}/daily"
    for path in (bulk, daily):
        jobs.write_star(spark, path, warehouse(spark, tables))
    jobs.backfill_star_bulk(spark, ops, bulk, "2025-03-01", "2025-03-06")
    report = jobs.backfill_star_daily(spark, ops, daily, "2025-03-01", "2025-03-06")
    statuses = {r.load_date: r.status for r in report.collect()}
    assert statuses[dt.date(2025, 3, 4)] == "empty" and statuses[dt.date(2025, 3, 5)] == "loaded"
    for name in ("dim_date", "dim_time", "dim_store", "dim_product"):
        assert _rows(jobs.read_dimensions(spark, bulk)[name]) == _rows(jobs.read_dimensions(spark, daily)[name])
    assert _rows(jobs.read_facts(spark, bulk)) == _rows(jobs.read_facts(spark, daily))


def test_every_new_fact_resolves(spark, tables, star):
    added = jobs.backfill_star_bulk(spark, operational(spark, tables), star, "2025-03-01", "2025-03-20").facts_added
    dims = jobs.read_dimensions(spark, star)
    for key, dim in (("date_id", "dim_date"), ("time_id", "dim_time"), ("store_id", "dim_store"), ("product_id", "dim_product")):
        assert added.join(dims[dim].select(key), key, "left_anti").count() == 0


def test_snapshot_refresh_refuses_an_unreadable_time(spark, tables, scratch):
    rows = operational(spark, tables).withColumn(
        "transaction_time", F.when(F.col("transaction_id").endswith("1_20250301"), F.lit("25:61:00")).otherwise(F.col("transaction_time"))
    ).where(F.col("transaction_time").isNotNull())
    target = f"{scratch}/snapshot"
    with pytest.raises(Exception):
        jobs.refresh_snapshot(spark, rows, target)
    assert jobs.read_snapshot(spark, target, "fact_sales").isEmpty()


def test_snapshot_refresh_replaces_all_five_tables(spark, tables, scratch):
    rows = operational(spark, tables).dropna()
    target = f"{scratch}/snapshot"
    first = {r.table_name: r.rows_loaded for r in jobs.refresh_snapshot(spark, rows, target).collect()}
    second = {r.table_name: r.rows_loaded for r in jobs.refresh_snapshot(spark, rows, target).collect()}
    assert first == second and first["fact_sales"] == rows.count()
    assert store.committed_versions(spark, target) == [1, 2, 3]


def test_stopped_star_catch_up_resumes_to_the_same_star(spark, tables, scratch):
    ops = operational(spark, tables)
    whole, stopped = f"{scratch}/whole", f"{scratch}/stopped"
    for path in (whole, stopped):
        jobs.write_star(spark, path, warehouse(spark, tables))
    everything = jobs.catch_up_star(spark, ops, whole)
    first = jobs.catch_up_star(spark, ops, stopped, max_runs=3)
    rest = jobs.catch_up_star(spark, ops, stopped)
    assert _rows(first.unionByName(rest)) == _rows(everything)
    assert jobs.catch_up_star(spark, ops, stopped).count() == 0
    for name in ("dim_date", "dim_time", "dim_store", "dim_product"):
        assert _rows(jobs.read_dimensions(spark, whole)[name]) == _rows(jobs.read_dimensions(spark, stopped)[name])


def test_quarantined_lines_are_kept_apart(spark, tables, scratch):
    from tillstar.operators.quality import with_quarantine_reason

    raw = feed(spark, tables)
    table, quarantine = f"{scratch}/ops", f"{scratch}/quarantine"
    report = jobs.load_with_quarantine(spark, raw, table, quarantine)
    reasons = with_quarantine_reason(raw)
    assert report.extra["quarantined"] == reasons.where("reason is not null").select("src_seq").distinct().count()
    loaded = jobs.read_sales(spark, table)
    assert loaded.where("transaction_time is null or unit_price is null").count() == 0
    stored = jobs.read_quarantine(spark, quarantine, raw)
    once = (stored.count(), loaded.count())
    jobs.load_with_quarantine(spark, raw, table, quarantine)
    assert (jobs.read_quarantine(spark, quarantine, raw).count(), jobs.read_sales(spark, table).count()) == once
    assert {r.reason for r in stored.select("reason").distinct().collect()} <= {"no_date", "no_id", "no_time", "no_price"}


def test_a_fact_append_that_stops_halfway_is_repaired_by_the_next_run(spark, tables, star):
    ops = operational(spark, tables)
    day = jobs.next_available_date(ops.select("transaction_date"), jobs.star_mark(spark, star))
    whole = jobs.incremental_star(spark, ops, star).facts_added.count()
    # Made up for the test: the load's end marker is missing, as after a crash while files move.
    last = store.committed_loads(spark, f"{star}/fact_sales")[-1]
    os.rename(f"{last}/_SUCCESS", f"{last}/_stopped")
    assert jobs.star_mark(spark, star) < day
    assert jobs.incremental_star(spark, ops, star).facts_added.count() == whole > 0
    assert jobs.star_mark(spark, star) == day


def test_a_second_repair_changes_nothing(spark, tables, star):
    ops = operational(spark, tables)
    first = _rows(jobs.repair_star(spark, ops, star))
    assert _rows(jobs.repair_star(spark, ops, star)) == first
