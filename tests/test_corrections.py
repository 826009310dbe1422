"""Corrections of a sales table: each does its work once and leaves everything else alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.columns import CLEAN_SCHEMA, SALES_COLUMNS
from tillstar.operators.quality import missing_numbers
from tillstar.operators.versions import price_versions, row_changes
from tillstar.plans import corrections, jobs
from tillstar.sources import tables as store
from tillstar.sources.folder import feed, operational

FILE = "pos/2025-03-21/sales_2025-03-21.csv"
DAY = dt.date(2025, 1, 6)


def _rows(df):
    return sorted(map(tuple, df.select(*SALES_COLUMNS).collect()), key=repr)


def _sale(n, day=DAY, qty=1, store_id="1", name="North", price=10.0, kind="Tea", detail="Mint"):
    """A sale made up for the test."""
    return (f"{n}_{day:%Y%m%d}", day, "08:00:00", qty, store_id, name, "7", price, "Drinks", kind, detail)


def test_a_withdrawn_file_leaves_the_table_as_if_it_had_never_landed(spark, tables, scratch):
    lines, earlier = feed(spark, tables).where("landing_file >= 'pos/2025-03-19'"), operational(spark, tables)
    loaded, without = f"{scratch}/loaded", f"{scratch}/without"
    for table, landed in [(loaded, lines), (without, lines.where(F.col("landing_file") != FILE))]:
        jobs.write_sales(earlier, table)
        jobs.backfill_table(spark, landed, table, None, None)
    assert _rows(jobs.read_sales(spark, loaded)) != _rows(jobs.read_sales(spark, without))
    assert corrections.withdraw_delivery(spark, loaded, lines, FILE, earlier).count() > 0
    assert _rows(jobs.read_sales(spark, loaded)) == _rows(jobs.read_sales(spark, without))
    again = store.current_partitions(spark, loaded, "transaction_date")
    assert corrections.withdraw_delivery(spark, loaded, lines, FILE, earlier).count() == 0
    assert corrections.withdraw_delivery(spark, loaded, lines, "no such file", earlier).count() == 0
    assert store.current_partitions(spark, loaded, "transaction_date") == again


def test_members_are_unified_once_and_only_where_they_differ(spark, scratch):
    later = DAY + dt.timedelta(days=1)
    given = [
        _sale(1), _sale(2), _sale(3, name="north"), _sale(4, name=None, kind=None), _sale(5, store_id=None, name="south"),
        _sale(6, store_id="2", name="b"), _sale(7, store_id="2", name="B"), _sale(8, later), _sale(9, detail=None, kind="Odd"),
    ]
    jobs.write_sales(spark.createDataFrame(given, CLEAN_SCHEMA), scratch)
    untouched = store.current_partitions(spark, scratch, "transaction_date")[later.isoformat()]
    assert corrections.unify_members(spark, scratch).rows_loaded == 3
    got = {r.transaction_id.split("_")[0]: (r.store_location, r.product_type) for r in jobs.read_sales(spark, scratch).collect()}
    north = ("North", "Tea")
    assert got == {
        "1": north, "2": north, "3": north, "4": north, "5": ("south", "Tea"), "6": ("B", "Tea"), "7": ("B", "Tea"), "8": north, "9": ("North", "Odd"),
    }
    assert store.current_partitions(spark, scratch, "transaction_date")[later.isoformat()] == untouched
    assert corrections.unify_members(spark, scratch).status == "nothing new"


def test_a_backfill_run_again_logs_nothing(spark, tables, scratch):
    target, log = f"{scratch}/file", f"{scratch}/log"
    ops, lines = operational(spark, tables), feed(spark, tables)
    jobs.write_sales(ops, target)
    first = corrections.logged_backfill(spark, lines, target, log, "2025-03-10", "2025-03-12")
    kinds = {r[0]: r[1] for r in first.groupBy("change").count().collect()}
    assert jobs.read_sales(spark, target).count() == ops.count() + kinds.get("added", 0) - kinds.get("removed", 0)
    assert corrections.logged_backfill(spark, lines, target, log, "2025-03-10", "2025-03-12").count() == 0
    assert store.read_appended(spark, log, first.schema).count() == first.count() > 0


def test_row_changes_names_the_differing_columns(spark):
    old = spark.createDataFrame([_sale(1), _sale(2, qty=None), _sale(3)], CLEAN_SCHEMA)
    new = spark.createDataFrame([_sale(1, qty=3, price=None), _sale(2, qty=None), _sale(4, qty=2)], CLEAN_SCHEMA)
    got = {r.transaction_id.split("_")[0]: (r.change, r.changed_columns, r.old_amount, r.new_amount) for r in row_changes(old, new).collect()}
    assert got == {"1": ("changed", "transaction_qty,unit_price", 10.0, None), "3": ("removed", None, 10.0, None), "4": ("added", None, None, 20.0)}


def test_a_return_to_an_older_price_starts_a_new_version(spark):
    prices = [None, 5.0, 5.0, None, 6.0, 5.0]
    sales = [_sale(i, DAY + dt.timedelta(days=i), price=p) for i, p in enumerate(prices)]
    # On day 4 two prices are equally frequent: the higher one counts.
    sales += [_sale(9, DAY + dt.timedelta(days=4), price=5.0)]
    versions, days = price_versions(spark.createDataFrame(sales, CLEAN_SCHEMA))
    got = [((r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days, r.unit_price, r.sales) for r in versions.orderBy("version_id").collect()]
    assert got == [(1, 3, 5.0, 3), (4, 4, 6.0, 2), (5, None, 5.0, 1)]
    assert days.count() == 5


@pytest.mark.parametrize("ids,gaps", [
    (["3", " 5 ", "5.0", "9", None, "x"], [(4, 4, 1), (6, 8, 3)]),
    (["9223372036854775807", "9223372036854775805", "9" * 30], [(2**63 - 2, 2**63 - 2, 1)]),
    ([None], []),
])
def test_missing_numbers(spark, ids, gaps):
    lines = spark.createDataFrame([(i, "2025-01-06") for i in ids], "transaction_id string, transaction_date string")
    assert [tuple(r)[:3] for r in missing_numbers(lines).orderBy("first_missing").collect()] == gaps
