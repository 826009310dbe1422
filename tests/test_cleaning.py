"""Cleaning of a small hand-built export, with repeated, late and malformed lines."""

from __future__ import annotations

import datetime as dt

from tillstar.columns import SALES_COLUMNS
from tillstar.operators.cleaning import clean_sales, conform_columns, exclude_date_range, filter_date_range
from tillstar.operators.merge import dedupe_keep_last
from tillstar.sources.export import read_raw_export

# Made-up export lines for the test: a padded hour, a float id, a repeated id, the same id on
# another day with an unreadable time, an unmapped store with a half-cent price and no type,
# a missing id, an unreadable date and a line outside the range.
EXPORT = """transaction_id;transaction_date;transaction_time;transaction_qty;store_id;store_location;product_id;unit_price;product_category;product_type;product_detail;src_seq
1;2025-01-01;7:06:11;2;5;Lower Manhattan;32;3.0;Tea;Green;Sencha Rg;1
2.0;2025-01-01;08:00:00;1;3;Astoria;57;3.1;Tea;Black;Assam Lg;2
1;2025-01-01;09:00:00;3;5;Lower Manhattan;32;3.0;Tea;Green;Sencha Rg;3
1;2025-01-03;25:61:00;1;8;Hell's Kitchen;32;3.25;Tea;Green;Sencha Rg;4
5;2025-01-03;23:59:59;1;9;Harbor;70;0.075;Bakery;;Crumb;5
;2025-01-03;10:00:00;1;3;Astoria;57;3.1;Tea;Black;Assam Lg;6
7;not a date;10:00:00;1;3;Astoria;57;3.1;Tea;Black;Assam Lg;7
8;2025-01-04;00:00:00;1;3;Astoria;57;3.1;Tea;Black;Assam Lg;8
"""


def _raw(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(EXPORT)
    return read_raw_export(spark, path)


def test_clean_sales_worked_case(spark, scratch):
    rows = clean_sales(_raw(spark, scratch), "2025-01-01", "2025-01-03").orderBy("src_seq").collect()
    got = [(r.transaction_id, r.transaction_time, r.store_location, r.unit_price, r.product_type) for r in rows]
    assert got == [
        ("1_20250101", "07:06:11", "Main Campus", 45.0, "Green"),
        ("2_20250101", "08:00:00", "West Campus", 46.5, "Black"),
        ("1_20250101", "09:00:00", "Main Campus", 45.0, "Green"),
        ("1_20250103", None, "East Campus", 48.75, "Green"),
        ("5_20250103", "23:59:59", "Harbor", 1.12, None),
        (None, "10:00:00", "West Campus", 46.5, "Black"),
    ]
    assert rows[1].store_id == "3" and rows[1].transaction_date == dt.date(2025, 1, 1)


def test_keep_last_rejects_missing_ids(spark, scratch):
    last = dedupe_keep_last(clean_sales(_raw(spark, scratch), "2025-01-01", "2025-01-03"))
    got = sorted((r.transaction_id, r.src_seq) for r in last.collect())
    assert got == [("1_20250101", 3), ("1_20250103", 4), ("2_20250101", 2), ("5_20250103", 5)]


def test_conform_adds_missing_and_drops_extra_columns(spark):
    df = spark.createDataFrame([("a", 1, "x")], "transaction_id string, transaction_qty int, extra string")
    out = conform_columns(df)
    assert out.columns == SALES_COLUMNS
    row = out.first()
    assert row.transaction_id == "a" and row.transaction_qty == 1 and row.unit_price is None


def test_range_filters_treat_missing_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (dt.date(2025, 1, 3),), (None,)], "transaction_date date"
    )
    inside = [r[0] for r in filter_date_range(df, "2025-01-02", "2025-01-02").collect()]
    outside = sorted((r[0] for r in exclude_date_range(df, "2025-01-02", "2025-01-02").collect()), key=str)
    assert inside == [dt.date(2025, 1, 2)]
    assert outside == [dt.date(2025, 1, 1), dt.date(2025, 1, 3), None]
