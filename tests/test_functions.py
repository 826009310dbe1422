"""Column expressions on hand-built values, including malformed ones."""

from __future__ import annotations

import datetime as dt


from tillstar.functions import (
    composite_id,
    convert_currency,
    date_parts,
    date_smart_key,
    loose_time,
    normalize_id,
    parse_date,
    price_band,
    remap_values,
    strict_time,
    time_smart_key,
)


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_date_formats_and_junk(spark):
    values = [
        "2025-01-05", "2025-1-5", "2025/3/9", "1/3/2025", "12/31/2025", "2025-01-26 00:00:00",
        "31/02/2025", "2025-13-01", "2025-02-30", " 2025-01-05", "2025-01-05 ", "not a date", "n/a", "", None,
    ]
    got = [r[0] for r in _one_column(spark, values).select(parse_date("x")).collect()]
    assert got == [
        dt.date(2025, 1, 5), dt.date(2025, 1, 5), dt.date(2025, 3, 9), dt.date(2025, 1, 3), dt.date(2025, 12, 31),
        dt.date(2025, 1, 26), None, None, None, None, None, None, None, None, None,
    ]


def test_strict_and_loose_time(spark):
    values = ["7:06:11", "07:06:11", "23:59:59", "25:61:00", "12:60:00", "7:06:11 AM", "12:05:00 AM", "12:05:00 pm",
              "1:02:03 PM", "8:30", "noon", "", None, "007:01:01"]
    rows = _one_column(spark, values).select(strict_time("x"), loose_time("x")).collect()
    assert [r[0] for r in rows] == ["07:06:11", "07:06:11", "23:59:59", None, None, None, None, None, None, None,
                                     None, None, None, None]
    assert [r[1] for r in rows] == ["07:06:11", "07:06:11", "23:59:59", None, None, "07:06:11", "00:05:00", "12:05:00",
                                     "13:02:03", "08:30:00", None, None, None, None]


def test_normalize_id(spark):
    values = ["5", "5.0", " 5 ", "12.9", "-3.7", "", "abc", None, "0004"]
    got = [r[0] for r in _one_column(spark, values).select(normalize_id("x")).collect()]
    assert got == ["5", "5", "5", "12", "-3", None, None, None, "4"]


def test_remap_is_exact(spark):
    values = ["Lower Manhattan", "Astoria", "Hell's Kitchen", "Hell’s Kitchen", "ASTORIA", "Lower Manhattan ", "Harbor", None]
    got = [r[0] for r in _one_column(spark, values).select(remap_values("x")).collect()]
    assert got == ["Main Campus", "West Campus", "East Campus", "Hell’s Kitchen", "ASTORIA", "Lower Manhattan ",
                   "Harbor", None]


def test_convert_currency_rounds_half_even_on_binary_value(spark):
    values = [0.075, 3.0, 3.1, 3.25, 0.05, None]
    got = [r[0] for r in _one_column(spark, values, "double").select(convert_currency("x")).collect()]
    assert got == [1.12, 45.0, 46.5, 48.75, 0.75, None]


def test_composite_id_is_null_without_id_or_date(spark):
    df = spark.createDataFrame([("5", dt.date(2025, 1, 3)), (None, dt.date(2025, 1, 3)), ("5", None)], "i string, d date")
    got = [r[0] for r in df.select(composite_id("i", "d")).collect()]
    assert got == ["5_20250103", None, None]


def test_price_band_first_match_wins(spark):
    values = ["Mango Smoothie Lg", "Latte Rg", "Latte Lg", "Smoked Salmon Bagel", "Croissant", None]
    low, high = price_band("x")
    got = [(r[0], r[1]) for r in _one_column(spark, values).select(low, high).collect()]
    assert got == [(2.0, 3.0), (2.5, 4.0), (3.0, 5.0), (2.0, 3.0), (2.0, 5.0), (2.0, 5.0)]


def test_calendar_parts_and_smart_keys(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 4), "07:06:11")], "d date, t string")
    parts = date_parts("d")
    row = df.select(*[v.alias(k) for k, v in parts.items()], date_smart_key("d"), time_smart_key("t")).first()
    assert tuple(row) == (4, 3, 2025, "Tuesday", 20250304, 70611)


def test_expressions_stay_in_the_jvm(spark):
    df = _one_column(spark, ["1"]).select(parse_date("x"), loose_time("x"), normalize_id("x"), remap_values("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
