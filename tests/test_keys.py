"""Surrogate key numbering and dimension maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators.dimensions import get_or_create_dimension, split_known_members, upsert_dimension
from tillstar.operators.keys import first_seen_keys, number_in_order, sorted_keys


def test_distributed_numbering_equals_a_global_row_number(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v")).distinct()
    expected = df.withColumn("key", F.row_number().over(Window.orderBy("v")))
    got = number_in_order(df, [F.col("v")], 1, "key")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_numbering_does_not_depend_on_partitioning(spark):
    base = spark.range(3000).select((F.col("id") * 31 % 3001).alias("v"))
    a = number_in_order(base.repartition(3), [F.col("v")], 10, "key")
    b = number_in_order(base.repartition(17), [F.col("v")], 10, "key")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sorted_keys_from_zero(spark):
    df = spark.createDataFrame([("10:00:00",), ("09:00:00",), (None,), ("10:00:00",)], "t string")
    got = sorted(map(tuple, sorted_keys(df, "t", 0, "time_id").collect()))
    assert got == [("09:00:00", 0), ("10:00:00", 1)]


def test_first_seen_keys_treat_null_as_a_member(spark):
    df = spark.createDataFrame([(3, "b"), (1, None), (2, "a"), (4, None)], "pos int, m string")
    got = sorted(map(tuple, first_seen_keys(df, ["m"], [F.col("pos")], 1, "k").collect()), key=lambda r: r[1])
    assert got == [(None, 1), ("a", 2), ("b", 3)]


STORES = "store_id long, store_location string"
BATCH = "transaction_date date, transaction_time string, transaction_id string, store_location string"


def _store_batch(spark):
    d = dt.date(2025, 1, 1)
    rows = [(d, "08:00:00", "1", "Harbor"), (d, "09:00:00", "2", "West Campus"), (d, "10:00:00", "3", "East Campus"),
            (d, "11:00:00", "4", "Harbor")]
    return spark.createDataFrame(rows, BATCH)


def test_get_or_create_dimension_worked_case(spark):
    stored = spark.createDataFrame([(1, "Main Campus"), (2, "West Campus")], STORES)
    once = get_or_create_dimension(_store_batch(spark), stored, "dim_store")
    assert sorted(map(tuple, once.collect())) == [(1, "Main Campus"), (2, "West Campus"), (3, "Harbor"), (4, "East Campus")]
    twice = get_or_create_dimension(_store_batch(spark), once, "dim_store")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_split_known_members(spark):
    stored = spark.createDataFrame([(1, "Main Campus"), (2, "West Campus"), (3, None)], STORES)
    members = spark.createDataFrame([("West Campus",), ("Harbor",), (None,)], "store_location string")
    got = sorted(map(tuple, split_known_members(members, stored, ["store_location"]).collect()), key=str)
    assert got == [("Harbor", False), ("West Campus", True), (None, True)]


def test_upsert_dimension_type1(spark):
    stored = spark.createDataFrame(
        [(1, 30.0, "Tea", "Green", "Sencha Rg"), (2, 40.0, "Tea", None, "Chai Lg")],
        "product_id long, unit_price double, product_category string, product_type string, product_detail string",
    )
    d = dt.date(2025, 1, 1)
    batch = spark.createDataFrame(
        [(d, "08:00:00", "1", 31.0, "Tea", "Green", "Sencha Rg"), (d, "09:00:00", "2", 32.0, "Tea", "Green", "Sencha Rg"),
         (d, "10:00:00", "3", 50.0, "Bakery", "Cake", "Carrot Slice"), (d, "11:00:00", "4", 51.0, "Bakery", "Cake", "Carrot Slice"),
         (d, "12:00:00", "5", 41.0, "Tea", None, "Chai Lg")],
        "transaction_date date, transaction_time string, transaction_id string, unit_price double, "
        "product_category string, product_type string, product_detail string",
    )
    got = sorted(map(tuple, upsert_dimension(batch, stored).collect()))
    assert got == [(1, 32.0, "Tea", "Green", "Sencha Rg"), (2, 41.0, "Tea", None, "Chai Lg"),
                   (3, 51.0, "Bakery", "Cake", "Carrot Slice")]


def test_sort_expressions_order_the_numbers(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "v string")
    got = number_in_order(df, [F.col("v").desc_nulls_first()], 0, "key")
    assert {r.v: r.key for r in got.collect()} == {None: 0, "b": 1, "a": 2}
