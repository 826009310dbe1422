"""Reproducible synthetic sales, generated in parallel.

Every random draw is a hash of (seed, date, row number, field name), so the same seed and
range give the same rows however Spark partitions the work. Days come from a calendar spine;
each day's row count is drawn, the day is exploded into its rows, and ids run 1..N over the
range in date order (a running sum over the spine, which is bounded by the calendar).
Stores and products are drawn from given dimension tables: the store uniformly, the product
by category, then type within the category, then detail within the type, each uniformly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.columns import SEQ
from tillstar.functions import price_band
from tillstar.operators.keys import checked_broadcast, join_null_safe, number_in_order

_TWO_53 = float(2**53)


def uniform(seed: int, *parts: Column | str) -> Column:
    """A draw in [0, 1) fixed by the seed and the given parts."""
    h = F.xxhash64(F.lit(seed), *[F.lit(p) if isinstance(p, str) else p for p in parts])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def pick(n: Column, u: Column) -> Column:
    """An index in [0, n) from a draw in [0, 1)."""
    return F.least(F.floor(u * n), n - 1).cast("int")


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day of an inclusive range."""
    lo = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    hi = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    return spark.range((hi - lo).days + 1).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day"))


def _numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number rows from 0 within each group (over the whole set without a group)."""
    ordering = [F.col(c).asc_nulls_first() for c in order]
    if not group:
        return number_in_order(df, ordering, 0, name)
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*ordering)) - 1)


def generate_sales(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    stores: DataFrame,
    products: DataFrame,
    rows_per_day: int = 500,
    seed: int = 42,
    max_product_id: int = 100,
) -> DataFrame:
    """Raw sales lines for every day of a range, as an export would carry them (text ids,
    `yyyy-MM-dd` dates, `HH:mm:ss` times, dollar prices).

    A day has a uniform count in [rows_per_day // 2, 2 * rows_per_day] rows. Each row gets
    a uniform second of the day, a quantity of 1-3, a store location of `stores`, a product
    of `products` (category, then type, then detail, each uniform), a dollar price uniform
    in the band its detail implies (rounded to cents) and a product id uniform in
    1..`max_product_id`."""
    lo_n, hi_n = rows_per_day // 2, 2 * rows_per_day
    days = date_spine(spark, start, end)
    day_key = F.date_format("day", "yyyy-MM-dd")
    days = days.withColumn("n_day", (F.lit(lo_n) + pick(F.lit(hi_n - lo_n + 1), uniform(seed, day_key, "rows"))).cast("int"))
    # The spine has one row per calendar day, so numbering it in one window is bounded.
    days = days.withColumn(
        "first_id", F.coalesce(F.sum("n_day").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1
    )
    rows = days.select("day", "first_id", F.explode(F.sequence(F.lit(0), F.col("n_day") - 1)).alias("i"))
    rows = rows.withColumn("row_id", (F.col("first_id") + F.col("i")).cast("bigint"))

    def u(field: str) -> Column:
        return uniform(seed, day_key, F.col("i"), field)

    store_list = _numbered(stores.select("store_id", "store_location").distinct(), [], ["store_location", "store_id"], "s_idx")
    n_stores = store_list.count()
    members = products.select("product_category", "product_type", "product_detail").distinct()
    cats = _numbered(members.select("product_category").distinct(), [], ["product_category"], "c_idx")
    types = _numbered(members.select("product_category", "product_type").distinct(), ["product_category"], ["product_type"], "t_idx")
    details = _numbered(members, ["product_category", "product_type"], ["product_detail"], "d_idx")
    n_types = types.groupBy("product_category").agg(F.count(F.lit(1)).alias("n_types"))
    n_details = details.groupBy("product_category", "product_type").agg(F.count(F.lit(1)).alias("n_details"))
    n_cats = cats.count()

    drawn = rows.select(
        "row_id",
        "day",
        "i",
        day_key.alias("day_key"),
        pick(F.lit(86400), u("time")).alias("second_of_day"),
        (pick(F.lit(3), u("qty")) + 1).alias("qty"),
        pick(F.lit(n_stores), u("store")).alias("s_idx"),
        pick(F.lit(n_cats), u("category")).alias("c_idx"),
        u("type").alias("u_type"),
        u("detail").alias("u_detail"),
        u("price").alias("u_price"),
        (pick(F.lit(max_product_id), u("product_id")) + 1).alias("product_id"),
    )
    type_sizes = join_null_safe(types, n_details, ["product_category", "product_type"], "left")
    drawn = drawn.join(checked_broadcast(store_list), "s_idx")
    drawn = join_null_safe(drawn, checked_broadcast(join_null_safe(cats, n_types, ["product_category"], "left")), ["c_idx"])
    drawn = drawn.withColumn("t_idx", pick(F.col("n_types"), F.col("u_type")))
    drawn = join_null_safe(drawn, checked_broadcast(type_sizes), ["product_category", "t_idx"])
    drawn = drawn.withColumn("d_idx", pick(F.col("n_details"), F.col("u_detail")))
    drawn = join_null_safe(drawn, checked_broadcast(details), ["product_category", "product_type", "d_idx"])
    low, high = price_band("product_detail")
    price = F.round(low + (high - low) * F.col("u_price"), 2)
    secs = F.col("second_of_day")
    return drawn.select(
        F.col("row_id").cast("string").alias("transaction_id"),
        F.col("day_key").alias("transaction_date"),
        F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int")).alias(
            "transaction_time"
        ),
        F.col("qty").cast("int").alias("transaction_qty"),
        F.col("store_id").cast("string").alias("store_id"),
        "store_location",
        F.col("product_id").cast("string").alias("product_id"),
        price.alias("unit_price"),
        "product_category",
        "product_type",
        "product_detail",
        F.col("row_id").alias(SEQ),
    )
