"""Star schemas built from cleaned sales: natural-key, snapshot, smart-key and persistent.

* `star_natural` models a batch into four dimensions and a fact table on natural keys.
* `star_snapshot` is a self-contained star rebuilt on each load: date and time keys are the
  0-based ranks of the batch's distinct dates and times, store and product keep source ids.
* `star_smart_keys` uses `yyyyMMdd` and `HHmmss` integers and first-seen store and product keys.
* `facts_for_batch` resolves a batch against the persistent star's dimensions (extended by
  `dimensions.get_or_create_dimension`): stable keys, insert-only facts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.columns import DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_STORE_COLUMNS, DIM_TIME_COLUMNS, FACT_COLUMNS
from tillstar.functions import (
    calendar_labels,
    date_or_fail,
    date_parts,
    date_smart_key,
    strict_time_or_fail,
    time_parts,
    time_smart_key,
    total_amount,
)
from tillstar.operators.cleaning import drop_unparsed
from tillstar.operators.dimensions import (
    dim_date,
    dim_product,
    dim_store,
    dim_time,
    resolve_keys,
    unresolved,
)
from tillstar.operators.keys import checked_broadcast, first_seen_keys, join_null_safe, rank_bounded
from tillstar.operators.merge import business_order, keep_first_per_key


class Star(NamedTuple):
    """The five tables of a star, dimensions first."""

    dim_date: DataFrame
    dim_time: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(self._fields, self, strict=True))


def star_natural(sales: DataFrame) -> Star:
    """Rows without a date or a time are dropped; the fact keeps natural keys (date, time,
    location, product category/type/detail) and the amount, quantity times price."""
    rows = sales.dropna(subset=["transaction_date", "transaction_time"])
    fact = rows.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "store_location",
        "product_category",
        "product_type",
        "product_detail",
        "transaction_qty",
        total_amount().alias("total_amount"),
    )
    return Star(dim_date(rows), dim_time(rows), dim_store(rows), dim_product(rows), fact)


def star_snapshot(clean: DataFrame, strict: bool = True) -> Star:
    """Self-contained star over one processed file.

    `date_id` and `time_id` are 0-based ranks among the file's distinct dates and times
    (both sets are bounded by the calendar and the clock, so each is ranked in one task and
    broadcast); store and product ids are the source ids as integers; the quantity is a
    double and the amount is quantity times price. With `strict` an unparseable (NULL) date
    or time fails the whole build, so nothing gets written."""
    if strict:
        clean = clean.withColumn("transaction_date", date_or_fail("transaction_date")).withColumn(
            "transaction_time", strict_time_or_fail("transaction_time")
        )
    dates = rank_bounded(clean.select("transaction_date").distinct(), [F.col("transaction_date")], 0, "date_id")
    times = rank_bounded(clean.select("transaction_time").distinct(), [F.col("transaction_time")], 0, "time_id")
    fact = (
        clean.join(F.broadcast(dates), "transaction_date")
        .join(F.broadcast(times), "transaction_time")
        .select(
            "transaction_id",
            "date_id",
            "time_id",
            F.col("store_id").try_cast("bigint").alias("store_id"),
            F.col("product_id").try_cast("bigint").alias("product_id"),
            F.col("transaction_qty").cast("double").alias("transaction_qty"),
            total_amount().alias("total_amount"),
        )
    )
    d_date = dates.select("date_id", "transaction_date", *[v.alias(k) for k, v in date_parts("transaction_date").items()])
    d_time = times.select("time_id", "transaction_time", *[v.alias(k) for k, v in time_parts("transaction_time").items()])
    d_store = clean.select(F.col("store_id").try_cast("bigint").alias("store_id"), "store_location").distinct()
    d_product = clean.select(
        F.col("product_id").try_cast("bigint").alias("product_id"),
        "unit_price",
        "product_category",
        "product_type",
        "product_detail",
    ).distinct()
    return Star(d_date, d_time, d_store, d_product, fact)


def star_smart_keys(sales: DataFrame, order: list[Column] | None = None) -> Star:
    """Star with smart keys over rows that have a time.

    `date_key` is `yyyyMMdd` and `time_key` is `hour*10000 + minute*100 + second`, both
    integers; store keys number distinct (store_id, location) and product keys distinct
    (product_id, category, type, detail, price) from 1 in order of their first row under
    `order` (default: date, time, transaction id), NULL equal to NULL. Dimensions also carry
    the full month name and quarter."""
    rows = sales.where(F.col("transaction_time").isNotNull())
    order = order or [F.col("transaction_date"), F.col("transaction_time"), F.col("transaction_id")]
    store_cols = ["store_id", "store_location"]
    product_cols = ["product_id", "product_category", "product_type", "product_detail", "unit_price"]
    stores = first_seen_keys(rows, store_cols, order, 1, "store_key")
    products = first_seen_keys(rows, product_cols, order, 1, "product_key")
    # A few stores hold most rows, so the keys go to the rows wherever their size allows it.
    keyed = join_null_safe(rows, checked_broadcast(stores), store_cols, "left")
    fact = join_null_safe(keyed, checked_broadcast(products), product_cols, "left").select(
        "transaction_id",
        date_smart_key("transaction_date").alias("date_key"),
        time_smart_key("transaction_time").alias("time_key"),
        "store_key",
        "product_key",
        "transaction_qty",
        total_amount().alias("total_amount"),
    )
    dates = rows.select("transaction_date").distinct()
    labels = calendar_labels("transaction_date")
    d_date = dates.select(
        date_smart_key("transaction_date").alias("date_key"),
        F.col("transaction_date").alias("full_date"),
        F.date_format("transaction_date", "EEEE").alias("day_of_week"),
        labels["month_name"].alias("month_name"),
        labels["quarter"].alias("quarter"),
        F.year("transaction_date").alias("year"),
    )
    parts = time_parts("transaction_time")
    d_time = rows.select("transaction_time").distinct().select(
        time_smart_key("transaction_time").alias("time_key"),
        F.col("transaction_time").alias("full_time"),
        parts["hour"].alias("hour"),
        parts["minute"].alias("minute"),
    )
    d_store = stores.select(*store_cols, "store_key")
    d_product = products.select("product_id", "product_category", "product_type", "product_detail", "unit_price", "product_key")
    return Star(d_date, d_time, d_store, d_product, fact)


class StarLoad(NamedTuple):
    """What one load of the persistent star produces."""

    dims: dict[str, DataFrame]
    facts_added: DataFrame
    rejects: DataFrame


def facts_for_batch(
    batch: DataFrame,
    dims: dict[str, DataFrame],
    existing_fact_ids: DataFrame,
    order: list[Column] | None = None,
    broadcast: dict[str, bool] | None = None,
) -> StarLoad:
    """Resolve a batch's keys against (already extended) dimensions and keep the facts whose
    transaction id is new. Rows whose keys do not all resolve come back as rejects; within
    the batch the first row per id wins."""
    resolved = resolve_keys(batch, dims, null_safe=True, broadcast=broadcast)
    rejects = resolved.where(unresolved(resolved))
    good = resolved.where(~unresolved(resolved)).select(
        *FACT_COLUMNS[:-1], total_amount().alias("total_amount"), "transaction_date", "transaction_time"
    )
    first = keep_first_per_key(good, "transaction_id", order or business_order())
    added = first.join(existing_fact_ids.select("transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id",
        F.col("date_id").cast("bigint"),
        F.col("time_id").cast("bigint"),
        F.col("store_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        F.col("transaction_qty").cast("int"),
        F.col("total_amount").cast("double"),
    )
    return StarLoad(dims, added, rejects)


def star_batch_rows(sales: DataFrame) -> DataFrame:
    """Rows a star load takes: those with a date and a time."""
    return drop_unparsed(sales, ["transaction_date", "transaction_time"])


DIMENSION_COLUMNS = {
    "dim_date": DIM_DATE_COLUMNS,
    "dim_time": DIM_TIME_COLUMNS,
    "dim_store": DIM_STORE_COLUMNS,
    "dim_product": DIM_PRODUCT_COLUMNS,
}
