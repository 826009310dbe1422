"""Row-by-row differences between two states of a sales table, and price versions of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.columns import NATURAL_KEYS, SALES_VALUE_COLUMNS
from tillstar.functions import total_amount
from tillstar.operators.keys import checked_broadcast, join_null_safe, number_in_order

PRODUCT = NATURAL_KEYS["dim_product"]


def paired_rows(old: DataFrame, new: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Each key once, with its row in `old` and in `new` as structs (NULL where it has none)."""
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*[c for c in df.columns if c != key]).alias(name))

    return packed(old, "old").join(packed(new, "new"), key, "full")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per transaction id whose sale was added, removed or changed between two states of a
    sales table: which columns differ (NULL equal to NULL), and the amount before and after."""
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in SALES_VALUE_COLUMNS]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    pairs = paired_rows(old, new).withColumns({"change": change, "changed_columns": F.concat_ws(",", *differing)})
    return pairs.where((F.col("change") != "changed") | (F.col("changed_columns") != "")).select(
        "transaction_id", "change", F.coalesce("new.transaction_date", "old.transaction_date").alias("transaction_date"),
        F.when(F.col("change") == "changed", F.col("changed_columns")).alias("changed_columns"),
        *[total_amount(f"{side}.transaction_qty", f"{side}.unit_price").alias(f"{side}_amount") for side in ("old", "new")],
    )


def most_frequent(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The most frequent `value` of each key, as `name`; ties go to the first by code points. Rows with
    a NULL in the keys or the value don't count."""
    counts = df.dropna(subset=[*keys, value]).groupBy(*keys, value).count()
    return counts.groupBy(*keys).agg(F.min(F.struct(-F.col("count"), F.col(value).alias("value"))).alias("top")).select(
        *keys, F.col("top.value").alias(name)
    )


def price_versions(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The price history of products: one version for each run of priced days with one price.

    A day's price is the most frequent among the product's sales of that day, the highest on a tie;
    days without a price neither end nor begin a version. Returns the versions, with a key, their
    dates, sales and items, and the version of each product and day. What is sorted is one row per
    product and day, so a product that sells more makes no larger task."""
    dated = sales.where(F.col("transaction_date").isNotNull())
    by_price = dated.groupBy(*PRODUCT, "transaction_date", "unit_price").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("transaction_qty"), F.lit(0)).alias("items")
    )
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("sales", "unit_price"))
    days = by_price.groupBy(*PRODUCT, "transaction_date").agg(
        F.max(priced)["unit_price"].alias("price"), F.sum("sales").alias("sales"), F.sum("items").alias("items")
    )
    so_far = Window.partitionBy(*PRODUCT).orderBy("transaction_date")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.col("price").isNotNull() & ~F.col("price").eqNullSafe(F.last("price", ignorenulls=True).over(before))
    started = days.withColumn("start", F.when(starts, F.col("transaction_date")))
    placed = started.withColumn("valid_from", F.last("start", ignorenulls=True).over(so_far)).where(F.col("valid_from").isNotNull())
    versions = placed.groupBy(*PRODUCT, "valid_from").agg(
        F.max(F.when(F.col("start").isNotNull(), F.col("price"))).alias("unit_price"), F.sum("sales").alias("sales"), F.sum("items").alias("items")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*PRODUCT).orderBy("valid_from"))
    dated_versions = versions.withColumn("valid_to", F.date_sub(following, 1))
    keyed = number_in_order(dated_versions, [*[F.col(c) for c in PRODUCT], F.col("valid_from")], name="version_id")
    version_days = join_null_safe(placed.select(*PRODUCT, "transaction_date", "valid_from"), keyed.select(*PRODUCT, "valid_from", "version_id"), [*PRODUCT, "valid_from"])
    columns = ["version_id", *PRODUCT, "valid_from", "valid_to", "unit_price", "sales", "items"]
    return keyed.select(*columns), version_days.drop("valid_from")


def sales_with_version(sales: DataFrame, version_days: DataFrame) -> DataFrame:
    """Each sale with the key of its product's version on its day (NULL before the first one)."""
    return join_null_safe(sales, checked_broadcast(version_days), [*PRODUCT, "transaction_date"], "left")
