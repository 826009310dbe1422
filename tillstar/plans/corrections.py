"""Jobs that correct a sales table or show how a load changed it: take a delivery back, unify the
names of stores and products, log a backfill's changes, keep the price versions of products.

Each rewrites only the dates that change, all of them or none, and changes nothing when run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.columns import SALES_COLUMNS, SALES_VALUE_COLUMNS, SEQ
from tillstar.operators.cleaning import DateLike, clean_sales, conform_columns
from tillstar.operators.keys import checked_broadcast
from tillstar.operators.merge import dedupe_keep_last
from tillstar.operators.versions import most_frequent, paired_rows, price_versions, row_changes, sales_with_version
from tillstar.plans.jobs import DATE, ROW_ORDER, STORED_SCHEMA, LoadReport, backfill_files, read_sales
from tillstar.sources import tables as store

KEY = "transaction_id"


def _days(rows: DataFrame) -> set[str]:
    """The distinct dates of some rows as names of partitions: at most one per day of the calendar."""
    return {store.NULL_PARTITION if r[0] is None else r[0].isoformat() for r in rows.select(DATE).distinct().collect()}


def _stored(spark: SparkSession, table: str, days: set[str] | None = None) -> DataFrame:
    return store.read_partitioned(spark, table, STORED_SCHEMA, DATE, None if days is None else days.__contains__)


def _replace_days(rows: DataFrame, table: str, days: set[str]) -> None:
    store.replace_partitions(rows, table, DATE, [None if d == store.NULL_PARTITION else d for d in days], ROW_ORDER)


def withdraw_delivery(spark: SparkSession, table: str, raw: DataFrame, delivery: str, earlier: DataFrame) -> DataFrame:
    """Take one landing file out of the operational table, as if it had never landed.

    An id with a line in the file falls back to its latest line from another file, else to its row in
    `earlier` (what the table held before it took lines from the feed), else it is removed. `raw` holds
    the lines of all files with their `landing_file`. Returns the ids whose sale is another one now, with
    the restored values; `outcome` is `restored` or `removed`."""
    from_file = F.col("landing_file").eqNullSafe(F.lit(delivery))
    ids = store.staged(clean_sales(raw.where(from_file)).where(F.col(KEY).isNotNull()).select(KEY, DATE).distinct(), "withdrawn-ids")
    days = _days(ids)
    # Lines of other dates have other ids.
    others = clean_sales(raw.where(~from_file), min(days, default=None), max(days, default=None))
    lines = dedupe_keep_last(others.join(ids, KEY, "left_semi"))
    older = earlier.join(ids, KEY, "left_semi").join(lines, KEY, "left_anti")
    rightful = conform_columns(lines, STORED_SCHEMA).unionByName(conform_columns(older, STORED_SCHEMA))
    pairs = paired_rows(_stored(spark, table, days).join(ids, KEY, "left_semi"), rightful)
    changed = store.staged(pairs.where(~F.col("old").eqNullSafe(F.col("new"))), "withdrawn-sales")
    touched = _days(changed.select(F.coalesce(f"old.{DATE}", f"new.{DATE}").alias(DATE)))
    if touched:
        restored = changed.where(F.col("new").isNotNull()).select(KEY, "new.*")
        _replace_days(_stored(spark, table, touched).join(changed, KEY, "left_anti").unionByName(restored), table, touched)
    differs = [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in SALES_VALUE_COLUMNS]
    outcome = F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("outcome")
    return changed.where(F.greatest(*differs)).select(KEY, outcome, *[f"new.{c}" for c in SALES_VALUE_COLUMNS])


def unify_members(spark: SparkSession, table: str) -> LoadReport:
    """Give each store number its most frequent name, and each product (category and detail) its most
    frequent type, throughout a sales table. Missing names and types are filled; rows without the
    store number, category or detail keep theirs."""
    sales = _stored(spark, table)
    names = store.staged(most_frequent(sales, ["store_id"], "store_location", "name"), "store-names")
    types = store.staged(most_frequent(sales, ["product_category", "product_detail"], "product_type", "type"), "product-types")

    def unified(rows: DataFrame) -> DataFrame:
        named = rows.join(checked_broadcast(names), "store_id", "left")
        return named.join(checked_broadcast(types), ["product_category", "product_detail"], "left")

    location, kind = F.coalesce("name", "store_location"), F.coalesce("type", "product_type")
    changes = ~location.eqNullSafe(F.col("store_location")) | ~kind.eqNullSafe(F.col("product_type"))
    changed = {r[0]: r[1] for r in unified(sales).where(changes).groupBy(DATE).count().collect()}
    if not changed:
        return LoadReport("nothing new", rows_loaded=0)
    days = {store.NULL_PARTITION if d is None else d.isoformat() for d in changed}
    rows = unified(_stored(spark, table, days)).withColumns({"store_location": location, "product_type": kind})
    _replace_days(rows.select(*STORED_SCHEMA.fieldNames()), table, days)
    return LoadReport("loaded", rows_loaded=sum(changed.values()))


def logged_backfill(spark: SparkSession, raw: DataFrame, target: str, log: str, start: DateLike, end: DateLike) -> DataFrame:
    """`backfill_files` that adds each sale it altered to a log table, and returns these entries. The log
    is written after the load; the rows that the load replaced stay in the file's older versions."""
    before = read_sales(spark, target, start, end)
    backfill_files(spark, raw, target, start, end)
    changes = store.staged(row_changes(before, read_sales(spark, target, start, end)), "changes")
    if not changes.isEmpty():
        store.append_rows(changes, log)
    return changes


def write_price_versions(spark: SparkSession, sales: DataFrame, warehouse: str) -> DataFrame:
    """Write the price versions of products and the sales with their version's key, both at once, as the
    tables `dim_product_version` and `fact_version_sales`. Returns the versions."""
    versions, days = price_versions(sales)
    facts = sales_with_version(sales.select(*SALES_COLUMNS), days).select(KEY, DATE, "version_id", "transaction_qty", "unit_price")
    store.write_together(spark, warehouse, {"dim_product_version": versions, "fact_version_sales": facts})
    return store.read_together(spark, warehouse, "dim_product_version", versions.schema)
