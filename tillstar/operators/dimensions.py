"""Dimension members of a sales batch and the persistent star's key maintenance.

The persistent star keeps surrogate keys stable between loads: a member keeps its key for
good, new members take the next unused keys in order of the batch row that first holds them.
A dimension is the key map itself; facts pick their keys up by joining on natural keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.columns import (
    DIM_DATE_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIM_STORE_COLUMNS,
    DIM_TIME_COLUMNS,
    NATURAL_KEYS,
    SURROGATE_KEYS,
)
from tillstar.functions import date_parts, time_parts
from tillstar.operators.keys import checked_broadcast, join_null_safe, number_in_order
from tillstar.operators.merge import business_order


def dim_date(sales: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Dates that occur (no gap filling), with day, month, year and weekday name."""
    dates = sales.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    return dates.select(F.col(date_col).alias("transaction_date"), *[v.alias(k) for k, v in date_parts(date_col).items()])


def dim_time(sales: DataFrame, time_col: str = "transaction_time") -> DataFrame:
    """Times of day that occur, to the second, with hour, minute and second."""
    times = sales.select(time_col).where(F.col(time_col).isNotNull()).distinct()
    return times.select(F.col(time_col).alias("transaction_time"), *[v.alias(k) for k, v in time_parts(time_col).items()])


def dim_store(sales: DataFrame) -> DataFrame:
    """Distinct (store_id, store_location) pairs; NULLs are values, text compared exactly."""
    return sales.select("store_id", "store_location").distinct()


def dim_product(sales: DataFrame) -> DataFrame:
    """Distinct (product_id, unit_price, category, type, detail), so a price change repeats
    an id."""
    return sales.select("product_id", "unit_price", "product_category", "product_type", "product_detail").distinct()


def batch_members(sales: DataFrame, natural_key: list[str]) -> DataFrame:
    """Distinct natural keys of a batch (NULL equal to NULL)."""
    return sales.select(*natural_key).distinct()


def split_known_members(members: DataFrame, existing: DataFrame, natural_key: list[str]) -> DataFrame:
    """Each batch member with `known` = whether `existing` holds its natural key, NULL
    matching NULL."""
    known = existing.select(*natural_key).distinct().withColumn("known", F.lit(True))
    joined = join_null_safe(members, checked_broadcast(known), natural_key, "left")
    return joined.select(*natural_key, F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def _derived_attributes(dim: str, natural: DataFrame) -> DataFrame:
    if dim == "dim_date":
        return natural.select("*", *[v.alias(k) for k, v in date_parts("transaction_date").items()])
    if dim == "dim_time":
        return natural.select("*", *[v.alias(k) for k, v in time_parts("transaction_time").items()])
    return natural


def _max_key(existing: DataFrame, key: str) -> int:
    top = existing.agg(F.max(key)).first()[0]
    return int(top) if top is not None else 0


def _columns_of(dim: str) -> list[str]:
    return {
        "dim_date": DIM_DATE_COLUMNS,
        "dim_time": DIM_TIME_COLUMNS,
        "dim_store": DIM_STORE_COLUMNS,
        "dim_product": DIM_PRODUCT_COLUMNS,
    }[dim]


def _maybe_broadcast(df: DataFrame, broadcast: bool | None) -> DataFrame:
    """`broadcast`: None checks the row count; True or False is a size the caller has
    already checked (for example from the table's bytes on disk)."""
    if broadcast is None:
        return checked_broadcast(df)
    return F.broadcast(df) if broadcast else df


def unseen_members(
    batch: DataFrame,
    existing: DataFrame,
    dim: str,
    order: list[Column] | None = None,
    carry: dict[str, str] | None = None,
    pick_last: bool = False,
    broadcast: bool | None = None,
) -> DataFrame:
    """Members of `batch` (natural keys, NULL equal to NULL) that `existing` lacks, each with
    its first batch row's position under `order` (default: date, time with NULLs last,
    transaction id) in `__first`, and the `carry` attributes of that row (of its last row
    when `pick_last`). One partial aggregate and one anti-join."""
    nk = NATURAL_KEYS[dim]
    order = order or business_order()
    carry = carry if carry is not None else ({"unit_price": "unit_price"} if dim == "dim_product" else {})
    pos = F.struct(*[o.alias(f"__p{i}") for i, o in enumerate(order)])
    aggs = [F.min(pos).alias("__first")]
    if carry:
        chosen = F.struct(pos.alias("__pos"), *[F.col(src).alias(dst) for dst, src in carry.items()])
        aggs.append((F.max(chosen) if pick_last else F.min(chosen)).alias("__carry"))
    members = batch.groupBy(*nk).agg(*aggs)
    if carry:
        members = members.select(*nk, "__first", *[F.col(f"__carry.{dst}").alias(dst) for dst in carry])
    known = _maybe_broadcast(existing.select(*nk).distinct(), broadcast)
    return join_null_safe(members, known, nk, "left_anti")


def number_members(unseen: DataFrame, existing: DataFrame, dim: str, first_date: str | None = None) -> DataFrame:
    """Give unseen members keys max(existing key) + 1, + 2, ... in order of their first row,
    with the dimension's derived attributes, in the dimension's column order; `first_date` names
    a last column for the date of that row."""
    nk = NATURAL_KEYS[dim]
    key = SURROGATE_KEYS[dim]
    order = [F.col("__first"), *[F.col(c) for c in nk]]
    numbered = number_in_order(unseen, order, _max_key(existing, key) + 1, key)
    dated = [F.col("__first.__p0").alias(first_date)] if first_date else []
    return _derived_attributes(dim, numbered).select(*_columns_of(dim), *dated)


def new_members(
    batch: DataFrame,
    existing: DataFrame,
    dim: str,
    order: list[Column] | None = None,
    carry: dict[str, str] | None = None,
    pick_last: bool = False,
    broadcast: bool | None = None,
) -> DataFrame:
    """Members of `batch` that `existing` lacks, with the next unused keys: max(existing
    key) + 1, + 2, ... in order of each member's first batch row (see `unseen_members`)."""
    return number_members(unseen_members(batch, existing, dim, order, carry, pick_last, broadcast), existing, dim)


def get_or_create_dimension(
    batch: DataFrame, existing: DataFrame, dim: str, order: list[Column] | None = None
) -> DataFrame:
    """The whole dimension after a load: stored members unchanged (key and attributes), plus
    the batch's new members with the next unused keys. Loading the same batch again adds
    nothing."""
    existing = existing.select(*_columns_of(dim))
    return existing.unionByName(new_members(batch, existing, dim, order))


def upsert_dimension(batch: DataFrame, existing: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Type 1 product dimension: every stored row matching a batch member keeps its key and
    takes the price of the member's last batch row; new members get the next unused keys
    (in order of first row) with the price of their last row. Other rows are unchanged."""
    nk = NATURAL_KEYS["dim_product"]
    order = order or business_order()
    existing = existing.select(*DIM_PRODUCT_COLUMNS)
    pos = F.struct(*[o.alias(f"__p{i}") for i, o in enumerate(order)])
    last_price = batch.groupBy(*nk).agg(F.max(F.struct(pos.alias("__pos"), F.col("unit_price"))).alias("__last"))
    last_price = last_price.select(*nk, F.col("__last.unit_price").alias("__price"), F.lit(True).alias("__hit"))
    updated = join_null_safe(existing, checked_broadcast(last_price), nk, "left").select(
        "product_id",
        F.when(F.col("__hit"), F.col("__price")).otherwise(F.col("unit_price")).alias("unit_price"),
        *nk,
    )
    added = new_members(batch, existing, "dim_product", order, pick_last=True)
    return updated.unionByName(added)


def member_keys(dim_table: DataFrame, dim: str) -> DataFrame:
    """One key per natural key: the smallest, where a dimension repeats a member."""
    nk = NATURAL_KEYS[dim]
    key = SURROGATE_KEYS[dim]
    return dim_table.groupBy(*nk).agg(F.min(key).alias(key))


def resolve_keys(
    rows: DataFrame, dims: dict[str, DataFrame], null_safe: bool = True, broadcast: dict[str, bool] | None = None
) -> DataFrame:
    """Swap natural values for warehouse keys: adds date_id, time_id, store_id and product_id.

    A member held by several dimension rows resolves to the smallest key. With `null_safe`
    a NULL natural value matches a NULL member; otherwise NULL never matches. A missing match
    leaves the key NULL. The row's own source store and product ids are replaced.
    `broadcast` gives, per dimension, a size the caller checked already (else counted)."""
    out = rows.drop("date_id", "time_id", "store_id", "product_id")
    for dim in ("dim_date", "dim_time", "dim_store", "dim_product"):
        nk = NATURAL_KEYS[dim]
        keys = _maybe_broadcast(member_keys(dims[dim], dim), (broadcast or {}).get(dim))
        if null_safe:
            out = join_null_safe(out, keys, nk, "left")
        else:
            out = out.join(keys, nk, "left")
    return out


def unresolved(resolved: DataFrame) -> Column:
    """True where any of the four fact keys is NULL."""
    return (
        F.col("date_id").isNull() | F.col("time_id").isNull() | F.col("store_id").isNull() | F.col("product_id").isNull()
    )
