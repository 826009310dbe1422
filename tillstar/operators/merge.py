"""Keyed merges that make loads safe to rerun: keep-last, range replace, upsert and
insert-if-absent.

Each is a pure function of (stored, batch) DataFrames, so it can be checked against an independent SQL statement
and then handed to a writer. "Last" and "first" are decided by explicit ordering columns (the
feed position `src_seq`, or a business order), never by the arbitrary row `dropDuplicates`
would keep.

Choosing one row per key is an aggregate of a struct, not a window: the struct's ordering
fields come first, so `max`/`min` picks the wanted row, and Spark aggregates it partially on
the map side. A key repeated millions of times (one hot id) therefore collapses to one row per
input partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.columns import SEQ
from tillstar.operators.cleaning import DateLike, exclude_date_range, in_date_range
from tillstar.sources.tables import staged


def _order_field(i: int) -> str:
    return f"__ord{i}"


def _pick_per_key(df: DataFrame, keys: list[str], order: list[Column], pick) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(_order_field(i)) for i, o in enumerate(order)], *[F.col(c) for c in rest])
    return df.groupBy(*keys).agg(pick(packed).alias("__row")).select(
        *keys, *[F.col(f"__row.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def keep_last_per_key(df: DataFrame, keys: list[str] | str, order: list[Column] | None = None) -> DataFrame:
    """One row per key: the one with the greatest `order` (default: the feed position).
    Among rows equal in `order` the greatest whole row wins, so the choice is deterministic."""
    keys = [keys] if isinstance(keys, str) else keys
    return _pick_per_key(df, keys, order or [F.col(SEQ)], F.max)


def keep_first_per_key(df: DataFrame, keys: list[str] | str, order: list[Column]) -> DataFrame:
    """One row per key: the one with the smallest `order`."""
    keys = [keys] if isinstance(keys, str) else keys
    return _pick_per_key(df, keys, order, F.min)


def business_order(date_col: str = "transaction_date", time_col: str = "transaction_time", id_col: str = "transaction_id") -> list[Column]:
    """Rows ordered by (date, time with NULLs last, id): the order a load sees its batch in."""
    return [F.col(date_col), F.col(time_col).isNull(), F.col(time_col), F.col(id_col)]


def in_small_parts(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The rows of `df` that have a `key`, dealt by it into partitions of a bounded size.

    Picking a row per key sorts whole rows of each input partition. One split of a compressed table
    holds millions of rows, so without this a task's memory grows with the table's files. All rows
    of a key go to one task, which spills them if they are many: use this where keys seldom repeat."""
    return df.where(F.col(key).isNotNull()).hint("rebalance", F.col(key))


# Parts into which the rows of a day are dealt, so that a busy day is the work of several tasks.
DAY_PARTS = 16


def last_by_day(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """`dedupe_keep_last` for keys that end in their own date (`<id>_<yyyyMMdd>`), with the result's rows
    dealt by date as well: each task holds a few days' parts, which can be written as they are."""
    dealt = {"__day": F.right(F.col(key), F.lit(8)), "__part": F.pmod(F.hash(key), F.lit(DAY_PARTS))}
    dated = df.where(F.col(key).isNotNull()).withColumns(dealt).hint("rebalance", *map(F.col, dealt))
    return keep_last_per_key(dated, [key, *dealt]).drop(*dealt)


def dedupe_keep_last(df: DataFrame, key: str = "transaction_id", order: list[Column] | None = None) -> DataFrame:
    """Rows with a NULL key are rejected; then one row per key, the last in feed order."""
    return keep_last_per_key(df.where(F.col(key).isNotNull()), key, order)


def _columns_like(df: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of `like`, NULL where `df` lacks one."""
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema])


def replace_date_range(
    stored: DataFrame,
    batch: DataFrame,
    start: DateLike,
    end: DateLike,
    key: str = "transaction_id",
    date_col: str = "transaction_date",
    order: list[Column] | None = None,
    batch_is_empty: bool | None = None,
) -> DataFrame:
    """Replace an inclusive date range of `stored` with `batch`.

    Stored rows dated inside the range are removed, all of them, even on days the batch has
    no rows for; batch rows with a NULL key are rejected; then one row per key, a batch row
    beating a stored row and the last batch row (by `order`, default feed position) beating
    other batch rows. A batch without a row that has a key leaves `stored` unchanged. `stored`
    holds one row per key.
    """
    if batch_is_empty is None:
        batch_is_empty = batch.where(F.col(key).isNotNull()).isEmpty()
    if batch_is_empty:
        return stored
    last = dedupe_keep_last(batch, key, order)
    kept = exclude_date_range(stored, start, end, date_col).join(last.select(key), key, "left_anti")
    return kept.unionByName(_columns_like(last, stored))


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: str = "transaction_id", order: list[Column] | None = None) -> DataFrame:
    """Insert new keys and overwrite every other column of known keys, NULLs included.

    Batch rows with a NULL key are rejected and the last batch row per key wins. Stored rows
    whose key is not in the batch are untouched. Rerunning with the same batch changes nothing.
    """
    last = dedupe_keep_last(batch, key, order)
    kept = stored.join(last.select(key), key, "left_anti")
    return kept.unionByName(_columns_like(last, stored))


def upsert_by_dated_key(
    stored: DataFrame,
    batch: DataFrame,
    key: str = "transaction_id",
    date_col: str = "transaction_date",
    order: list[Column] | None = None,
) -> DataFrame:
    """`upsert_by_key` for keys that carry their own date (`<id>_<yyyyMMdd>`).

    A batch key can then only meet stored rows of its own date, so stored rows outside the
    batch's date span are passed through by a plain scan and only the span takes part in the
    keyed shuffle. Rows without a date are never in the span and stay as they are."""
    last = dedupe_keep_last(batch, key, order)
    span = last.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if span is None or span["lo"] is None:
        return upsert_by_key(stored, batch, key, order)
    inside = in_date_range(date_col, span["lo"], span["hi"])
    untouched = stored.where(~inside | F.col(date_col).isNull())
    touched = stored.where(inside).join(last.select(key), key, "left_anti")
    return untouched.unionByName(touched).unionByName(_columns_like(last, stored))


def insert_if_absent(stored: DataFrame, batch: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Add batch rows whose key is not stored; stored rows never change. Within the batch the
    first row per key (by `order`) wins."""
    first = keep_first_per_key(batch.where(F.col(key).isNotNull()), key, order)
    new = first.join(stored.select(key), key, "left_anti")
    return stored.unionByName(_columns_like(new, stored))


def new_rows(batch: DataFrame, existing: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Batch rows whose key is not in `existing`."""
    return batch.join(existing.select(key), key, "left_anti")


# Parts into which the rows of a value are cut to compare them.
COMPARED_PARTS = 1024


def without_equal_parts(a: DataFrame, b: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Two tables of the same columns without most of what they have in common, so that comparing the
    rest costs little if they differ little. Both are cut into parts by `by` and a hash of the whole
    row; parts that hold the same rows on both sides, by count and 128 bits of sums of their hashes,
    are left out."""
    values = [*a.columns, *[F.col(c).isNull() for c in a.columns]]  # hashes pass over NULLs
    part = F.pmod(F.hash(*values), F.lit(COMPARED_PARTS))
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit("again"), *values)]
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]

    def sums(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.col(by).alias("of"), part.alias("part"), *[(n * sign).alias(f"s{i}") for i, n in enumerate([F.lit(1).cast("long"), *halves])])

    names = [f"s{i}" for i in range(len(halves) + 1)]
    totals = sums(a, 1).union(sums(b, -1)).groupBy("of", "part").agg(*[F.sum(n).alias(n) for n in names])
    unequal = staged(totals.where(" OR ".join(f"{n} <> 0" for n in names)).select("of", "part"), "unequal-parts")
    same = F.col(by).eqNullSafe(F.col("of")) & (part == F.col("part"))
    return a.join(unequal, same, "left_semi"), b.join(unequal, same, "left_semi")
