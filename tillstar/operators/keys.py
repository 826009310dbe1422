"""Surrogate keys: dense numbering in a given order, and size-checked broadcasts.

Numbering rows 1..N in a global order is the one step here that a plain window would do in a
single task (`row_number()` over an unpartitioned window). `number_in_order` keeps it
distributed: rows are range-partitioned and sorted on the order columns, each row takes its
position inside its partition, the partitions' row counts (one small row per partition) give
running offsets, and offset plus position is the number. The positions are pinned by a
reliable checkpoint, so a lost executor cannot renumber rows on recomputation.

Only a set whose domain itself is small, such as the distinct dates of a range or the 86,400
seconds of a day, is numbered with a single-task window (`rank_bounded`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.tables import work_root

# Rows a dimension may have and still be broadcast to every task of a join.
BROADCAST_ROW_LIMIT = 2_000_000

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` marked for broadcast if it has at most `max_rows` rows, else unchanged so the join
    planner shuffles both sides. Counting stops after `max_rows + 1` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def number_in_order(df: DataFrame, order: list[Column], start: int | Column = 1, name: str = "key") -> DataFrame:
    """Add `name` = start, start+1, ... following `order` (columns or sort expressions), which
    must be a total order of the rows. Sets of every size run in parallel over range partitions
    (see the module notes)."""
    work_root(df.sparkSession)  # a reliable checkpoint needs the session's shared folder
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = ordered.select(
        "*",
        F.shiftright("__mid", _POS_BITS).alias("__part"),
        F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("__pos"),
    )
    # One row per partition: bounded by the partition count, so a single-task window is fine.
    offsets = (
        placed.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(
            "__part",
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("__off"),
        )
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        placed.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__off") + F.col("__pos") + start_col).cast("bigint"))
        .drop("__mid", "__part", "__pos", "__off")
    )


def rank_bounded(df: DataFrame, order: list[Column], start: int = 0, name: str = "key") -> DataFrame:
    """`number_in_order` for a set with a proven small bound (distinct dates of a range, the
    seconds of a day): one window over the whole set."""
    return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1 + start).cast("bigint"))


def sorted_keys(df: DataFrame, col: str, start: int = 0, name: str = "key", bounded: bool = False) -> DataFrame:
    """Distinct non-NULL values of `col`, numbered from `start` in ascending order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    if bounded:
        return rank_bounded(distinct, [F.col(col)], start, name)
    return number_in_order(distinct, [F.col(col)], start, name)


def first_seen_keys(df: DataFrame, members: list[str], order: list[Column], start: int = 1, name: str = "key") -> DataFrame:
    """Distinct `members` (NULL equal to NULL), numbered from `start` in order of their first
    row under `order`. Each member's first row is found by a partial aggregate."""
    first = df.groupBy(*members).agg(F.min(F.struct(*[o.alias(f"__f{i}") for i, o in enumerate(order)])).alias("__first"))
    return number_in_order(first, [F.col("__first"), *[F.col(m) for m in members]], start, name).drop("__first")


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on `cols` treating NULL as equal to NULL. The right side's copies of `cols` are
    dropped, so the result has the left side's columns plus the right side's others."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{c}" for c in cols])
