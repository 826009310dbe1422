"""Joins to one row for each key where a single key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.keys import checked_broadcast

# A key is large if it holds more than this share of the rows, so there are fewer large keys than
# its reciprocal, whatever the data.
LARGE_SHARE = 1 / 10_000
LEAST_LARGE = 1_000
MOST_BROADCAST = 200_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """`rows` with the other columns of `groups`, which has one row for each `key` and, in
    `members`, the number of rows with this key. `how` is `inner` or `left`; null keys match
    nothing.

    The rows of large keys stay where they are, as their groups are sent to all tasks. The others
    are shuffled only if there are too many groups to send. Both inputs are read more than once:
    pass stored tables, or cheap ones."""
    total = groups.agg(F.sum("members")).first()[0] or 0
    limit = max(LEAST_LARGE, total * LARGE_SHARE)
    large, small = groups.where(F.col("members") > limit).drop("members"), groups.where(F.col("members") <= limit).drop("members")
    small_sent = checked_broadcast(small, MOST_BROADCAST)
    if small_sent is not small:
        return rows.join(F.broadcast(groups.drop("members")), key, how)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(others.join(small, key, how))
