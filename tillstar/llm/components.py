"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.tables import scratch_path


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node reachable from it, for every node of `links`
    (`a`, `b`, two columns of the same type; direction doesn't matter).

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller neighbours are. Each keeps the components as they are
    and halves the longest paths, so the number of turns grows with the logarithm of the longest
    path. Both are one grouped minimum and one join; no node's neighbours are gathered in one
    place. Every turn is written to the shared work folder, which cuts the lineage."""
    spark = links.sparkSession

    def store(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    current = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        after = store(small.union(lowest.select("a", F.col("root").alias("b"))).distinct())
        # Done when every node has one link, to a node that has none itself.
        state = after.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        chained = after.select(F.col("b").alias("a")).distinct().join(state, "a", "left_semi")
        if state.where("n > 1").limit(1).count() == 0 and chained.limit(1).count() == 0:
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(after.select("b", "b").distinct())
        current = after
