"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

The mix is as large as all documents together, counted in words. Each source gets a share by its
weight, but at most `MOST_EPOCHS` times its own size; what it can't take is shared again among
the others. A source whose target exceeds its size is taken whole as often as it fits (complete
epochs). The rest of its target is a weighted sample without replacement: each document draws an
exponential key divided by its quality weight, and documents are taken in the order of their keys
until their sizes reach the rest.

A source may hold any share of the rows. Its running sizes are therefore summed in two steps:
documents are dealt to range partitions by source and key, each partition sums up its own, and
the partitions' totals (one row each) give the offsets. Only sizes and keys are shuffled; the
outcome for a source is one cut-off key, which is applied to the documents where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.keys import checked_broadcast, join_null_safe
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

MOST_EPOCHS = 3
SOURCE_WEIGHTS = (1, 2, 3)
SYMBOLS = "#*$%&|<>"
# With more sources than this, their targets are joined by shuffling instead of broadcast.
MOST_BROADCAST_SOURCES = 100_000


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: str) -> Column:
    """1 for plain prose, less the more of the text is symbols, 0.1 at least."""
    share = 1 - F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.lit(0.1), 1 - 5 * F.coalesce(share, F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """`sizes` (one row for each `source` with its `source_size`) with each source's `target`.

    Sources in code point order, null last, weigh `weights` in turn. With sources sorted by how
    soon they reach their limit, the common level (target for a unit of weight) after limiting
    the first k rises up to the final one and falls after it, so its maximum settles all targets."""
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limited = ranked.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.sum("limit").over(by_limit) + F.col("limit")
    heavy = F.sum("weight").over(whole) - F.sum("weight").over(by_limit) + F.col("weight")
    level = F.max(F.col("level")).over(whole)
    leveled = limited.withColumn("level", left / heavy)
    return leveled.select("source", "source_size", F.least("limit", F.greatest(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def _keyed(docs: DataFrame, quality: Column) -> DataFrame:
    """Documents with their size and their place in the sampling order: an exponential key over
    the quality weight, then a hash that tells apart all but equal documents."""
    tie = F.xxhash64("doc_id", "text")
    uniform = (F.pmod(F.xxhash64(F.lit("mix"), tie), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.struct((-F.log(uniform) / quality).alias("key"), tie.alias("tie"))
    return docs.withColumns({"size": word_count("text"), "drawn": drawn})


ADDED = ["size", "source_size", "target", "taken", "copies"]


def _mixed(docs: DataFrame, quality: Column | None) -> DataFrame:
    """The columns that `mix` adds, and each document's own columns together in `row`."""
    spark = docs.sparkSession
    measured = docs.select("doc_id", "text", "source", (quality if quality is not None else quality_weight("text")).alias("quality"), F.struct(*docs.columns).alias("row"))
    keyed = _keyed(measured, F.col("quality"))
    measures, path = scratch_path(spark, "mixing-sizes"), scratch_path(spark, "mixing-order")
    # Range partitioning reads its input twice, so it gets the measures and not the texts.
    keyed.select("source", "drawn", "size").write.parquet(measures)
    ordered = spark.read.parquet(measures).repartitionByRange("source", "drawn")
    ordered.withColumn("part", F.spark_partition_id()).write.parquet(path)
    cuts = _cuts(spark.read.parquet(path)).withColumnRenamed("source", "of")
    chosen = keyed.join(checked_broadcast(cuts, MOST_BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of")))
    sampled = F.coalesce(F.col("drawn") < F.col("first_left"), F.col("drawn") <= F.col("last"), F.lit(False))
    copies = F.col("epochs") + sampled.cast("long")
    return chosen.select("row", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"), copies.cast("int").alias("copies"))


def mix(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """`docs` with `size` (words), `source_size`, `target` (of its source) and `taken`, the words
    that the mix takes of it, whole epochs and the sampled one together.

    The same rows give the same mix on every run. A null text has size 0 and a null source is a
    source. Equal rows share one key and are taken or left together. A document without words is
    sampled like any other, at size 0; `copies` tells how often each is in the mix. Columns of `docs` with the
    names of the new ones are replaced."""
    return _mixed(docs, quality).select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ADDED], *ADDED)


def _cuts(ordered: DataFrame) -> DataFrame:
    """For each source its target, its number of complete `epochs`, and where its sample ends:
    before the place `first_left`, or with the place `last` if that is null."""
    parts = ordered.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # Only the partition in which a source's sample ends needs running sums over its documents.
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    ends = join_null_safe(offsets, targets, ["source"]).where("offset <= rest").groupBy("source").agg(F.max(F.struct("part", "offset", "rest")).alias("end"))
    inside = join_null_safe(ordered, ends.select("source", "end.*"), ["source", "part"])
    so_far = F.col("offset") + F.sum("size").over(Window.partitionBy("source").orderBy("drawn"))
    left = inside.withColumn("so_far", so_far).withColumn("left", F.col("so_far") - F.col("size") / 2 > F.col("rest"))
    stops = left.groupBy("source").agg(F.min(F.when(F.col("left"), F.col("drawn"))).alias("first_left"), F.max("drawn").alias("last"))
    return join_null_safe(targets, stops, ["source"], "left")


def mixed_copies(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of `docs`."""
    repeated = _mixed(docs, quality).where("copies > 0")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
