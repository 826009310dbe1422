"""Benchmark decontamination: finds test items that occur inside documents of any length.

An item counts as leaked into a document when at least 80% of the item's distinct five-word
shingles occur in the document (containment, so the document's length plays no part). Case and
punctuation don't matter.

The search is a MinHash containment search with the items partitioned by size. An item with n
shingles may miss some of them and still reach 80%; all items that may miss the same number m
form one size class, whose signatures are the m + 1 smallest shingle hashes. Of these at least
one must occur in a document that contains the item, so no leak is overlooked, however short the
item or long the document. Every document's shingles are looked up among the signatures, which
gives the candidates. Only documents with candidates are read again: their shingles are looked up
among all shingles of their candidate items, and the number found decides. Both steps take a
document's shingles one at a time, so the cost grows with the length of the texts and the number
of matches, not with their product.

Test items are a stated query set: they are searched in blocks of at most `BLOCK_ITEMS` items and
`BLOCK_BYTES` of text, and only the shingles of one block are sent to all tasks. Everything runs
as built-in expressions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.keys import checked_broadcast, join_null_safe
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 8 << 20
# With more documents that may hold an item, they are joined by shuffling instead of sent.
MOST_BROADCAST = 500_000


def with_words(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """`keys` and `words`, the lower-cased runs of letters and digits of `text`, for the rows that
    have at least `size` of them.

    The words come out of a one-element `explode`, which the optimiser doesn't look into;
    otherwise it would put the whole `split` in each place that uses a word."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return df.select(*keys, F.explode(F.array(words)).alias("words")).where(F.size("words") >= size)


def shingles(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """`keys` and the `hash` of each run of `size` words of `text`, repeats included."""
    words = with_words(df, keys, size).select(*keys, "words", F.posexplode("words").alias("at", "word"))
    hashed = F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(size)])
    return words.where(F.col("at") <= F.size("words") - size).select(*keys, hashed.alias("hash"))


def item_shingles(items: DataFrame, size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each distinct shingle of each item (`item_id` and `item`, a hash of id and text):
    its `hash`, the item's number of `shingles`, how many of them are `needed`, and whether the
    hash belongs to the item's `signature`."""
    keyed = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item"))
    known = shingles(keyed, ["item_id", "item"], size).distinct()
    mine = Window.partitionBy("item")  # the shingles of one text
    counted = known.withColumn("shingles", F.count(F.lit(1)).over(mine).cast("int")).withColumn("place", F.row_number().over(mine.orderBy("hash")))
    needed = F.greatest(F.ceil(F.col("shingles") * F.lit(containment) - F.lit(1e-9)).cast("int"), F.lit(1))
    return counted.withColumn("needed", needed).withColumn("signature", F.expr("place <= shingles - needed + 1")).drop("place")


def _block_leaks(docs: DataFrame, items: DataFrame, size: int, containment: float) -> DataFrame:
    """Documents (`doc_id`, `tie`) and items of one block with the number of shingles `matched`."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "item-shingles")
    item_shingles(items, size, containment).write.parquet(path)
    wanted = spark.read.parquet(path)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    signatures = F.broadcast(wanted.where("signature").select("hash", "item"))
    found = shingles(texts, ["doc_id", "tie"], size).join(signatures, "hash").groupBy("doc_id", "tie").agg(F.collect_set("item").alias("candidates"))
    path = scratch_path(spark, "leak-candidates")
    found.write.parquet(path)
    candidates = checked_broadcast(spark.read.parquet(path), MOST_BROADCAST)
    again = join_null_safe(texts, candidates, ["doc_id", "tie"])
    hits = shingles(again, ["doc_id", "tie", "candidates"], size).join(F.broadcast(wanted.drop("signature")), "hash")
    hits = hits.where(F.array_contains("candidates", F.col("item")))
    return hits.groupBy("doc_id", "tie", "item_id", "item", "shingles", "needed").agg(F.count_distinct("hash").cast("int").alias("matched"))


def leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a test item contained in it: `doc_id`, `item_id`, the item's
    number of distinct `shingles`, how many were `matched`, and their share `containment`.

    Null and empty texts, and items of fewer than `size` words, match nothing. Repeated documents
    and items give one row for each pair of ids."""
    items = items.select("item_id", "text").distinct()
    extent = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, math.ceil(extent.n / BLOCK_ITEMS), math.ceil(extent.bytes / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        matched = _block_leaks(docs, mine, size, containment)
        found = matched if found is None else found.union(matched)
    # Of texts that share an item's or a document's id, the one furthest above its threshold counts.
    match = F.struct((F.col("matched") - F.col("needed")).alias("over"), "shingles", "matched")
    best = found.where("matched >= needed").groupBy("doc_id", "item_id").agg(F.max(match).alias("m"))
    return best.select("doc_id", "item_id", "m.shingles", "m.matched", (F.col("m.matched") / F.col("m.shingles")).alias("containment"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item. Documents without an id can't be named by the
    search and stay."""
    return docs.join(leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
