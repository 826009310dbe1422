"""Importance resampling: draws the documents that look most like a target text collection.

Every run of one to three consecutive words is a feature, counted in one of `BUCKETS` hash
buckets. The log ratio of a bucket's share in the target to its share in the corpus is its gain,
and a document's weight is the sum of the gains of its features. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement in proportion to their
importance.

Texts are handled a batch at a time with Arrow's kernels. Each distinct word of a batch has a
number; neighbouring numbers form pairs, and a pair with the next word forms a triple, so that a
repeated run of words is hashed once. The CRC-32 of a run follows from those of its parts without
touching its bytes again."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.words import add_columns, byte_slices, ship_library
from tillstar.operators.keys import number_in_order
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

BUCKETS = 10_000
LONGEST_RUN = 3
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FLIP = 0xFFFFFFFF


def _one_zero_byte() -> np.ndarray:
    """How a CRC-32 changes when a zero byte follows, for each value of each of its four bytes.
    The change is linear, so the four results combine by exclusive or."""
    return np.array([[zlib.crc32(b"\0", v << 8 * k ^ _FLIP) ^ _FLIP for v in range(256)] for k in range(4)], np.uint32)


def _apply(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together from two parts, given the CRC-32 of both and the length in
    bytes of the second."""
    step, left = _one_zero_byte(), length.copy()
    while left.any():
        odd = np.flatnonzero(left & 1)
        first = first.copy()
        first[odd] = _apply(step, first[odd])
        step, left = np.stack([_apply(step, s) for s in step]), left >> 1
    return first ^ second


def word_runs(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The positions where each text's words begin (and the last ends), and for each length of a
    run the bucket of the run at each position, and whether it lies within one text."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    encoded = pc.list_flatten(lists).dictionary_encode()
    ids = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # a text that begins or ends between words has an empty piece there
        full = ids != empty
        starts, ids = np.concatenate([[0], np.cumsum(full)])[starts], ids[full]
    words = [w.encode() for w in encoded.dictionary.to_pylist()]
    count = max(1, len(words))
    crc = np.fromiter((zlib.crc32(w) for w in words), np.uint32, len(words))
    after_space = np.fromiter((zlib.crc32(b" " + w) for w in words), np.uint32, len(words))
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(ids))  # words from here to the text's end

    found, runs = [(crc[ids] % BUCKETS, left >= 1)], ids
    for n in range(2, LONGEST_RUN + 1):
        last = np.append(ids[n - 1 :], np.zeros(min(n - 1, len(ids)), np.int64))
        pairs = pa.array(runs * count + last).dictionary_encode()
        before, word = np.divmod(pairs.dictionary.to_numpy(), count)
        crc = joined_crc(crc[before], after_space[word], length[word])
        runs = pairs.indices.to_numpy().astype(np.int64)
        found.append((crc[runs] % BUCKETS, left >= n))
    return starts, found


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column `text` fall into each bucket."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in byte_slices(batches):
            for bucket, inside in word_runs(batch.column("text"))[1]:
                seen += np.bincount(bucket[inside], minlength=BUCKETS)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], names=["bucket", "n"])

    ship_library(texts.sparkSession)
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its share in the target to that in the corpus, in thousandths.
    Every bucket counts one more than it holds, so none is without a share."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = (((int(t) + 1) * all_corpus) / ((int(s) + 1) * all_target) for s, t in zip(corpus, target))
    return np.fromiter((math.floor(1000 * math.log(r)) for r in ratios), np.int64, BUCKETS)


def noise(doc_id: str = "doc_id", seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, the same for an id on every run. A null id counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")


def with_scores(docs: DataFrame, gains: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """`docs` with `n_words`, `n_features`, `weight` and `score` (weight and noise)."""

    def measure(batch: pa.RecordBatch) -> list:
        starts, runs = word_runs(batch.column("text"))
        gained = sum(np.where(inside, gains[bucket], 0) for bucket, inside in runs)
        total = np.concatenate([[0], np.cumsum(gained)])
        words = np.diff(starts)
        return [words, sum(np.maximum(words - n, 0) for n in range(LONGEST_RUN)), total[starts[1:]] - total[starts[:-1]]]

    kept = None if keep is None else [*keep, "doc_id"]
    return add_columns(docs, "n_words long, n_features long, weight long", measure, kept).withColumn("score", F.col("weight") + noise())


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """`scored` with `rank`: 1, 2, 3... for the drawn documents, which are the highest scores of
    those with at least `least_words` words, `percent` of their number; null for the others. Equal
    scores go by ascending `doc_id`, null last."""
    eligible = scored.where(F.col("n_words") >= least_words)
    most = eligible.count() * percent // 100
    ordered = number_in_order(eligible, [F.desc("score"), F.asc_nulls_last("doc_id"), F.col("n_features")], name="rank")
    ranked = ordered.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def importance(docs: DataFrame, target: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """`doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` of every document of `docs`
    measured against the texts of `target`, and the gains they were measured by.

    Null and empty texts have no features and weight 0. Rows that repeat an id are documents of
    their own with the same noise. With an empty target, common features weigh less than rare
    ones. Other columns are ignored."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    path = scratch_path(docs.sparkSession, "importance")
    with_scores(docs.select("doc_id", "text"), gains, []).write.parquet(path)
    return draw(docs.sparkSession.read.parquet(path)), gains


def resample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The drawn documents themselves, with the columns of `docs`. Rows equal in id and score are
    drawn together."""
    ranked, gains = importance(docs, target)
    last = ranked.where("rank IS NOT NULL").orderBy(F.desc("rank")).select("score", "doc_id").first()
    if last is None:
        return docs.limit(0)
    # The columns travel under names of their own, so that any column of `docs` survives.
    scored = with_scores(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), gains, ["row"])
    up_to = F.col("doc_id") <= F.lit(last.doc_id) if last.doc_id is not None else F.lit(True)
    drawn = (F.col("score") > last.score) | ((F.col("score") == last.score) & F.coalesce(up_to, F.lit(False)))
    return scored.where(drawn & (F.col("n_words") >= LEAST_WORDS)).select("row.*")


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the draw by it."""
    ranked, _ = importance(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
