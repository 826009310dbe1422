"""Language-model scores by stupid backoff over counts of the whole corpus.

Each document is scored by the rest of the corpus: a word after its predecessor scores

    count(v, w) / count(v)                  if the pair occurs elsewhere,
    0.4 * count(w) / number of words        otherwise,

with the document's own occurrences taken off every count. The score is the mean logarithm.

The counts are tables partitioned by hash, and the documents' n-grams are joined to them. Both
sides are packed: documents are grouped into blocks, a block's n-grams are sorted and counted once,
and a row of the join holds all of a block's n-grams that fall into one hash partition. A
partition adds up the counts of all blocks and answers each with the totals in the order in which
it asked, so keys travel once and only counts travel back. A common word is one entry of a block,
however often it occurs, so no partition grows with it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.words import byte_slices, from_planes, hash_words, pair_hashes, planes, ship_library, split_words
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

BACKOFF = 0.4
# Words of a hash partition's n-grams over all blocks that one task adds up.
PARTITION_WORDS = 4_000_000
# Text of the documents in a block, or one longer text.
BLOCK_BYTES = 8 << 20
BLOCK = pa.schema({"block": pa.string(), "doc_ids": pa.list_(pa.int64()), "starts": pa.list_(pa.int64()), "ids": pa.binary(), "hashes": pa.binary()})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of the block's distinct words, with the words' hashes."""
    for number, batch in enumerate(byte_slices(batches, limit=BLOCK_BYTES)):
        words = split_words(batch.column("text"))
        doc_ids = batch.column("doc_id").to_pylist()
        hashes = hash_words(words.distinct)
        name = f"{TaskContext.get().partitionId()}-{number}"
        row = {"block": name, "doc_ids": doc_ids, "starts": words.starts, "ids": planes(words.ids.astype(np.uint32)), "hashes": hashes.tobytes()}
        yield pa.RecordBatch.from_pylist([row], schema=BLOCK)


def _keys(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block, the keys of all words and then all pairs, each word's document, and the places
    of the pairs' second words."""
    own = np.frombuffer(row["hashes"], np.uint64)[from_planes(row["ids"], np.uint32)]
    doc = np.repeat(np.arange(len(row["starts"]) - 1), np.diff(row["starts"]))
    second = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    return np.concatenate([own, pair_hashes(own[second - 1], own[second])]), doc, second


class Grams:
    """The n-grams of one block: its distinct keys in ascending order, and for every word and
    pair the place of its key."""

    def __init__(self, row: dict):
        keys, self.doc, self.second = _keys(row)
        self.starts = np.array(row["starts"], np.int64)
        self.keys, place = np.unique(keys, return_inverse=True)
        self.word, self.pair = place[: len(self.doc)], place[len(self.doc) :]

    def own_counts(self, place: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in its own document."""
        _, which, n = np.unique(doc * (len(self.keys) + 1) + place, return_inverse=True, return_counts=True)
        return n[which]

    def scores(self, totals: np.ndarray, corpus_words: int) -> np.ndarray:
        """The mean logarithm of the score of each document's words; nan without words."""
        word = totals[self.word] - self.own_counts(self.word, self.doc)
        pair = totals[self.pair] - self.own_counts(self.pair, self.doc[self.second])
        sizes = np.diff(self.starts)
        rest = np.maximum(corpus_words - sizes[self.doc], 1)
        each = np.log(BACKOFF * np.maximum(word, 0.5) / rest)  # a word that is nowhere else counts as half a one
        seen = pair > 0
        each[self.second[seen]] = np.log(pair[seen] / word[self.second[seen] - 1])
        sums = np.bincount(self.doc, each, len(sizes))
        return np.where(sizes > 0, sums / np.maximum(sizes, 1), np.nan)


def _ask(parts: int):
    """Rows of a block's keys and counts for each hash partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):  # one block in memory at a time
                (row,) = batch.slice(n, 1).to_pylist()
                keys, counts = np.unique(_keys(row)[0], return_counts=True)
                edges = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(parts)], np.uint64))
                spans = [(p, a, b) for p, a, b in zip(range(parts), edges, [*edges[1:], len(keys)]) if a < b]
                for i in range(0, len(spans), 64):
                    cut = [(p, keys[a:b], counts[a:b]) for p, a, b in spans[i : i + 64]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([p for p, _, _ in cut], pa.int32()),
                            pa.array([row["block"]] * len(cut)),
                            pa.array([planes(np.diff(k, prepend=np.uint64(0))) for _, k, _ in cut], pa.binary()),
                            pa.array([planes(n.astype(np.uint32)) for _, _, n in cut], pa.binary()),
                        ],
                        names=["part", "block", "keys", "counts"],
                    )

    return run


def _answer(group: pa.Table) -> pa.Table:
    """Adds up one hash partition and returns to each block the totals of its keys."""
    keys = [np.cumsum(from_planes(k.as_py(), np.uint64), dtype=np.uint64) for k in group.column("keys")]
    counts = np.concatenate([from_planes(n.as_py(), np.uint32) for n in group.column("counts")])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.uint64)[which]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"block": group.column("block"), "part": group.column("part"), "totals": pa.array([planes(t) for t in np.split(totals, ends)], pa.binary())})


def score(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_words` and `score` of every document; a null text and one without words have
    a null score. Repeated rows are documents of their own, and count for each other."""
    spark = docs.sparkSession
    ship_library(spark)
    path = scratch_path(spark, "word-blocks")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks, "block string, doc_ids array<long>, starts array<long>, ids binary, hashes binary").write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    corpus_words = blocks.agg(F.sum(F.element_at("starts", -1))).first()[0] or 0
    parts = max(1, math.ceil(corpus_words / PARTITION_WORDS))
    asked = blocks.select("block", "starts", "ids", "hashes").mapInArrow(_ask(parts), "part int, block string, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "block string, part int, totals binary")

    def finish(block: pa.Table, totals: pa.Table) -> pa.Table:
        order = np.argsort(totals.column("part").to_numpy()) if totals.num_rows else []
        found = [from_planes(totals.column("totals")[int(i)].as_py(), np.uint64) for i in order]
        out = []
        for row in block.to_pylist():
            grams = Grams(row)
            scores = grams.scores(np.concatenate(found).astype(np.int64), corpus_words) if found else np.full(len(row["doc_ids"]), np.nan)
            out.append(pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": np.diff(grams.starts), "score": pa.array(scores, from_pandas=True)}))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, "doc_id long, n_words long, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents by the counts of all others."""
    return score(read_table(spark, tables_dir, "documents"))
