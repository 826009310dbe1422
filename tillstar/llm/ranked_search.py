"""Ranked lexical search: the best documents for each query text, scored by term statistics.

The index is partitioned by term: each term belongs to one of `OWNERS` owners, which hold its
postings. The search is a pipeline over the owners. A bundle of queries starts with an empty set
of document scores (accumulators), is brought together with the postings of the first owner, adds
what that owner's terms contribute, and travels on to the next. After the last owner the scores
are complete and the best documents are selected. All scores are whole numbers, so the result
doesn't depend on how the work was dealt out.

Documents are indexed in blocks of bounded size, and each block has a bundle of its own. A term
that occurs in every document therefore never meets in one place, and a bundle fits into memory
whatever the corpus's size. Between two owners a bundle drops the documents that can no longer
reach the top: those whose score, plus the most that all later terms can add, stays below what as
many documents as are wanted already have.

Queries are a stated set, handled in blocks of at most `MOST_QUERIES` different texts. Documents
are read once for each such block."""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm.words import Words, byte_slices, ship_library, split_words
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

TOP = 20
OWNERS = 4
BLOCK_DOCUMENTS = 4096
MOST_QUERIES = 1000
QUERY_BYTES = 8 << 20

_OTHER = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)
_TO_TERMS = bytes.maketrans((_OTHER + string.ascii_uppercase).encode(), (" " * len(_OTHER) + string.ascii_lowercase).encode())
# A document's length counts from this on, so a term adds most to a score at this value.
SHORTEST = 75


def split_terms(texts: pa.Array) -> Words:
    """The terms of each text: runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z lower-cased. A null text has none."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = texts.buffers()[2]
    plain = (data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b"").translate(_TO_TERMS)
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)))


def _owner(terms: np.ndarray) -> np.ndarray:
    return terms % OWNERS


def index(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """The postings of the terms in `vocabulary` (numbered by position), one row for each block of
    documents and owner. `lengths` says how many of the postings (`places` of documents in the
    block and the terms' `times` there) belong to each of `terms`. The row of owner 0 also has the
    block's document ids and sizes in terms, the number of its documents with a term, and the sum
    of its sizes."""
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType.fromDDL(
        "block string, owner int, sizes array<long>, documents long, size long,"
        "terms array<int>, lengths array<int>, most array<int>, places array<int>, times array<int>"
    ).add("doc_ids", T.ArrayType(kind))
    ship_library(docs.sparkSession)

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        words = split_terms(batch.column("text"))
        number = pc.fill_null(pc.index_in(words.distinct, vocabulary), -1).to_numpy(zero_copy_only=False)[words.ids]
        known = number >= 0
        pairs, times = np.unique(number[known].astype(np.int64) * batch.num_rows + words.documents()[known], return_counts=True)
        term, place = np.divmod(pairs, batch.num_rows)
        block = uuid.uuid4().hex
        for owner in range(OWNERS):
            mine = _owner(term) == owner
            terms, begins, lengths = np.unique(term[mine], return_index=True, return_counts=True)
            row = {"block": block, "owner": owner, "terms": terms, "lengths": lengths, "places": place[mine], "times": times[mine]}
            row["most"] = np.maximum.reduceat(times[mine], begins) if len(terms) else terms
            if owner == 0:
                row |= {"doc_ids": batch.column("doc_id").to_pylist(), "sizes": words.counts}
                row |= {"documents": int((words.counts > 0).sum()), "size": int(words.counts.sum())}
            yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = None
        for batch in byte_slices(batches):
            ids = batch.schema.field("doc_id").type
            arrow = arrow or pa.schema(
                [("block", pa.string()), ("owner", pa.int32()), ("sizes", pa.list_(pa.int64())), ("documents", pa.int64()), ("size", pa.int64())]
                + [(c, pa.list_(pa.int32())) for c in ("terms", "lengths", "most", "places", "times")] + [("doc_ids", pa.list_(ids))]
            )
            for a in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                for row in rows(batch.slice(a, BLOCK_DOCUMENTS)):
                    yield pa.RecordBatch.from_pylist([row], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(scores: np.ndarray) -> bytes:
    """Sparse form of a table of scores: which are above 0, and their values byte by byte."""
    held = scores > 0
    return zstandard.compress(np.packbits(held).tobytes() + scores[held].view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes | None, queries: int, documents: int) -> np.ndarray:
    """The table of scores (query, document) that was packed; all 0 for a new bundle."""
    scores = np.zeros(queries * documents, np.int64)
    if data is not None:
        plain = np.frombuffer(zstandard.decompress(data), np.uint8)
        bits = -(-len(scores) // 8)
        held = np.unpackbits(plain[:bits], count=len(scores)).astype(bool)
        scores[held] = np.ascontiguousarray(plain[bits:].reshape(8, -1).T).view(np.int64).ravel()
    return scores.reshape(queries, documents)


@dataclass
class Queries:
    """What every owner needs to know of a block of queries: for term t, the queries that hold it
    (`users[t]`) and how often (`repeats[t]`), its `weight`, and the most that it adds to a score
    (`limit`)."""

    count: int
    users: list[np.ndarray]
    repeats: list[np.ndarray]
    weight: np.ndarray
    limit: np.ndarray

    def later(self, owner: int) -> np.ndarray:
        """The most that the owners after `owner` can add to each query's scores."""
        rest = np.zeros(self.count, np.int64)
        for t in np.flatnonzero(_owner(np.arange(len(self.users))) > owner):
            rest[self.users[t]] += self.repeats[t] * self.limit[t]
        return rest


def part(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds for a unit of weight: more the more often it occurs, less in long texts."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def without_losers(scores: np.ndarray, rest: np.ndarray, top: int) -> np.ndarray:
    """Scores with those set to 0 that stay below the `top` best even if `rest` is added."""
    if scores.shape[1] > top:
        least = np.partition(scores, -top, axis=1)[:, -top]
        scores[scores + rest[:, None] < least[:, None]] = 0
    return scores


def _search(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """`query` (position in `texts`), `doc_id` and `score` of the `top` best documents, and some
    that are not."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    wanted = split_terms(pa.array(texts, pa.string()))
    pairs, repeats = np.unique(wanted.ids.astype(np.int64) * len(texts) + wanted.documents(), return_counts=True)
    term, user = np.divmod(pairs, len(texts))
    cuts = np.searchsorted(term, np.arange(1, len(wanted.distinct)))

    path = scratch_path(spark, "term-index")
    index(docs, wanted.distinct).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    total = stored.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    found = stored.select(F.explode(F.arrays_zip("terms", "lengths", "most")).alias("t")).groupBy("t.terms")
    weight, limit = np.zeros((2, len(wanted.distinct)), np.int64)
    for t in found.agg(F.sum("t.lengths").alias("df"), F.max("t.most").alias("most")).collect():  # the queries' terms at most
        weight[t.terms] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * t.df + 1)))
        limit[t.terms] = weight[t.terms] * part(t.most, SHORTEST)
    queries = Queries(len(texts), np.split(user, cuts), np.split(repeats, cuts), weight, limit)

    def stage(owner: int):
        def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
            sizes = bundle.column("sizes")[0].values.to_numpy()
            scores = unpack(bundle.column("scores")[0].as_py(), queries.count, len(sizes))
            length = SHORTEST + 25 * sizes * total.documents // max(1, total.size)
            for row in range(postings.num_rows):
                terms, lengths, places, times = (postings.column(c)[row].values.to_numpy().astype(np.int64) for c in ("terms", "lengths", "places", "times"))
                added = part(times, length[places]) * np.repeat(queries.weight[terms], lengths)
                ends = np.cumsum(lengths)
                for t, a, b in zip(terms, ends - lengths, ends):
                    scores[np.ix_(queries.users[t], places[a:b])] += queries.repeats[t][:, None] * added[a:b]
            packed = pack(without_losers(scores, queries.later(owner), top))
            return bundle.set_column(bundle.schema.get_field_index("scores"), "scores", pa.array([packed], pa.binary()))

        return add

    bundles = stored.where("owner = 0").select("block", "doc_ids", "sizes", F.lit(None).cast("binary").alias("scores"))
    schema = bundles.schema
    for owner in range(OWNERS):
        postings = stored.where(F.col("owner") == owner).select("block", "terms", "lengths", "places", "times")
        bundles = bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(stage(owner), schema)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("doc_ids")[row].values
                order = pc.sort_indices(ids, null_placement="at_end").to_numpy()  # equal scores go by id
                scores = unpack(batch.column("scores")[row].as_py(), queries.count, len(ids))[:, order]
                for query, mine in enumerate(scores):
                    held = np.flatnonzero(mine)
                    best = held[np.argsort(-mine[held], kind="stable")[:top]]
                    if len(best):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query)), ids.take(pa.array(order[best])), pa.array(mine[best])], names=["query", "doc_id", "score"])

    return bundles.select("doc_ids", "scores").mapInArrow(select, T.StructType.fromDDL("query long").add("doc_id", kind).add("score", "long"))


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each row of `items` (`item_id`, `text`) its `top` documents with the highest score above
    0: `item_id`, `rank` (from 1), `doc_id` and `score`. Equal scores go by ascending `doc_id`,
    null last.

    Null, empty and unmatched texts give no row on either side. Rows that repeat an id or a text
    are documents, or items, of their own; items with equal texts are searched for once. Other
    columns are ignored."""
    spark = docs.sparkSession
    texts = items.select("text").where("text IS NOT NULL").distinct()
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, math.ceil(size.n / MOST_QUERIES), math.ceil((size.bytes or 0) / QUERY_BYTES))
    ranked = None
    for block in range(blocks):
        mine = [r.text for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("text").collect()]
        by_rank = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = _search(docs, mine or [""], top).withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
        numbered = F.broadcast(spark.createDataFrame(list(enumerate(mine)), "query long, text string"))
        answered = items.select("item_id", "text").join(numbered, "text").join(found, "query").select("item_id", "rank", "doc_id", "score")
        ranked = answered if ranked is None else ranked.union(answered)
    return ranked


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
