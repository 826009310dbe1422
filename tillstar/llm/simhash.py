"""Near-duplicate detection by SimHash: documents link when their 64-bit fingerprints differ in
few bits, and connected documents form one component.

Fingerprints are computed from every word shingle of the whole text. The links come from a
self-join of binary tries: starting from the root paired with itself, two nodes are followed
down together, the bits in which their paths differ add up, and a pair of nodes is dropped once
the sum exceeds the error budget.

How the join is spread out. A pair within `k` bits differs in at most `k // 2` bits in one half
of the fingerprint. So there are two tries, one for each half first, and above the middle level
only `k // 2` differing bits are allowed. The topmost levels run in SQL: each fingerprint goes to
the pairs of subtrees that its prefix can still match, and one task follows each pair of subtrees
down. The depth of these levels follows the number of fingerprints, so subtrees stay small, and
subtrees that stay large (many near copies share a prefix) are cut into blocks that are joined
pair by pair. Equal texts share one fingerprint, so groups of exact copies cost nothing. Each
task returns its links as a spanning forest: no connection is lost, and the number of rows grows
with the fingerprints and not with the pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import smallest_reachable
from tillstar.llm.hot_keys import join_groups
from tillstar.llm.words import add_columns, ship_library, split_words
from tillstar.operators.keys import join_null_safe
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
# Fingerprints of a subtree, or of a block of a large one, that a task holds on each side.
BLOCK = 32768
# Pairs of trie nodes followed at a time; more wait on a stack.
FRONTIER = 1 << 20


def fingerprint(words: list[bytes], size: int) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles, repeats included. A
    shorter text is one shingle; a text without words has fingerprint 0."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = [0, *(ends[: max(0, len(words) - size)] + 1).tolist()]
    last = ends[min(size, len(words)) - 1 :].tolist()
    ones, count, digest = np.zeros(BITS, np.int64), len(first), xxhash.xxh64_intdigest
    for a in range(0, count, 1 << 16):
        hashes = [digest(text[i:j], 42) for i, j in zip(first[a : a + (1 << 16)], last[a : a + (1 << 16)])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """`docs` with `bits`, the fingerprint of the lower-cased (A-Z) text as a signed long. A null
    text counts as empty."""

    def make(batch: pa.RecordBatch) -> list:
        words = split_words(pc.ascii_lower(batch.column("text")))
        distinct = np.array([w.encode() for w in words.distinct.to_pylist()], object)
        found = [fingerprint(distinct[words.ids[a:b]].tolist(), size) for a, b in zip(words.starts, words.starts[1:])]
        return [np.array(found, np.uint64).view(np.int64)]

    return add_columns(docs, "bits long", make, keep)


def trie_pairs(a: np.ndarray, b: np.ndarray, depth: int, spent: int, most: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with `a[i]` and `b[j]` at most `most` bits apart, of which at most
    `most // 2` in the upper half. Both arrays are sorted, distinct and agree from the top down
    to `depth` but for `spent` bits. With `same`, `a` is `b` and each pair comes once."""
    ones: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    stack = [(depth, np.array([[0, len(a), 0, len(b), spent]], np.int64))] if len(a) and len(b) else []
    while stack:
        d, nodes = stack.pop()
        if len(nodes) > FRONTIER:
            stack += [(d, part) for part in np.array_split(nodes, -(-len(nodes) // FRONTIER))]
            continue
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= 4
        if d == BITS:
            small[:] = True
        if small.any():
            yield from _compare(a, b, nodes[small], most, same)
            nodes = nodes[~small]
        if not len(nodes):
            continue
        if d not in ones:
            ones[d] = tuple(np.concatenate([[0], np.cumsum(x >> np.uint64(BITS - 1 - d) & np.uint64(1))]).astype(np.int64) for x in (a, b))
        a0, a2, b0, b2, used = nodes.T
        a1 = a2 - (ones[d][0][a2] - ones[d][0][a0])
        b1 = b2 - (ones[d][1][b2] - ones[d][1][b0])
        crossing = used + 1
        found = [(a0, a1, b0, b1, used), (a1, a2, b1, b2, used), (a0, a1, b1, b2, crossing), (a1, a2, b0, b1, crossing)]
        below = np.concatenate([np.column_stack(x) for x in found])
        keep = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= (most // 2 if d < BITS // 2 else most))
        if same:  # a node paired with itself has the mirrored crossing too
            keep &= below[:, 0] <= below[:, 2]
        stack.append((d + 1, below[keep]))


def _compare(a: np.ndarray, b: np.ndarray, nodes: np.ndarray, most: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of fingerprints under small pairs of nodes that are near enough."""
    wide, high = nodes[:, 1] - nodes[:, 0], nodes[:, 3] - nodes[:, 2]
    times = wide * high
    row = np.repeat(np.arange(len(nodes)), times)
    place = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    i, j = nodes[row, 0] + place // high[row], nodes[row, 2] + place % high[row]
    apart = a[i] ^ b[j]
    near = (np.bitwise_count(apart) <= most) & (np.bitwise_count(apart >> np.uint64(BITS // 2)) <= most // 2)
    if same:
        near &= i < j
    if near.any():
        yield i[near], j[near]


class Forest:
    """Connected sets of the positions 0..n-1, joined by arrays of pairs."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            i, j = self.root[i], self.root[j]
            apart = i != j
            i, j = np.minimum(i, j)[apart], np.maximum(i, j)[apart]
            np.minimum.at(self.root, j, i)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _swap_halves(bits: np.ndarray) -> np.ndarray:
    return (bits << np.uint64(32)) | (bits >> np.uint64(32))


def links(prints: DataFrame, most: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Pairs (`a`, `b`) of the distinct fingerprints `bits` that connect all fingerprints
    connected by differences of at most `most` bits."""
    total = prints.count()
    depth = min(16, max(2, math.ceil(math.log2(max(1, total) / block)) + 1))
    masks = [m for m in range(1 << depth) if m.bit_count() <= most // 2]
    halves = F.array(F.struct(F.lit(0).alias("turn"), F.col("bits").alias("x")),
                     F.struct(F.lit(1).alias("turn"), F.shiftleft("bits", 32).bitwiseOR(F.shiftrightunsigned("bits", 32)).alias("x")))
    turned = prints.select(F.explode(halves).alias("h")).select("h.turn", "h.x", F.shiftrightunsigned("h.x", BITS - depth).cast("int").alias("top"))
    sizes = turned.groupBy("turn", "top").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))  # 2 ** (depth + 1) rows at most
    split = turned.join(F.broadcast(sizes), ["turn", "top"]).withColumn("block", F.pmod(F.xxhash64("x"), "blocks").cast("int"))
    packed = split.groupBy("turn", "top", "block").agg(F.collect_list("x").alias("xs"))  # about `block` of them at most
    other = sizes.select("turn", F.col("top").alias("other"), F.col("blocks").alias("others"))
    met = (
        packed.withColumn("mask", F.explode(F.lit(masks)))
        .withColumn("other", F.col("top").bitwiseXOR(F.col("mask")))
        .join(F.broadcast(other), ["turn", "other"])
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    )
    mine, theirs = F.struct("top", "block"), F.struct(F.col("other").alias("top"), F.col("facing").alias("block"))
    pairs = met.select("turn", F.least(mine, theirs).alias("p"), F.greatest(mine, theirs).alias("q"), (mine <= theirs).alias("left"), "xs").select(
        "turn", F.col("p.top").alias("p"), F.col("p.block").alias("pb"), F.col("q.top").alias("q"), F.col("q.block").alias("qb"), "left", "xs"
    )

    def join(group: pa.Table) -> pa.Table:
        turn, p, pb, q, qb = (group.column(c)[0].as_py() for c in ("turn", "p", "pb", "q", "qb"))
        sides = {x["left"]: np.sort(np.array(x["xs"], np.int64).view(np.uint64)) for x in group.select(["left", "xs"]).to_pylist()}
        same, nothing = (p, pb) == (q, qb), np.zeros(0, np.uint64)
        a = sides.get(True, nothing)
        b = a if same else sides.get(False, nothing)
        every = a if same else np.concatenate([a, b])
        forest, shift = Forest(len(every)), 0 if same else len(a)
        for i, j in trie_pairs(a, b, depth, (p ^ q).bit_count(), most, same):
            forest.join(i, j + shift)
        linked = np.flatnonzero(forest.root != np.arange(len(every)))
        ends = [every[linked], every[forest.root[linked]]]
        return pa.table({n: (_swap_halves(e) if turn else e).view(np.int64) for n, e in zip("ab", ends)})

    ship_library(prints.sparkSession)
    return pairs.groupBy("turn", "p", "pb", "q", "qb").applyInArrow(join, "a long, b long")


def _with_first(docs: DataFrame, size: int, most: int) -> DataFrame:
    """`doc_id`, `tie` (a hash of the text) and `bits` of every document, and `first`: the id and
    tie of the document that comes first in its component, by id (null last), then by tie."""
    spark = docs.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    prints = store(fingerprints(texts, size, ["doc_id", "tie"]), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tie")
    owners = prints.groupBy("bits").agg(F.min(place).alias("owner"), F.count(F.lit(1)).alias("members"))
    roots = smallest_reachable(links(owners.select("bits"), most))
    placed = owners.join(roots, owners.bits == roots.node, "left").select("bits", "owner", "members", F.coalesce("root", "bits").alias("root"))
    placed = store(placed, "fingerprint-groups")
    components = placed.groupBy("root").agg(F.min("owner").alias("first"), F.count(F.lit(1)).alias("members"))
    # A component may hold any share of the fingerprints, and a fingerprint any share of the documents.
    named = store(join_groups(placed.select("bits", "root", F.col("members").alias("copies")), components, "root"), "components")
    return join_groups(prints, named.select("bits", "first", F.col("copies").alias("members")), "bits")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest `doc_id`
    reachable over links of at most `most` differing bits, the document itself included. Null
    texts have fingerprint 0, as texts without words. Repeated ids keep their rows; null ids
    never name a component unless it has no other."""
    found = _with_first(docs, size, most)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each near-duplicate component: the one with the smallest id
    (null last), and of different texts under that id the one with the smallest hash, so every run
    keeps the same. A text that resembles no other stays even if it shares its id. Of rows equal
    in id and text one stays."""
    found = _with_first(docs, size, most)
    own = F.struct("doc_id", "tie")
    rest = found.where(~own.eqNullSafe(F.struct("first.doc_id", "first.tie"))).select("doc_id", "tie").distinct()
    # The columns travel under names of their own, so that any column of `docs` survives.
    rows = docs.select("doc_id", F.xxhash64("text").alias("tie"), F.struct(*docs.columns).alias("row"))
    kept = join_null_safe(rows, rest, ["doc_id", "tie"], "left_anti")
    if not found.groupBy("doc_id", "tie").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "tie"])
    return kept.select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
