"""Token files: documents as token ids in byte-aligned variable-length coding.

Ids are replaced by their rank of frequency over the whole corpus, so that the most frequent 256
take one byte, the next 65,280 two, and so on. The bytes of a block's ranks lie one after the
other in `data`; how many bytes each rank takes is kept apart in `control`, two bits for each. A
reader looks up four lengths for each control byte in a table and needs no branch for a value.

A folder of token files holds two Parquet datasets: `ranks` (the ids in order of frequency) and
`blocks`. Blocks follow each other in ascending `doc_id` order: by `part`, then by `start`, the
number of ids of the part before the block. Parquet is only the container; it lets tasks write
to any store and makes a retried task harmless."""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.words import add_columns, split_words
from tillstar.sources.folder import read_table
from tillstar.sources.tables import scratch_path

END_ID = 1
# Ids in a block; a longer document has a block of its own.
BLOCK_IDS = 1 << 19
# Words whose ids a Python worker remembers from batch to batch.
REMEMBERED_WORDS = 500_000
# Text encoded at a time: its words, ids and their places take many times its size.
ENCODED_BYTES = 8 << 20
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.int64)

_tokenizers: dict[str, "Encoder"] = {}


class Encoder:
    """Encodes texts with one tokenizer. If the tokenizer drops white space, no token spans two
    words, so each distinct word is encoded once and its ids are put together for the texts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("a b") == ids("a") + ids("b") and not ids(" \t\n") and ids("\na. b ") == ids("a.") + ids("b")
        special = [t for t in self.tokenizer.get_added_tokens_decoder().items() if t[1].special and not t[1].normalized]
        self.mark, self.mark_text = (special[0][0], special[0][1].content) if special else (-1, "")
        # As bytes, which take a third of the memory of small arrays.
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word (unsigned 32-bit), many words in a call, parted by a special token."""
        if not self.mark_text or any(self.mark_text in w for w in words):
            return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lines = [self.mark_text.join([*words[i : i + 64], ""]) for i in range(0, len(words), 64)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(e.ids for e in encoded), np.uint32)
        data, ends = ids.tobytes(), ids.itemsize * np.flatnonzero(ids == self.mark)
        return [data[a:b] for a, b in zip([0, *(ends[:-1] + ids.itemsize).tolist()], ends.tolist())]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and the number of each text's ids."""
        if not self.by_word:
            encoded = self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            counts = np.array([len(e.ids) for e in encoded], np.int64)
            return np.fromiter(itertools.chain.from_iterable(e.ids for e in encoded), np.uint32, counts.sum()), counts
        words = split_words(texts)
        distinct = words.distinct.to_pylist()
        found = [self.known.get(w) for w in distinct]
        new = [i for i, ids in enumerate(found) if ids is None]
        for a in range(0, len(new), 1 << 15):
            part = new[a : a + (1 << 15)]
            for i, ids in zip(part, self._encode_words([distinct[i] for i in part])):
                found[i] = ids
                if len(self.known) < REMEMBERED_WORDS:
                    self.known[distinct[i]] = ids
        pool = np.frombuffer(b"".join(found), np.uint32)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // pool.itemsize
        begins, times = (np.cumsum(lengths) - lengths)[words.ids], lengths[words.ids]
        ends = np.concatenate([[0], np.cumsum(times)])
        return pool[np.repeat(begins - ends[:-1], times) + np.arange(ends[-1])], np.diff(ends[words.starts])


def encoder(path: str) -> Encoder:
    """The Python worker's encoder for a tokenizer file."""
    if path not in _tokenizers:
        _tokenizers[path] = Encoder(path)
    return _tokenizers[path]


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of the ranks (unsigned 32-bit)."""
    size = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.concatenate([size, np.zeros(-len(size) % 4, np.uint8)]).reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= size[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` ranks of a block."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(lengths) - lengths
    stored = np.frombuffer(data, np.uint8)
    ranks = stored[at].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= stored[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Writes every document's ids, each followed by `end_id`, to a new folder `path`.

    A null text counts as empty. Null ids come first; rows that share an id follow each other in
    an order given by their token ids, the same on every run."""
    spark = docs.sparkSession
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def encode(batch: pa.RecordBatch) -> list:
        ids, counts = encoder(tokenizer).encode(batch.column("text"))
        ends = np.cumsum(counts)
        with_end = np.insert(ids, ends, end_id).astype(kind)
        offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * with_end.itemsize
        return [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(with_end)]).cast(pa.binary())]

    staged = scratch_path(spark, "token-ids")
    add_columns(docs.select("doc_id", "text"), "ids binary", encode, ["doc_id"], ENCODED_BYTES).write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                seen += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=vocabulary)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]  # the vocabulary at most
    spark.createDataFrame([(by_rank,)], "ids array<long>").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(vocabulary, np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, docs_in, parts, held = TaskContext.get().partitionId(), 0, [], [], 0
        for doc_id, ids in itertools.chain(((d, i) for b in batches for d, i in zip(b.column("doc_id").to_pylist(), b.column("ids"))), [(None, None)]):
            if held and (ids is None or held + len(ids.as_buffer()) // int(kind[2]) > BLOCK_IDS):
                control, data = pack(rank[np.concatenate(parts)])
                row = {"part": part, "start": start, "doc_ids": docs_in, "counts": [len(p) for p in parts], "control": control, "data": data}
                yield pa.RecordBatch.from_pylist([row], schema=BLOCKS)
                start, docs_in, parts, held = start + held, [], [], 0
            if ids is not None:
                parts.append(np.frombuffer(ids.as_buffer(), kind))
                docs_in.append(doc_id)
                held += len(parts[-1])

    ordered = encoded.withColumn("tie", F.xxhash64("ids")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    written = "part int, start long, doc_ids array<long>, counts array<long>, control binary, data binary"
    ordered.select("doc_id", "ids").mapInArrow(blocks, written).write.parquet(f"{path}/blocks")


BLOCKS = pa.schema(
    {"part": pa.int32(), "start": pa.int64(), "doc_ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "control": pa.binary(), "data": pa.binary()}
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the token files: `doc_id`, `start` (ids of all documents
    before it), `n_tokens` and `ids`, an array of its token ids."""
    return _read(spark, path, "ids array<long>", lambda ids, ends: pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int64)))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `ids_crc32`, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers, of each document of the token files."""

    def digest(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = memoryview(ids.astype("<u4")).cast("B")
        return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.int64())

    return _read(spark, path, "ids_crc32 long", digest)


def _read(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = np.array(spark.read.parquet(f"{path}/ranks").first().ids, np.uint32)
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                ids = by_rank[unpack(row["control"], row["data"], int(ends[-1]))]
                start = row["offset"] + row["start"] + ends - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(counts), make(ids, ends)], names=["doc_id", "start", "n_tokens", column.split()[0]]
                )

    return blocks.join(F.broadcast(offsets), "part").drop("part").mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes token files of all documents and returns what they hold. `tokenizer` defaults to
    `word_bpe_49k.json` in the folder named by TOKENIZER_DIR."""
    return tokens_of(read_table(spark, tables_dir, "documents"), tokenizer)


def tokens_of(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token files of `docs` in the session's work folder, read back as digests."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_digests(docs.sparkSession, path)
