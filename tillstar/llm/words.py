"""Words of Arrow batches of texts as numpy arrays.

Tasks that score whole texts work on a batch at a time: the distinct words of the batch are
handled once (hashed, encoded, classified) and each document refers to them by number. Batches
are cut by bytes, so memory stays bounded whatever the texts' lengths."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAX_BATCH_BYTES = 16 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)


_shipped: set[str] = set()


@dataclass
class Words:
    """`ids` numbers every word of every text in `distinct`; text i has the words
    `ids[starts[i]:starts[i + 1]]`."""

    ids: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def documents(self) -> np.ndarray:
        """For each word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty piece
        full = ids != empty
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        ids = ids[full]
    return Words(ids, starts, encoded.dictionary)


def byte_slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = MAX_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about `limit` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the strings, one after the other, and the offsets where each begins."""
    if strings.offset:
        strings = pa.array(strings.to_pylist(), pa.string())
    lengths = pc.binary_length(strings).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    data = strings.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[: offsets[-1]], offsets


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalising steps of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words in any task."""
    data, offsets = utf8_bytes(distinct)
    if not len(distinct):
        return np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    powers = np.cumprod(np.full(lengths.max(initial=0) + 1, _PRIME, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[place], dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]])


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    return mix(first * _PRIME + (second ^ (second >> np.uint64(29))))


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of `values` (one row for each word) over each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def planes(values: np.ndarray) -> bytes:
    """The values' bytes ordered by significance and compressed."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def ship_library(spark: SparkSession) -> None:
    """Gives this library to all Python workers of the session, once, so that executors need not
    have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='library-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def add_columns(
    df: DataFrame, added: str, make: Callable[[pa.RecordBatch], list], keep: list[str] | None = None, limit: int = MAX_BATCH_BYTES
) -> DataFrame:
    """`df` with the columns of the DDL text `added`, which `make` computes for a batch at a time
    from `df`'s columns. Columns of `df` with the same names are replaced; `keep` names the
    columns of `df` to return (default: all). `make` gets about `limit` bytes of text at a time."""
    new = T._parse_datatype_string(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    schema = T.StructType([*kept, *new])

    ship_library(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=limit):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(x if isinstance(x, pa.Array) else pa.array(x) for x in make(batch))],
                names=schema.names,
            )

    return df.mapInArrow(run, schema)
