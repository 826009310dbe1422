"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are counted by their encoded length, which leaves one row for each length that occurs.
Running sums from the longest length down then answer, for each limit, how many documents and
tokens lie beyond it and how many tokens remain when documents are cut off there."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.words import add_columns
from tillstar.sources.folder import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer runs of white space are counted apart, as the pattern's search would run out of room in
# them. These are the characters that it takes for white space.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_encodings: dict[str, tuple[tiktoken.Encoding, tiktoken.Encoding]] = {}


def encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The Python worker's byte-level encoding from a file of token ranks, and one that takes any
    text as a single piece."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        make = lambda pattern: tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        _encodings[path] = make(SPLIT_PATTERN), make(r"(?s).+")
    return _encodings[path]


def count_tokens(text: str, path: str) -> int:
    """The encoded length of a text of any kind. The pattern makes one piece of a run of white
    space, up to its last character if something follows; that one belongs to what follows."""
    by_pattern, as_one = encodings(path)
    found, at = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += len(by_pattern.encode_ordinary(text[at : run.start()])) + len(as_one.encode_ordinary(text[run.start() : end]))
        at = end
    return found + len(by_pattern.encode_ordinary(text[at:] if at else text))


def with_token_counts(docs: DataFrame, ranks: str, keep: list[str] | None = None) -> DataFrame:
    """`docs` with `n_tokens`, the encoded length of the whole text (0 for null)."""

    def count(batch: pa.RecordBatch) -> list:
        return [np.array([count_tokens(text, ranks) if text else 0 for text in batch.column("text").to_pylist()], np.int64)]

    return add_columns(docs, "n_tokens long", count, keep)


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row for each length `n_tokens` that occurs: the `documents` of this length, those
    `at_least` this long and their tokens (`tokens_at_least`), the share of documents that fit
    into this limit (`quantile`), and the corpus's tokens if documents are cut off at this limit
    (`truncated_tokens`). An empty table gives no row."""
    lengths = counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    longest_first, every = Window.orderBy(F.desc("n_tokens")), Window.partitionBy()  # one row for each length
    tokens = F.col("documents") * F.col("n_tokens")
    summed = lengths.select(
        "n_tokens",
        "documents",
        F.sum("documents").over(longest_first).alias("at_least"),
        F.sum(tokens).over(longest_first).alias("tokens_at_least"),
        F.sum("documents").over(every).alias("all_documents"),
        F.sum(tokens).over(every).alias("all_tokens"),
    )
    shorter = F.col("all_tokens") - F.col("tokens_at_least")
    return summed.select(
        "n_tokens",
        "documents",
        "at_least",
        "tokens_at_least",
        (1 - (F.col("at_least") - F.col("documents")) / F.col("all_documents")).alias("quantile"),
        (shorter + F.col("n_tokens") * F.col("at_least")).alias("truncated_tokens"),
    )


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens of the corpus if documents are cut off at `limit`, which need not be a length that
    occurs."""
    over = histogram.where(F.col("n_tokens") >= limit).orderBy("n_tokens").first()
    last = over or histogram.orderBy(F.desc("n_tokens")).first()
    return 0 if last is None else last.truncated_tokens - (last.n_tokens - limit) * last.at_least if over else last.truncated_tokens


def document_lengths(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """The length histogram of all documents. `ranks` defaults to `byte_bpe_50k.tiktoken` in the
    folder named by TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    return length_histogram(with_token_counts(docs, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), []))
