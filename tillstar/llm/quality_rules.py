"""Quality rules: fixed base rules, then a calibrated logistic regression over hashed word and
character n-grams.

A document's features are its words, its pairs of neighbouring words and the byte 3- and 4-grams
of its words, hashed into `BUCKETS` buckets and divided by the number of words. The regression is
fitted in numpy on a bounded sample of labelled documents; Platt scaling on labelled documents it
hasn't seen turns its margin into a probability. Scoring adds up the weights of each distinct word
of an Arrow batch once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.words import Words, add_columns, hash_words, mix, pair_hashes, split_words, sums_by_text, utf8_bytes
from tillstar.sources.folder import read_table

BUCKETS = 1 << 18
GRAMS = (3, 4)
# Labelled documents of each class that train and calibrate, at most, and the longest of them.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 20_000
STEPS = 80
KEPT_PROBABILITY = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each byte n-gram inside the words, and the word it is in."""
    data, offsets = utf8_bytes(distinct)
    word = np.repeat(np.arange(len(distinct)), np.diff(offsets))
    code, buckets, owners = data.astype(np.uint64), [], []
    for n in GRAMS:
        if len(data) < n:
            continue
        value = np.full(len(data) - n + 1, np.uint64(n))
        for k in range(n):
            value = value << np.uint64(8) | code[k : len(data) - n + 1 + k]
        inside = np.flatnonzero(word[n - 1 :] == word[: len(data) - n + 1])
        buckets.append(_bucket(mix(value[inside])))
        owners.append(word[inside])
    return (np.concatenate(buckets), np.concatenate(owners)) if buckets else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _pairs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each pair of neighbouring words of a text, and the place of its first word."""
    doc = words.documents()
    first = np.flatnonzero(doc[1:] == doc[:-1])
    return _bucket(pair_hashes(hashes[words.ids[first]], hashes[words.ids[first + 1]])), first


def margins(words: Words, weights: np.ndarray) -> np.ndarray:
    """Sum of the features' weights over each text, divided by its number of words."""
    hashes = hash_words(words.distinct)
    grams, owners = _grams(words.distinct)
    by_word = weights[_bucket(hashes)] + np.bincount(owners, weights[grams], len(words.distinct))
    each = by_word[words.ids]
    pairs, first = _pairs(words, hashes)
    each[first] += weights[pairs]
    return sums_by_text(each, words.starts) / np.maximum(words.counts, 1)


def _features(texts: list[str], at_once: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' features as rows of (text, bucket, value), worked out for `at_once` texts at a
    time to bound the memory for repeated ones."""
    found = []
    for begin in range(0, len(texts), at_once):
        row, bucket, value = _features_of(texts[begin : begin + at_once])
        found.append((row + begin, bucket.astype(np.int32), value.astype(np.float32)))
    return tuple(map(np.concatenate, zip(*found)))


def _features_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(pa.array(texts, pa.string()))
    hashes, doc = hash_words(words.distinct), words.documents()
    grams, owners = _grams(words.distinct)
    per_word = np.bincount(owners, minlength=len(words.distinct))
    order = np.argsort(owners, kind="stable")
    begin = np.cumsum(per_word) - per_word
    times = per_word[words.ids]
    place = np.repeat(begin[words.ids] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    pairs, first = _pairs(words, hashes)
    keys = np.concatenate([doc * BUCKETS + _bucket(hashes)[words.ids], np.repeat(doc, times) * BUCKETS + grams[order[place]], doc[first] * BUCKETS + pairs])
    found, n = np.unique(keys, return_counts=True)
    return found // BUCKETS, found % BUCKETS, n / words.counts[found // BUCKETS]


def fit(texts: list[str], good: np.ndarray, share_good: float) -> tuple[np.ndarray, float, float]:
    """Weights, and slope and offset of the calibration. Every fourth text only calibrates, with
    the classes weighted as they occur (`share_good`)."""
    row, bucket, value = _features(texts)
    seen = np.arange(len(texts)) % 4 != 3
    balance = np.where(good, 0.5 / max(1, (good & seen).sum()), 0.5 / max(1, (~good & seen).sum())) * seen
    weights, squares, offset = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), 0.0
    for _ in range(STEPS):
        margin = np.bincount(row, weights[bucket] * value, len(texts)) + offset
        error = balance * (1 / (1 + np.exp(-margin)) - good)
        slope = np.bincount(bucket, error[row] * value, BUCKETS) + 1e-6 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
        offset -= error.sum()
    margin, truth = np.bincount(row, weights[bucket] * value, len(texts))[~seen], good[~seen]
    prior = np.where(truth, share_good / max(1, truth.sum()), (1 - share_good) / max(1, (~truth).sum()))
    a, b = 1.0, offset
    for _ in range(50):  # Newton's method with a little damping
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        g, h = prior * (p - truth), prior * p * (1 - p)
        hessian = np.array([[(h * margin**2).sum() + 1e-3, (h * margin).sum()], [(h * margin).sum(), h.sum() + 1e-3]])
        a, b = np.array([a, b]) - np.linalg.solve(hessian, [(g * margin).sum() + 1e-3 * (a - 1), g.sum() + 1e-3 * (b - offset)])
    return weights.astype(np.float32), float(a), float(b)


def _repeated_words(words: Words) -> np.ndarray:
    """For each text, its words in 3-word windows that occur twice or more in it."""
    n, doc = len(words.ids), words.documents()
    if n < 3:
        return np.zeros(len(words.counts), np.int64)
    ids = mix(words.ids.astype(np.uint64) + np.uint64(1))
    keys = pair_hashes(pair_hashes(ids[:-2], ids[1:-1]), pair_hashes(ids[2:], mix(doc[2:].astype(np.uint64))))
    inside = np.flatnonzero(doc[2:] == doc[:-2])
    order = inside[np.argsort(keys[inside])]
    equal = keys[order][1:] == keys[order][:-1]
    again = np.concatenate([equal, [False]]) | np.concatenate([[False], equal]) if len(order) else np.zeros(0, bool)
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[order[again] + k] = True
    return sums_by_text(covered, words.starts).astype(np.int64)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def base_columns(batch: pa.RecordBatch, words: Words) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    by_word = np.column_stack([pc.utf8_length(words.distinct), pc.count_substring_regex(words.distinct, SYMBOLS)]).astype(np.int64)
    sums = sums_by_text(by_word[words.ids], words.starts).astype(np.int64)
    lines = np.array([_repeated_lines(t) for t in batch.column("text").to_pylist()], np.int64)
    return [words.counts, sums[:, 0], sums[:, 1], lines, _repeated_words(words)]


def apply_rules(docs: DataFrame, model: tuple[np.ndarray, float, float] | None, keep: list[str] | None = None) -> DataFrame:
    """`docs` with the base counts, `base_failed`, `kept` and `quality`, the probability that the
    text is good. A null text has no words, so it fails the base rules. Without a model the base
    rules decide alone and `quality` is null."""

    def make(batch: pa.RecordBatch) -> list:
        words = split_words(batch.column("text"))
        counts = base_columns(batch, words)
        failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])
        if model is None:
            return [*counts, failed, ~failed, pa.nulls(batch.num_rows, pa.float64())]
        weights, a, b = model
        quality = 1 / (1 + np.exp(-np.clip(a * margins(words, weights) + b, -30, 30)))
        return [*counts, failed, ~failed & (quality >= KEPT_PROBABILITY), quality]

    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality double"
    return add_columns(docs, columns, make, keep)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float] | None:
    """The model of a sample of the labelled documents (`doc_id`, `quality` 0 or 1); None if one
    of the classes has no document."""
    order = [F.xxhash64(F.lit("sample"), "doc_id"), F.col("doc_id")]
    sizes = {r.quality: r["count"] for r in labels.where("quality IN (0, 1)").groupBy("quality").count().collect()}
    truth = {r.doc_id: r.quality for q in sizes for r in labels.where(F.col("quality") == q).orderBy(*order).limit(SAMPLE_DOCUMENTS).collect()}
    wanted = docs.where(F.col("doc_id").isin(list(truth)) & (F.octet_length("text") <= SAMPLE_BYTES)) if truth else docs.limit(0)
    rows = sorted(wanted.select("doc_id", "text").collect())
    good = np.array([truth[r.doc_id] == 1 for r in rows], bool)
    if good.all() or not good.any():
        return None
    return fit([r.text for r in rows], good, sizes[1] / sum(sizes.values()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the rules to all documents, with a model of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_rules(docs, learn(docs, read_table(spark, tables_dir, "labels")), ["doc_id"])
