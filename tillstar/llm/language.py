"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's UTF-8 bytes in both directions and labels every byte position with a
language. A document's probability is the mean over all its labelled positions, so every byte
of the whole text counts. Words are read independently of their neighbours: a word that repeats
in a batch is labelled once and counted as often as it occurs. Words without a letter carry no
language and are skipped; words over `WINDOW` bytes are read in windows of that many.

Training is plain numpy: back-propagation through time with Adam, on a bounded sample of
labelled documents. Any number of tasks then apply the weights, which are a few kilobytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.words import Words, add_columns, split_words, sums_by_text, utf8_bytes
from tillstar.sources.folder import read_table

WINDOW = 32
HIDDEN = 12
# Labelled documents that a language trains on, at most, and the longest of them.
SAMPLE_DOCUMENTS = 400
SAMPLE_BYTES = 20_000
TRAINING_STEPS = 500
# A document whose best language has a lower mean probability is in none of the known ones.
LEAST_SCORE = 0.4
BATCH = 256

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


def _run(codes: np.ndarray, w: Weights, side: str, keep: list | None = None) -> np.ndarray:
    """Hidden states (time, word, unit) of one direction over words of equal length."""
    n = w["U" + side].shape[0]
    h = np.zeros((len(codes), n), np.float32)
    states = np.empty((codes.shape[1], len(codes), n), np.float32)
    times = range(codes.shape[1]) if side == "f" else range(codes.shape[1] - 1, -1, -1)
    for t in times:
        x, u = w["W" + side][codes[:, t]], h @ w["U" + side]
        gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + r * u[:, 2 * n :])
        before, h = h, new + z * (h - new)
        states[t] = h
        if keep is not None:
            keep.append((t, before, z, r, new, u[:, 2 * n :]))
    return states


def label_positions(codes: np.ndarray, w: Weights) -> np.ndarray:
    """Language probabilities (time, word, language) of every byte of words of equal length."""
    logits = _run(codes, w, "f") @ w["Vf"] + _run(codes, w, "b") @ w["Vb"] + w["c"]
    e = np.exp(logits - logits.max(axis=2, keepdims=True))
    return e / e.sum(axis=2, keepdims=True)


def _gradients(codes: np.ndarray, labels: np.ndarray, w: Weights) -> tuple[Weights, float]:
    """Back-propagation through time for one batch; `labels` holds each word's language."""
    kept: dict[str, list] = {"f": [], "b": []}
    states = {s: _run(codes, w, s, kept[s]) for s in "fb"}
    logits = states["f"] @ w["Vf"] + states["b"] @ w["Vb"] + w["c"]
    p = np.exp(logits - logits.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    rows = np.arange(len(labels))
    loss = float(-np.log(p[:, rows, labels] + 1e-9).mean())
    p[:, rows, labels] -= 1
    p /= np.float32(codes.size)
    g = {"c": p.sum(axis=(0, 1))}
    for s in "fb":
        n, u_all = w["U" + s].shape[0], w["U" + s]
        g["V" + s] = np.einsum("twh,twl->hl", states[s], p)
        from_output = p @ w["V" + s].T
        g["W" + s], g["U" + s] = np.zeros_like(w["W" + s]), np.zeros_like(u_all)
        back = np.zeros((len(codes), n), np.float32)
        for t, before, z, r, new, u_new in reversed(kept[s]):
            d = back + from_output[t]
            d_new = d * (1 - z) * (1 - new * new)
            d_z = d * (before - new) * z * (1 - z)
            d_r = d_new * u_new * r * (1 - r)
            d_x = np.concatenate([d_z, d_r, d_new], axis=1)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
            np.add.at(g["W" + s], codes[:, t], d_x)
            g["U" + s] += before.T @ d_u
            back = d * z + d_u @ u_all.T
    return g, loss


def train(windows: list[tuple[np.ndarray, np.ndarray]], languages: int, steps: int = TRAINING_STEPS, seed: int = 7) -> Weights:
    """Weights learned from windows grouped by length: pairs of (byte codes, language numbers)."""
    rng, n = np.random.default_rng(seed), HIDDEN

    def draw(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    w = {}
    for s in "fb":
        w |= {"W" + s: draw(256, 3 * n, scale=0.3), "U" + s: draw(n, 3 * n, scale=n**-0.5), "V" + s: draw(n, languages, scale=n**-0.5)}
    w["c"] = np.zeros(languages, np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    share = np.array([c.size for c, _ in windows], float)
    for step in range(1, steps + 1):
        codes, labels = windows[rng.choice(len(windows), p=share / share.sum())]
        rows = rng.integers(0, len(codes), BATCH)
        g, _ = _gradients(codes[rows], labels[rows], w)
        rate = 0.02 * (1 - step / (steps + 1)) + 0.0005
        for k in w:
            mean[k] += 0.1 * (g[k] - mean[k])
            square[k] += 0.01 * (g[k] ** 2 - square[k])
            w[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return w


def _windows(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the words with a letter, and each window's word, begin and length."""
    data, offsets = utf8_bytes(distinct)
    lettered = np.flatnonzero(pc.match_substring_regex(distinct, r"\pL").to_numpy(zero_copy_only=False))
    lengths = (offsets[1:] - offsets[:-1])[lettered]
    parts = -(-lengths // WINDOW)
    word = np.repeat(lettered, parts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = offsets[word] + part * WINDOW
    return data, word, begin, np.minimum(WINDOW, offsets[word + 1] - begin)


def training_windows(texts: list[str], labels: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Every word of the texts as windows grouped by length, labelled with its text's language."""
    words = split_words(pa.array(texts, pa.string()))
    data, word, begin, length = _windows(words.distinct)
    label = np.asarray(labels)[words.documents()]
    order = np.argsort(words.ids, kind="stable")
    seen = np.searchsorted(words.ids[order], np.arange(len(words.distinct) + 1))
    out = []
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        times = (seen[1:] - seen[:-1])[word[at]]
        rows = np.repeat(at, times)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
        out.append((data[begin[rows][:, None] + np.arange(n)], label[order[np.repeat(seen[word[at]], times) + within]]))
    return out


def word_votes(distinct: pa.Array, w: Weights) -> np.ndarray:
    """For each word, its positions' probabilities summed by language, and their number."""
    data, word, begin, length = _windows(distinct)
    votes = np.zeros((len(distinct), len(w["c"]) + 1))
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        for rows in np.array_split(at, max(1, len(at) // 4096)):
            p = label_positions(data[begin[rows][:, None] + np.arange(n)], w).sum(axis=0)
            np.add.at(votes, word[rows], np.column_stack([p, np.full(len(rows), n)]))
    return votes


def text_votes(words: Words, w: Weights) -> np.ndarray:
    """The votes of each text's words, summed. Languages are added up one after the other, as a
    table of all votes of a batch's millions of words would take most of a task's memory."""
    return np.column_stack([sums_by_text(votes[words.ids], words.starts) for votes in word_votes(words.distinct, w).T])


def fit(labelled: DataFrame) -> tuple[list[str], Weights]:
    """Languages and weights learned from `text` and `lang` of labelled documents; `doc_id` only
    picks the same sample on every run. Rows without text or language are ignored. At most
    `SAMPLE_DOCUMENTS` documents of a language, of at most `SAMPLE_BYTES` each, train."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") <= SAMPLE_BYTES))
    # A share of each language that surely holds the sample goes to the window, whatever its size.
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}  # one row for each language
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, 4 * SAMPLE_DOCUMENTS / size)).otherwise(share)
    drawn = F.xxhash64(F.col("doc_id").cast("string"), "text")
    first = Window.partitionBy("lang").orderBy("drawn", "doc_id", "text")
    near = usable.select("doc_id", "text", "lang", F.pmod(drawn, F.lit(1 << 52)).alias("drawn")).where(F.col("drawn") < share * float(1 << 52))
    rows = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_DOCUMENTS).orderBy("lang", "place").select("text", "lang").collect()
    languages = sorted({r.lang for r in rows})
    windows = training_windows([r.text for r in rows], [languages.index(r.lang) for r in rows])
    if not windows:
        return [], {}
    return languages, train(windows, len(languages))


def identify(docs: DataFrame, languages: list[str], weights: Weights, keep: list[str] | None = None) -> DataFrame:
    """`docs` with `lang_pred` and `score`, the mean probability of that language over all byte
    positions of words with a letter. A null text, a text without a letter, and any text when
    nothing was learned give `und` with score 0. Ties take the first language by name."""

    def predict(batch: pa.RecordBatch) -> list:
        words = split_words(batch.column("text"))
        if not languages or not len(words.distinct):
            return [["und"] * batch.num_rows, np.zeros(batch.num_rows)]
        votes = text_votes(words, weights)
        shares = votes[:, :-1] / np.maximum(votes[:, -1:], 1)
        known = votes[:, -1] > 0
        names = np.where(known, np.array(languages, object)[shares.argmax(axis=1)], "und")
        return [pa.array(names, pa.string()), np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)]

    return add_columns(docs, "lang_pred string, score double", predict, keep)


def in_known_languages(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language the network, trained on those with a `lang`, can tell with a
    score of at least `least`; a missing `lang` is filled in. When nothing could be learned, all
    documents stay."""
    languages, weights = fit(docs)
    if not languages:
        return docs
    # The columns travel under names of their own, so that any column of `docs` survives.
    found = identify(docs.select("text", F.struct(*docs.columns).alias("row")), languages, weights, ["row"])
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= least)).select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def held_out() -> Column:
    """Whether a document is kept away from training, to measure accuracy on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    languages, weights = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), languages, weights, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
