"""Importance resampling against features counted run by run, over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tillstar.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text: str | None) -> list[int]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["oak", "Elm", "ash", "été", "你好", "x" * 300, "pine7", "yew", "fir"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]
    return texts + [None, "", " ,; ", "one", "-two words-", "oak " * 40_000, texts[0], texts[0]]


def test_weights_and_ranks_match_a_count_by_hand(spark):
    rows = [*enumerate(_texts()), (None, "oak elm " * 20), (7, "yew fir " * 30)]
    target = ["oak elm ash oak elm", None, "été fir"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, weight string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")

    s, t = Counter(b for _, x in rows for b in _buckets(x)), Counter(b for x in target for b in _buckets(x))
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    expected = []
    for i, text in rows:
        found = _buckets(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        expected.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long_enough = [e for e, (_, x) in zip(expected, rows) if len(WORD.findall((x or "").lower())) >= 20]
    drawn = sorted(long_enough, key=lambda e: (-e[3], e[0] is None, e[0]))[: len(long_enough) * 5 // 100]
    for rank, e in enumerate(drawn, 1):
        e[4] = rank

    found = resampling.importance(docs, wanted)[0].select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, expected), key=str)
    kept = resampling.resample(docs, wanted)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(e[0] for e in drawn)


def test_empty_tables(spark):
    docs = spark.createDataFrame(list(enumerate(_texts()[:50])), "doc_id long, text string")
    assert resampling.importance(docs.limit(0), docs)[0].count() == 0
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.importance(docs, docs.limit(0))[0].count() == 50
