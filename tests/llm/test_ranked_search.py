"""Ranked search against scores worked out text by text, over small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tillstar.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(d, Counter(_terms(t))) for d, t in docs]
    held = [c for _, c in counts if c]
    n, size = len(held), sum(sum(c.values()) for c in held)
    df = Counter(t for c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            length = 75 + 25 * sum(c.values()) * n // size
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                for t in _terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:top], 1)]
    return out


# Made-up texts: copies and ties, punctuation within words, no terms at all, other scripts.
TEXTS = ["red Fox, red den", "fox-den 7", None, "", "!!! \x00 ...", "Été à la plage, été", "the the the den"] + ["red fox"] * 30
TEXTS += [f"w{i % 7} w{i % 11} the {'den ' * (i % 5)}" for i in range(150)] + ["the " * 5000 + "fox"]
ITEMS = [(1, "Red fox; den"), (2, "the"), (2, "été É"), (3, None), (4, "unseen words"), (None, "w1 w2 w1 den den"), (5, "Red fox; den"), (6, "")]


@pytest.mark.parametrize("block", [4096, 16])
def test_best_documents_match_scores_by_hand(spark, monkeypatch, block):
    docs = [(i if i != 9 else None, t) for i, t in enumerate(TEXTS)] + [(3, "red fox"), (3, "red fox")]
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    table = spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame([(i, t, "clash") for i, t in ITEMS], "item_id long, text string, query string")
    found = [tuple(r) for r in ranked_search.best_documents(table, items, 20).collect()]
    assert sorted(found, key=str) == sorted(_expected(docs, ITEMS, 20), key=str)


def test_queries_in_several_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    whole = sorted(map(str, ranked_search.best_documents(docs, items).collect()))
    monkeypatch.setattr(ranked_search, "MOST_QUERIES", 2)
    assert sorted(map(str, ranked_search.best_documents(docs, items).collect())) == whole
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
