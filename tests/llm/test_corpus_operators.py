"""Training-data operators against brute-force versions, over small made-up rows that include
null, empty, short, long and repeated texts."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tillstar.llm import backoff, contamination, language, mixing, preferences, quality_rules, simhash, token_counts, token_files
from tillstar.llm.words import hash_words, split_words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents; the last two columns clash with names that operators add."""
    texts = [_prose(i, 40 + 7 * i) for i in range(24)]
    texts += [None, "", " \n\t ", "one", "One two\n\ntwo  one", texts[3], texts[3] + " end", texts[5].upper(), "12 34 %% ##", _prose(99, 6000), "été Straße ñandú 你好 " * 30]
    return [(i, t, "xy"[i % 2] if i % 5 else None, None if i % 7 == 0 else f"s{i % 3}", None, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def _words(text: str | None) -> list[str]:
    return [w for w in (text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]


def _fingerprint(text: str | None) -> int:
    words = _words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes: list[int], most: int) -> dict[int, set]:
    groups = {n: {n} for n in nodes}
    for a, b in combinations(nodes, 2):
        if (a ^ b).bit_count() <= most and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for n in groups[b]:
                groups[n] = groups[a]
    return groups


def test_near_copies_share_a_component(docs, rows):
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    groups = _components(sorted(set(prints.values())), 4)
    expected = {d: (f"{p:016x}", min(e for e, q in prints.items() if q in groups[p])) for d, p in prints.items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()} == expected
    kept = {r.doc_id for r in simhash.one_of_each(docs).collect()}
    assert kept == {c for _, c in expected.values()}


def test_the_trie_join_loses_no_link(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    points = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (1 << 64) - 1 for c in centres for _ in range(12)})
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    for block in (1000, 16):  # with a small block, subtrees are cut and joined pair by pair
        found = simhash.links(spark.createDataFrame([(p,) for p in signed], "bits long"), 4, block).collect()
        pairs = [(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in found]
        assert all(a in set(points) and b in set(points) for a, b in pairs)
        groups = {p: {p} for p in points}
        for a, b in pairs:
            if groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for n in groups[b]:
                    groups[n] = groups[a]
        truth = _components(points, 4)
        assert all(groups[p] == truth[p] for p in points)


def test_leaks_are_the_items_contained_in_a_document(spark, docs, rows):
    long_text = rows[33][1]
    items = [(0, " ".join(_words(long_text)[100:130])), (1, "too short"), (2, None), (3, _prose(1234, 30)), (4, _prose(3, 61).upper().replace(" ", ", "))]
    items.append((5, " ".join([*_words(long_text)[200:228], "odd", "end"])))
    found = contamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string"))

    def shingles(text: str | None) -> set:
        words = [w for w in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split() if w]
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = {(r[0], i) for r in rows for i, t in items if shingles(t) and len(shingles(t) & shingles(r[1])) >= 0.8 * len(shingles(t))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 4
    left = contamination.without_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in expected}


def test_each_source_gets_its_target(docs, rows):
    got = {r.doc_id: r for r in mixing.mix(docs).collect()}
    sizes = {r[0]: len(_words(r[1])) for r in rows}
    assert {d: r["size"] for d, r in got.items()} == sizes
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is None, s))
    own = {s: sum(sizes[r[0]] for r in rows if r[3] == s) for s in sources}
    target, open_, rest = {}, {s: i % 3 + 1 for i, s in enumerate(sources)}, float(sum(own.values()))
    while True:
        level = rest / sum(open_.values())
        full = [s for s in open_ if open_[s] * level > 3 * own[s]]
        if not full:
            break
        for s in full:
            target[s] = 3.0 * own[s]
            rest -= target[s]
            del open_[s]
    target |= {s: w * level for s, w in open_.items()}
    for s in sources:
        members = [got[r[0]] for r in rows if r[3] == s]
        assert all(abs(m.target - target[s]) < 1e-6 * target[s] + 1e-9 for m in members)
        assert abs(sum(m.taken for m in members) - target[s]) <= max(m["size"] for m in members) / 2 + 1
        assert all(0 <= m.taken <= 3 * m["size"] for m in members)
    assert {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5)).collect()} == {d: r.taken for d, r in got.items()}
    assert mixing.mixed_copies(docs).count() == sum(r.copies for r in got.values())


def test_token_files_hold_what_the_tokenizer_gives(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, {}
    for doc_id, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.tokens_of(docs).collect()} == expected


def test_remembered_words_take_little_memory():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array([" ".join(f"w{i}" for i in range(50_000))])  # made up for the test
    tracemalloc.start()
    try:
        encoder.encode(texts)
        assert len(encoder.known) == 50_000
        assert tracemalloc.get_traced_memory()[0] < 200 * 50_000
    finally:
        tracemalloc.stop()


def test_packed_ranks_come_back():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        assert token_files.unpack(*token_files.pack(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_totals_for_every_limit(docs, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = [len(token_counts.encodings(ranks)[0].encode_ordinary(r[1] or "")) for r in rows]
    histogram = token_counts.length_histogram(token_counts.with_token_counts(docs, ranks)).cache()
    assert {r.n_tokens: r.documents for r in histogram.collect()} == Counter(lengths)
    for r in histogram.collect():
        assert r.truncated_tokens == sum(min(x, r.n_tokens) for x in lengths)
        assert r.tokens_at_least == sum(x for x in lengths if x >= r.n_tokens)
        assert abs(r.quantile - sum(x <= r.n_tokens for x in lengths) / len(lengths)) < 1e-12
    for limit in (1, 77, 1000, 10**6):
        assert token_counts.tokens_within(histogram, limit) == sum(min(x, limit) for x in lengths)


def test_backoff_scores_exclude_the_document_itself(docs, rows):
    word, pair = Counter(), Counter()
    split = {r[0]: _words(r[1]) for r in rows}
    for words in split.values():
        word.update(words)
        pair.update(zip(words, words[1:]))
    total = sum(word.values())
    for r in backoff.score(docs).collect():
        words = split[r.doc_id]
        own, own_pairs, rest = Counter(words), Counter(zip(words, words[1:])), max(total - len(words), 1)
        expected = []
        for i, w in enumerate(words):
            seen = pair[words[i - 1], w] - own_pairs[words[i - 1], w] if i else 0
            expected.append(np.log(seen / (word[words[i - 1]] - own[words[i - 1]])) if seen else np.log(0.4 * max(word[w] - own[w], 0.5) / rest))
        assert r.n_words == len(words)
        assert (r.score is None and not words) or abs(r.score - np.mean(expected)) < 1e-9


def test_gradients_equal_numerical_ones():
    rng = np.random.default_rng(3)
    windows = [(rng.integers(97, 123, (40, 6)).astype(np.uint8), rng.integers(0, 3, 40))]
    weights = {k: v.astype(np.float64) for k, v in language.train(windows, 3, steps=3).items()}
    codes, labels = windows[0]

    def loss(w: dict) -> float:
        return float(-np.log(language.label_positions(codes, w)[:, np.arange(len(labels)), labels]).mean())

    found, _ = language._gradients(codes, labels, weights)
    for name, values in weights.items():
        for place in map(tuple, np.argwhere(np.abs(found[name]) > 1e-4)[:: max(1, found[name].size // 20)]):
            ends = []
            for step in (1e-2, -1e-2):
                moved = values.copy()
                moved[place] += step
                ends.append(loss({**weights, name: moved}))
            assert abs((ends[0] - ends[1]) / 2e-2 - found[name][place]) < 1e-3 * max(1, abs(found[name][place]))


def test_base_rule_counts(docs, rows):
    for r in quality_rules.apply_rules(docs, None).collect():
        text = next(t for d, t, *_ in rows if d == r.doc_id) or ""
        words, lines = _words(text), [x for x in text.split("\n") if _words(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and r.kept != r.base_failed


@pytest.mark.parametrize("item_id", [1, None])
def test_a_partly_matched_item_hides_no_leak_of_the_same_id(spark, item_id):
    # Made-up items: the document holds the short one whole and 60% of the long one.
    short, long = " ".join(f"s{i}" for i in range(9)), [f"w{i}" for i in range(104)]
    document = spark.createDataFrame([(1, f"{short} {' '.join(long[:64])}")], "doc_id long, text string")
    items = spark.createDataFrame([(item_id, short), (item_id, " ".join(long))], "item_id long, text string")
    (r,) = contamination.leaks(document, items).collect()
    assert (r.shingles, r.matched, r.containment) == (5, 5, 1.0)


def test_preferences_share_their_longest_common_prefix(spark):
    # Chat turns made up for this test.
    chosen = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Why?"), (3, "assistant", "Because.")]
    rejected = [*chosen[:3], (3, "assistant", None)]
    equal, only = [(0, "user", "Same")], [(0, "user", "Alone")]
    rows = [(p, s, *t) for p, s, turns in [(1, "chosen", chosen), (1, "rejected", rejected), (2, "chosen", equal), (2, "rejected", equal), (3, "chosen", only), (None, "chosen", only)] for t in turns]
    turns = spark.createDataFrame([*rows, rows[0]], "pair_id long, side string, turn long, role string, text string")
    (r,) = preferences.format_preferences(turns).collect()
    assert r.shared_turns == 3 and r.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nWhy?<|end|>\n"
    assert [r.chosen[m.begin : m.end] for m in r.chosen_mask] == ["Because.<|end|>\n"]
    assert [r.rejected[m.begin : m.end] for m in r.rejected_mask] == ["<|end|>\n"]


def test_word_hashes_depend_on_the_word_alone():
    a, b = split_words(pa.array(["x yy x", None, "zz"])), split_words(pa.array(["zz yy"]))
    assert hash_words(a.distinct)[a.ids][[1, 3]].tolist() == hash_words(b.distinct)[b.ids][[1, 0]].tolist()
    assert a.counts.tolist() == [3, 0, 1]


def test_a_different_text_under_a_shared_id_is_kept(spark):
    a, z, other = _prose(1, 80), _prose(2, 80), _prose(3, 80)
    rows = [(1, a, "x"), (2, a, "x"), (2, z, "x"), (3, other, "x"), (3, other, "x"), (None, z + " end", "x"), (None, _prose(4, 80), "x"), (5, None, "x"), (6, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string").repartition(3)
    kept = sorted(simhash.one_of_each(docs).collect(), key=str)
    assert kept == sorted(simhash.one_of_each(docs.repartition(5)).collect(), key=str)
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[6], rows[7]], key=str)


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["size", "copy", "last", "epochs", "of", "drawn", "row", "target", "quality"]
    rows = [(i, _prose(i, 30), f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string", *[f"`{n}` string" for n in names]]))
    copies = mixing.mixed_copies(docs)
    assert copies.columns == docs.columns and set(map(tuple, copies.collect())) <= set(rows)
    assert {"last", "size", "of"} <= set(mixing.mix(docs).columns)


@pytest.mark.parametrize("space", [" ", "\n", "　"])
def test_long_white_space_is_counted_as_the_pattern_would(monkeypatch, space):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = token_counts.encodings(ranks)[0]
    texts = ["a" + space * 12_000 + "b c", space * 10_000, "x " + space * 20_000 + "\n!" + space * 11_000, space * 9_999 + "7"]
    assert [token_counts.count_tokens(t, ranks) for t in texts] == [len(whole.encode_ordinary(t)) for t in texts]
    assert token_counts.count_tokens("one" + space * 2_000_000 + "two", ranks) > 2


def test_leaks_take_time_in_proportion_to_the_text(spark):
    def seconds(words: int, items: int) -> float:
        texts = [_prose(i, 40) for i in range(items)]
        docs = spark.createDataFrame([(1, " ".join([*texts, _prose(9999, words - 40 * items)]))], "doc_id long, text string")
        start = time.perf_counter()
        assert contamination.leaks(docs, spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")).count() == items
        return time.perf_counter() - start

    seconds(1000, 10)
    assert seconds(80_000, 800) < 6 * seconds(20_000, 200)
    long = _prose(5, 60_000)
    found = contamination.leaks(spark.createDataFrame([(1, long)], "doc_id long, text string"), spark.createDataFrame([(7, long)], "item_id long, text string"))
    assert [tuple(r)[:2] for r in found.collect()] == [(1, 7)]


def test_votes_of_many_words_are_summed_in_little_memory():
    languages, rng = 30, np.random.default_rng(1)
    shapes = {"W": (256, 3 * language.HIDDEN), "U": (language.HIDDEN, 3 * language.HIDDEN), "V": (language.HIDDEN, languages)}
    weights = {k + s: rng.standard_normal(shape).astype(np.float32) for s in "fb" for k, shape in shapes.items()}
    weights["c"] = np.zeros(languages, np.float32)
    words = split_words(pa.array(["one two three " * 100_000, "", "two"]))
    tracemalloc.start()
    try:
        votes = language.text_votes(words, weights)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    of_each = language.word_votes(words.distinct, weights)
    assert np.allclose(votes, [100_000 * of_each.sum(axis=0), 0 * of_each[0], of_each[words.distinct.index("two").as_py()]])
    assert peak < len(words.ids) * languages * 8  # a table of every word's votes
