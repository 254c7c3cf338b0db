"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from tablewright.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every query."""
    split = [(i, terms(t)) for i, t in docs]
    count, total = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = []
    for name, text in sorted(set(queries), key=repr):
        found = []
        for i, words in split:
            score = 0
            for term in set(terms(text)) & set(words):
                held, times = sum(term in t for _, t in split), words.count(term)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1)))
                m = 100 - 90 + (90 * len(words) * count) // total
                score += weight * ((1000000000 * times) // (1000 * times + 8 * m))
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out += [(name, n, row[3], -row[0]) for n, row in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("queries_at_once", [4096, 4])
def test_same_as_all_scores(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(ranked_search, "QUERIES", queries_at_once)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("the", "Été", "x9", "ß") for b in range(60)]

    def prose(n: int) -> str:
        return rng.choice([" ", "-", "\n", "_"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))

    docs = [(i, prose(rng.choice([1, 5, 20, 200]))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "--- \x00"), (None, docs[3][1]), docs[5], docs[5], (403, prose(9000)), (-1, docs[7][1])]
    queries = [(i, prose(rng.choice([1, 3, 30]))) for i in range(12)]
    queries += [(20, None), (21, ""), (22, "unknown"), queries[0], (23, "THE0 É"), (None, "x91 x91 the1")]
    found = ranked_search.search(
        spark.createDataFrame([(i, t, "a", 0) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int"), 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = plain(docs, [q for q in queries if q[1] is not None], 10)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == want


def test_no_rows(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, queries).collect() == []
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked_search.search(some, queries.limit(0)).collect() == []


def test_long_texts_are_split_in_steps(monkeypatch):
    monkeypatch.setattr(ranked_search, "STEP", 7)
    text = " ".join(map(str, range(100))) * 2
    assert ranked_search.term_counts(text.encode()) == {t.encode(): terms(text).count(t) for t in terms(text)}


def test_no_score_exceeds_its_bound():
    rng = np.random.default_rng(1)
    names = [str(n).encode() for n in range(50)]
    scorer = ranked_search.Scorer([set(names[:20]), {b"none"}, set(names[15:])], 100, 9000, {n: int(rng.integers(1, 100)) for n in names})
    bounds = scorer.bounds()
    assert list(bounds.asked) == [0, 2]
    counts = [ranked_search.Counter(rng.choice(names, size).tolist()) for size in (1, 5, 40, 300)]
    width = 24 * 100
    held = np.zeros((width, 8), bool)
    for n, c in enumerate(counts):
        hashes = ranked_search._hashes(c)
        again = hashes[np.array(list(c.values())) > 1] ^ ranked_search.AGAIN
        held[ranked_search._bits(np.append(hashes, again), width), n] = True
    most, lengths = np.array([max(c.values()) for c in counts]), np.array([c.total() for c in counts])
    found = bounds(lengths, most, np.packbits(held, axis=1).tobytes())
    exact = [[scorer.exact(q, c, c.total()) for c in counts] for q in (0, 2)]
    assert (found >= exact).all()
