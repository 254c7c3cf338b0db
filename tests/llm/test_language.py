import zlib
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import jobs, language


def test_grams_are_those_of_the_words():
    text = "Ab, ab1c\n É"
    codes, counts = language.counted(language.grams(text))
    got = {"".join(chr(int(c) >> 21 * n & 0x1FFFFF) for n in range(3)).strip("\0"): int(n) for c, n in zip(codes, counts)}
    assert got == {
        "a": 2, "b": 2, "c": 1, "é": 1, " a": 2, "ab": 2, "b ": 2, " c": 1, "c ": 1, " é": 1, "é ": 1,
        " ab": 2, "ab ": 2, " c ": 1, " é ": 1,
    }
    assert len(language.grams("1 2, ?")) == len(language.grams("")) == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_held_out_documents_are_told_apart(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = {r["doc_id"]: r for r in jobs.read(spark, base, "documents").collect()}
    rows = jobs.document_languages(spark, base).collect()
    assert {r["doc_id"] for r in rows} == set(docs)
    held = [r for r in rows if r["held_out"] and docs[r["doc_id"]]["lang"] and docs[r["doc_id"]]["text"]]
    right = sum(r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in held)
    assert len(rows) / 4 < len(held) < len(rows) / 2 and right >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_and_long_texts(spark):
    rows = [(1, None, "en"), (2, "12 ?!", "en"), (3, "the cat and the dog", "en"), (4, "der Hund und die Katze", "de"),
            (5, "THE CAT", None), (6, "der die und " * 200_000, None), (7, "", "fr")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    known = language.profiles(docs)
    assert set(known) == {"en", "de"} and all(len(codes) <= language.PLACES for codes in known.values())
    got = language.identify(docs, known)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert [r["lang_pred"] for r in got.orderBy("doc_id").collect()] == ["und", "und", "en", "de", "en", "de", "und"]
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.identify(docs.limit(0), language.profiles(docs.limit(0))).count() == 0


def test_the_most_frequent_come_first():
    codes, counts = np.array([5, 6, 7, 8], dtype=np.uint64), np.array([1, 3, 3, 2])
    assert language.top(codes, counts, 3).tolist() == [6, 7, 8]
    assert language.top(codes, counts, 9).tolist() == [6, 7, 8, 5]


def plain_ranks(texts: list[str]) -> dict[str, int]:
    """The places of the most frequent n-grams of some texts, counted word by word."""
    counts: Counter = Counter()
    for text in texts:
        for word in "".join(c.lower()[0] if c.isalpha() else " " for c in text).split():
            counts.update(word)
            around = f" {word} "
            counts.update(around[n:n + 2] for n in range(len(around) - 1))
            counts.update(around[n:n + 3] for n in range(len(around) - 2))
    order = sorted(counts, key=lambda g: (-counts[g], [*map(ord, g[::-1].rjust(3, "\0"))]))
    return {g: n for n, g in enumerate(order[:language.PLACES])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_plain_distance(spark, data_dir, folder):
    docs = {(r["doc_id"], r["text"], r["lang"]) for r in jobs.read(spark, f"{data_dir}/{folder}", "documents").collect()}
    known: dict[str, list[str]] = {}
    for doc, text, lang in docs:
        if lang is not None and text is not None and zlib.crc32(str(doc).encode()) % 3 != 1:
            known.setdefault(lang, []).append(text)
    rows = jobs.read(spark, f"{data_dir}/{folder}", "documents").distinct().select("doc_id", "text")
    learned = language.profiles(spark.createDataFrame([(t, n) for n, ts in known.items() for t in ts], "text string, lang string"))
    profiles = {name: plain_ranks(texts) for name, texts in sorted(known.items())}
    for r in language.identify(rows, learned).collect():
        own = plain_ranks([r["text"] or ""])
        away = {name: sum(abs(n - p[g]) if g in p else language.PLACES for g, n in own.items()) for name, p in profiles.items()}
        best = min(away, key=away.get)
        assert r["lang_pred"] == (best if own else language.UNKNOWN)
        assert r["score"] == pytest.approx(1 - away[best] / (language.PLACES * len(own)) if own else 0)


def test_long_texts_have_no_seams(monkeypatch):
    text = "Straße, ab1c " * 40 + "x" * 90 + " d"
    whole = language.counted(language.grams(text))
    monkeypatch.setattr(language, "STEP", 7)
    parts = list(language.parts(text))
    assert "".join(parts) == text and len(parts) > 40
    cut = language.counted(np.concatenate([language.grams(part) for part in parts]))
    assert (whole[0] == cut[0]).all() and (whole[1] == cut[1]).all()
