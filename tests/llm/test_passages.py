"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from tablewright.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    """The same rule over all windows in one table."""
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    last = float("inf")
    first: dict[tuple, float] = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            seen = tuple(words[at:at + window])
            first[seen] = min(first.get(seen, last), last if i is None else i)
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < (last if i is None else i):
                gone |= set(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 21])
def test_cover_has_every_difference(period):
    found = passages.cover(period)
    assert {(a - b) % period for a in found for b in found} == set(range(period))
    assert len(found) <= period ** 0.5 + 1


def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents that share passages at all offsets, with odd ones among them."""
    rng = random.Random(5)

    def prose(n: int) -> list[str]:
        return [rng.choice("ab") + str(rng.randrange(40)) for _ in range(n)]

    common = [prose(n) for n in (12, 13, 14, 30, 60)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(120):
        words = prose(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            words += rng.choice(common) + prose(rng.randrange(9))
        rows.append((i * 7 % 120, " ".join(words)))
    words = prose(5000)
    return rows + [
        (200, None), (201, ""), (202, " \n\t"), (None, rows[0][1]), (None, "x " + " ".join(common[4])), (203, "a " * 400),
        (204, "a " * 30), (205, " ".join(words)), (206, " ".join(words[100:4000])), (207, "é\x0b" * 40), rows[3], rows[3],
        (5, " ".join(common[3])), (-4, "Ünï " + "\n".join(common[3]) + " end"), (208, "\x1f".join(common[3])),
    ]


@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
def test_same_as_all_windows(spark, window, monkeypatch):
    monkeypatch.setattr(passages, "COMPARED", 100)  # several groups of marks
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, places int, _key int")
    found = passages.drop_repeated_passages(docs.repartition(3), window)
    assert found.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain(rows, window)


def test_long_texts_are_split_in_steps(monkeypatch):
    monkeypatch.setattr(passages, "STEP", 10)
    text = " ".join(map(str, range(50))).encode()
    assert len(passages.word_hashes(text)) == 50
    assert (passages.word_hashes(text) == passages.word_hashes(b" \n " + text + b"\t")).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.drop_repeated_passages(docs).collect() == []
