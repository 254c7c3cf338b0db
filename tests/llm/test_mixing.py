import re
from collections import defaultdict

import pytest

from tablewright.llm import jobs, mixing


def targets(sizes: dict, share=1.5, repeats=2.0) -> dict:
    """Hand out shares by weight; what exceeds a cap is handed out again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    given, left, free = dict.fromkeys(sizes, 0.0), sum(sizes.values()) * share, set(sizes)
    while left > 1e-6 and free:
        total = sum(weights[s] for s in free)
        excess = 0.0
        for s in list(free):
            given[s] += left * weights[s] / total
            if given[s] >= repeats * sizes[s]:
                excess += given[s] - repeats * sizes[s]
                given[s] = repeats * sizes[s]
                free.discard(s)
        left = excess
    return given


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sources_reach_their_targets(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = {r["doc_id"]: r for r in jobs.read(spark, base, "documents").collect()}
    rows = jobs.source_mix(spark, base).collect()
    assert len(rows) == jobs.read(spark, base, "documents").count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r["doc_id"]]["text"] or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    wanted = targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]])
        assert taken[r["source"]] == pytest.approx(r["target"], abs=1.001)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, jobs.source_mix(spark, base).collect()), key=repr)


def test_drawn_documents_are_whole(spark):
    rows = [(1, "a  b\tc", "x", 9), (1, "a  b\tc", "x", 9), (2, " d\n\n e ", "x", 9), (3, None, None, 9), (4, "", "y", 9),
            (5, "f g h i", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Size int")
    mixed = mixing.mix(docs, jobs.by_rank, share=1.25)
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    drawn = mixing.draw(mixed).collect()
    assert sum(r["taken"] for r in mixed.collect()) == 14
    assert {(r["doc_id"], r["text"]) for r in drawn} <= {r[:2] for r in rows if r[1]}
    for source, longest in (("x", 3), (None, 4)):
        words = sum(len(r["text"].split()) for r in drawn if r["source"] == source)
        assert abs(words - sum(r["taken"] for r in mixed.collect() if r["source"] == source)) < longest


def test_sources_of_one_document_keep_it_whole(spark):
    rows = [(n, " ".join(f"w{i}" for i in range(5 + n)), f"source{n:02}") for n in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.draw(mixing.mix(docs, jobs.by_rank, share=0.5)).collect()
    assert {tuple(r[c] for c in docs.columns) for r in drawn} == set(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.draw(mixing.mix(docs, jobs.by_rank)).count() == 0
