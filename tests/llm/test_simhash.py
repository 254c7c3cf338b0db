import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm import jobs, simhash
from tablewright.llm.components import components


def slow_fingerprint(text) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks: dict) -> dict:
    group = {i: i for i in marks}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(marks)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (marks[a] ^ marks[b]).bit_count() <= 2 and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_groups_match_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in jobs.read(spark, base, "documents").collect()}
    marks = {i: slow_fingerprint(t) for i, t in texts.items()}
    groups = slow_groups(marks)
    rows = jobs.near_duplicate_groups(spark, base).collect()
    assert len(rows) == jobs.read(spark, base, "documents").count()
    for r in rows:
        assert r["fingerprint"] == f"{marks[r['doc_id']]:016x}"
        assert r["component_id"] == groups[r["doc_id"]]
    assert len(set(groups.values())) < len(groups)


def test_any_two_bits_may_differ():
    for a, b in itertools.combinations(range(64), 2):
        value = np.array([1 << a | 1 << b], dtype=np.uint64).view(np.int64)
        assert len(simhash.near_pairs(np.zeros(1, np.int64), value, 2)[0]) == 1, (a, b)
        assert len(simhash.near_pairs(np.zeros(1, np.int64), value, 1)[0]) == 0, (a, b)


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 60, dtype=np.int64)
    marks = {0, -1, *map(int, seeds)}
    for seed in list(marks):
        value = seed
        for bit in rng.integers(0, 64, 12):
            value ^= -1 << 63 if bit == 63 else 1 << int(bit)
            marks.add(value)
    frame = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    got = {r["node"]: r["component"] for r in components(simhash.links(frame, 2)).collect()}
    want = slow_groups({m: m & (1 << 64) - 1 for m in marks})
    assert {m: got.get(m, m) for m in marks} == want


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(5, 5), (1, 0), (900, 901), (77, 77)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_texts_without_words_and_clashing_columns(spark):
    rows = [(3, None, 1), (1, "", 1), (2, " \n\t", 1), (4, "One two", 1), (4, "One two", 1), (5, "one TWO", 1), (6, "x" * 300_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 4), (6, 6)]
    kept = simhash.deduplicate(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 6}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "no other text is like this"), (None, "one two three"), (7, "one two three"), (7, "One two three"),
            (8, "one two three"), (7, "a text of its own"), (None, "twice without a key"), (None, "twice without a key")]
    kept = simhash.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"].lower(), r["doc_id"]) for r in kept) == [
        ("a text of its own", 7), ("no other text is like this", None), ("one two three", 7), ("twice without a key", None)]


def test_a_dense_tile_is_spread_over_tasks(spark, monkeypatch):
    """Fingerprints with equal bit counts in all quarters: every two of their blocks meet, in many tasks."""
    monkeypatch.setattr(simhash, "BLOCK", 64)
    rng = np.random.default_rng(2)
    marks = set()
    while len(marks) < 800:
        marks.add(sum(1 << 16 * q + int(b) for q in range(4) for b in rng.permutation(15)[:8]))
    frame = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    monkeypatch.setattr(simhash, "written", lambda df, label: df.persist())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    pairs = simhash.block_pairs(frame, 2)
    tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    met = {frozenset((a, b)) for r in pairs.collect() for a in r["a"] for b in r["b"]}
    for k, v in before.items():
        spark.conf.set(k, v)
    assert all(frozenset(p) in met for p in itertools.combinations(marks, 2))
    assert len(tasks) > 8 and max(tasks) < sum(tasks) / 3
