"""Manifests and proofs against a plain tree of digests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and, for each of them, its siblings from below."""
    proofs, owners = [""] * len(nodes), [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for n, own in enumerate(owners[at:at + 8]):
                for o in own:
                    proofs[o] += "".join(run[:n] + run[n + 1:])
            parents.append(sha("".join(run)))
            above.append(sum(owners[at:at + 8], []))
        nodes, owners = parents, above
    return "".join(nodes), proofs


def plain(rows: list[tuple]) -> dict:
    """Document row -> what the manifest says of it."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[name] = own, *climb([leaf(*r) for r in own])
    root, above = climb([trees[name][1] for name in names])
    out = []
    for name, upper in zip(names, above):
        own, subroot, proofs = trees[name]
        for row, proof in zip(own, proofs):
            text = row[4]
            if row[0] is not None and text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            out.append((row[0], leaf(*row), subroot, root, sha(proof + upper), text == row[4]))
    return sorted(out, key=repr)


KIND = "doc_id long, source string, lang string, n_chars long, text string, number int, tree int, row int"


@pytest.mark.parametrize("sizes", [{}, {"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 600, "é": 65, "z": 64, "": 7, None: 2}])
def test_same_as_plain_tree(spark, tmp_path, sizes):
    rows = [(n * 7 % 997 * (-1) ** n, f"s{n % 3}" if n % 5 else None, lang, None if n % 11 == 0 else n, f"Text {n} É" if n % 4 else None)
            for lang, size in sizes.items() for n in range(size)]
    if len(rows) > 100:
        rows += [rows[5], rows[5], (None, None, "en", None, None), (None, None, "en", None, "A")]
    # More groups than one node has children.
    rows += [(n, None, f"lang{n}", n, "a") for n in range(70 if len(rows) > 100 else 0)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], KIND)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.verified_documents(spark, str(tmp_path)).collect()
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)
    assert sorted(((r[0], r[1], r[2], r[3], r[4], r["verified"]) for r in found), key=repr) == plain(rows)


def test_other_columns_stay(spark):
    rows = spark.range(20).select("id", F.lit("x").alias("number"), F.lit("y").alias("tree"), F.lit("z").alias("path"),
                                  F.sha2(F.col("id").cast("string"), 256).alias("mark"), (F.col("id") % 2).alias("part"))
    found = manifest.certify(rows, "mark", "part", "id")
    assert found.columns == ["id", "number", "tree", "mark", "part", "subroot", "root", "path"]
    assert found.filter(manifest.folded("mark") == F.col("root")).count() == 20
