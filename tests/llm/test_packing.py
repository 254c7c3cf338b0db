import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import jobs, packing

VOCABULARY = jobs.vocabulary()
#: The same vocabulary as read by another library.
TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_sequences(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def best_fit(lengths, capacity) -> int:
    """Best-fit decreasing, one piece at a time."""
    left: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(left) if room >= length]
        if fitting:
            left[min(fitting, key=left.__getitem__)] -= length
        else:
            left.append(capacity - length)
    return len(left)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_documents_are_cut_and_packed(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in jobs.read(spark, base, "documents").distinct().collect()}
    rows = jobs.packed_sequences(spark, base).distinct().collect()
    seen = defaultdict(dict)
    for r in rows:
        seen[r["doc_id"]][r["piece"]] = r
    assert set(seen) == set(texts)
    for doc, text in texts.items():
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [seen[doc][n] for n in range(len(seen[doc]))]
        assert sum(p["length"] for p in pieces) == len(ids)
        assert len(pieces) == -(-len(ids) // 2048) and all(p["length"] == 2048 for p in pieces[1:])
        for p in pieces:
            part = np.array(ids[p["start"]:p["start"] + p["length"]], "<u4")
            assert p["ids_crc32"] == zlib.crc32(part.tobytes())
    used = check_sequences(rows, 2048)
    assert used == best_fit([r["length"] for r in rows], 2048)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_rules_equal_best_fit_decreasing(lengths):
    counts = {n: lengths.count(n) for n in lengths}
    rules, rows = packing.plan(counts, 30), []
    for length, count in counts.items():
        sequence, offset = rules.place(np.full(count, length), np.arange(count))
        rows += [{"sequence_id": s, "offset": o, "length": length} for s, o in zip(sequence, offset)]
    assert check_sequences(rows, 30) == best_fit(lengths, 30)


def test_remembered_words_give_the_ids_of_whole_texts():
    encode = packing.Encoder(*VOCABULARY)
    rng = random.Random(3)
    alphabet = [*"ab'st1² .,\n\t\r", "  ", "\x1c", "\x85", "\xa0", " ", "　", "é", "中", "\U0001f600", " the", "'ll", "​"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("text", [
    "a b<|endoftext|>c d", "<|endoftext|>", "a <|endoftext|> b", "<|endoftext|>\n", "<|endoftext", " " * 1_000_000, "\n" * 1_000_000,
    "a" + " \t" * 500_000 + "b", "x" * 300_000, "word " * 3 + "é" * 5000, "a\0b c",
])
def test_special_tokens_and_very_long_runs(text):
    encode = packing.Encoder(*VOCABULARY)
    encode("a b c d")
    assert np.frombuffer(encode(text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert max(map(len, encode.known)) <= packing.LONG


def test_planes_are_restored(spark):
    ids = np.array([0, 1, 255, 256, 50256, 2 ** 32 - 1], "<u4").tobytes()
    assert packing.unplaned(packing.planes(ids)) == ids and packing.planes(b"") == packing.unplaned(b"") == b""
    docs = spark.createDataFrame([(1, "some words " * 9), (2, None), (3, "more")], "doc_id long, text string")
    plain = packing.pack(packing.pieces(docs, VOCABULARY, 8), 8)
    planar = packing.pack(packing.pieces(docs, VOCABULARY, 8, planar=True), 8, planar="ids")
    assert sorted(plain.select("doc_id", "piece", "ids").collect()) == sorted(planar.select("doc_id", "piece", "ids").collect())


def test_empty_repeated_and_clashing_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 5), (3, "word " * 9, 5)], "doc_id long, text string, offset int")
    rows = packing.pack(packing.pieces(docs, VOCABULARY, 4), 4).collect()
    assert sorted((r["doc_id"], r["piece"]) for r in rows)[:4] == [(1, 0), (1, 0), (2, 0), (3, 0)]
    check_sequences(rows, 4)
    assert packing.pack(packing.pieces(docs.limit(0), VOCABULARY)).count() == 0
    with pytest.raises(ValueError, match="between 1 and 4"):
        packing.pack(spark.createDataFrame([(1, 0, 5)], "doc_id long, piece int, length long"), 4)
