from array import array
from collections import defaultdict

import pytest

import corpus_pipeline
from tablewright.llm import jobs, packing
from tablewright.llm.common import written

ROWS = [
    (1, "the cat and the dog sat on the mat", "en", "a", 34), (2, "THE cat and the dog sat on the mat", "en", "b", 34),
    (3, "der Hund und die Katze und der Baum", "de", "a", 35), (4, "12 34", None, "b", 5), (5, None, None, None, None),
    (6, "", "en", "a", 0), (6, "", "en", "a", 0), (7, "ein Baum und ein Haus\n" * 9000, "de", None, None),
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("rows", [ROWS, []])
def test_stages_keep_the_columns_and_act(spark, rows):
    extra = ("_x", "score", "size", "lines", "others", "taken", "_key", "fingerprint")
    docs = spark.createDataFrame([(*r, *(f"{n}{r[0]}" for n in extra)) for r in rows], ", ".join([COLUMNS, *(f"{n} string" for n in extra)]))
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        out = written(stage(spark, docs, ""), "stage-test")
        if name != "packing":
            assert out.schema.names == docs.columns
            assert all(r[n] == f"{n}{r['doc_id']}" for r in out.collect() for n in extra)
        docs = out
        seen.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert dict(docs.dtypes)["ids"] == "binary"
    if rows:
        assert seen[:3] == [{1, 2, 3, 7}, {1, 2, 3, 7}, {1, 3, 7}]
    else:
        assert seen == [set()] * 5


def test_the_whole_table_goes_through(spark, small):
    docs = jobs.read(spark, small, "documents")
    kept = corpus_pipeline.known_language(spark, docs, small)
    assert kept.count() == docs.count()
    packed = corpus_pipeline.run(spark, small).collect()
    assert len({r["doc_id"] for r in packed}) > 0.5 * docs.count()
    sequences = defaultdict(bytes)
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert len(sequences[r["sequence_id"]]) == 4 * r["offset"] and len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]] += r["ids"]
    assert max(map(len, sequences.values())) <= 4 * jobs.SEQUENCE
    decode = packing.encoder(*jobs.vocabulary()).texts.decode
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    whole = next(r for r in packed if r["start"] == 0 and 1 < r["length"] < jobs.SEQUENCE)
    words = decode(array("I", whole["ids"][:-4]).tolist()).split()
    assert words and set(words) <= set(texts[whole["doc_id"]].split())
