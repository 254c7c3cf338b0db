from collections import Counter, defaultdict

import pytest

from tablewright.llm import boilerplate, jobs


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_repeated_lines_go_and_others_stay(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = jobs.read(spark, base, "documents").collect()
    pages, on = Counter(d["source"] for d in docs), defaultdict(Counter)
    for d in docs:
        on[d["source"]].update({line.strip(" ") for line in (d["text"] or "").split("\n")} - {""})
    want = []
    for d in docs:
        lines = d["text"].split("\n") if d["text"] is not None else []
        kept = [x for x in lines if (n := on[d["source"]][x.strip(" ")]) < 3 or n <= 0.02 * pages[d["source"]]]
        text = None if d["text"] is None else "\n".join(kept)
        want.append((d["doc_id"], d["source"], text, len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in jobs.lines_without_boilerplate(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[4] for r in got)


def test_small_sites_blank_lines_and_clashing_columns(spark):
    rows = [(i, "a", f"Menu\n\ntext {i}\n Menu ", 1) for i in range(5)]
    rows += [(10, "b", "Menu\nown", 1), (11, None, "Menu\n" * 3, 1), (12, None, None, 1), (13, "b", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, LINES int")
    got = {r["doc_id"]: (r["text"], r["lines"], r["dropped_lines"]) for r in boilerplate.drop_repeated_lines(docs).collect()}
    assert got[3] == ("\ntext 3", 4, 2)
    assert got[10] == ("Menu\nown", 2, 0) and got[11] == ("Menu\n" * 3, 4, 0)
    assert got[12] == (None, 0, 0) and got[13] == ("", 1, 0)
    assert boilerplate.drop_repeated_lines(docs.limit(0)).count() == 0
