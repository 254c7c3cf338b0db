import numpy as np
import pytest

from tablewright.llm import approx_search, exact_search, jobs

INF = float("inf")
#: Made up: repeated vectors, a zero vector, other lengths, and values that are no numbers.
ODD = [
    (0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [INF, 1.0]),
    (7, [float("nan"), 1.0]), (8, [3.0]), (9, []), (None, [1.0, 1.0]), (10, [-1.0, -2.0]), (11, [2.0, 4.0]),
]


def usable(rows):
    return {i: np.pad(v, (0, 2 - len(v))) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}


def brute(vectors: dict, score, k: int, step: int) -> dict:
    out = {}
    for q in vectors:
        if q % step == 0:
            found = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)
            out[q] = [(i, -s) for s, i in found[:k]]
    return out


def answers(rows) -> dict:
    out: dict = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_largest_products_match_a_full_scan(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = [(r[0], r[1]) for r in jobs.read(spark, base, "embeddings").select("vec_id", "embedding").distinct().collect()]
    vectors = {i: np.floor(256 * np.array(v, dtype=np.float64)).astype(int) for i, v in rows
               if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    got = answers(jobs.largest_products(spark, base).collect())
    assert got == brute(vectors, lambda a, b: int(a @ b), 5, 50)


def test_nearest_vectors_find_nine_of_ten(spark, small):
    rows = jobs.read(spark, small, "embeddings").collect()
    vectors = {r["vec_id"]: np.array(r["embedding"], dtype=np.float64) for r in rows}
    got = answers(jobs.nearest_vectors(spark, small).collect())
    want = brute(vectors, lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b), 5, 50)
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)
    for q, found in got.items():
        for i, score in found:
            a, b = vectors[q], vectors[i]
            assert score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-14)


def test_odd_vectors(spark):
    frame = spark.createDataFrame([(i, v, "x") for i, v in ODD], "vec_id long, embedding array<double>, rank string")
    everyone = frame.columns and (lambda i: i >= 0)
    vectors = usable(ODD)
    assert answers(exact_search.top_products(frame, everyone, 4).collect()) == \
        brute(vectors, lambda a, b: float(a @ b), 4, 1)
    vectors = {i: v for i, v in vectors.items() if v.any()}
    got = answers(approx_search.nearest(frame, everyone, 4).collect())
    cosine = lambda a, b: float(approx_search.cosines(a[None], b[None])[0])
    assert got == brute(vectors, cosine, 4, 1)


@pytest.mark.parametrize("search", [exact_search.top_products, approx_search.nearest])
def test_no_vectors(spark, search):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search(frame, lambda i: i >= 0).count() == 0


def test_many_equal_vectors_go_by_id(spark):
    rows = [(i, [1.0, 1.0, 0.5] if i % 3 else [float(i % 7), 1.0, 2.0]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = [1, 2, 4, 5, 7]
    for search in (exact_search.top_products, approx_search.nearest):
        got = answers(search(frame, lambda i: i == 1000).collect())[1000]
        if search is approx_search.nearest:
            assert [i for i, _ in got] == want
    vectors = {i: np.array(v) for i, v in rows}
    exact = answers(exact_search.top_products(frame, lambda i: i % 500 == 0).collect())
    assert exact == brute(vectors, lambda a, b: float(a @ b), 5, 500)


def test_chi_square_quantiles():
    assert approx_search.chi_square(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert approx_search.chi_square(0.95, 12) == pytest.approx(21.026, abs=1e-3)
