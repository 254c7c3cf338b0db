"""Column expressions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.functions import parse_count, split_first, split_from_right
from tablewright.operators import kth_smallest

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.,-naA", max_size=12),
    st.from_regex(r"\A *[0-9]{1,12}(\.0)? *\Z"),
)


def count_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[0-9]+(\.0)?", t):
        v = int(t.split(".")[0])
        return v if v < 2**63 else None
    return None


def first_rule(s):
    if s is None:
        return (None, None)
    if "," in s:
        a, b = s.split(",", 1)
        return (a, b)
    return (s, None)


def right_rule(s):
    if s is None:
        return (None, None, None)
    parts = re.split(r"[,.]", s)
    if len(parts) > 4:
        return (None, None, None)
    out = []
    for k in (3, 2, 1):
        p = parts[-k] if k <= len(parts) else None
        out.append(p if p else None)
    return tuple(out)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    a, b = split_first("s")
    rows = df.select(parse_count("s"), a, b, *split_from_right("s", r"[,.]", 3, 4)).collect()
    for v, r in zip(values, rows):
        assert r[0] == count_rule(v)
        assert (r[1], r[2]) == first_rule(v)
        assert tuple(r[3:]) == right_rule(v)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-50, 50), st.sampled_from([7, 7, 7, 7])), min_size=1, max_size=400),
    st.floats(0, 1),
)
def test_kth_smallest_matches_sorting(spark, values, where):
    known = sorted(v for v in values if v is not None)
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(3)
    if not known:
        assert kth_smallest(df, "x", 1) is None
        return
    k = 1 + int(where * (len(known) - 1))
    assert kth_smallest(df, "x", k, accuracy=20) == known[k - 1]
