"""The shared ranking operators against brute-force Python on random rows with ties and NULLs
(all rows are made up for the tests)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.operators import relational as R

LABELS = st.one_of(st.none(), st.sampled_from(["A", "B", "a", "B ", "C"]))


def _key(v):
    """Sort key for 'ascending, NULL last' on strings compared byte for byte."""
    return (v is None, "" if v is None else v.encode())


@st.composite
def grouped_counts(draw):
    rows = draw(st.lists(st.tuples(LABELS, LABELS, st.integers(0, 5)), max_size=12))
    seen, out = set(), []
    for g, t, n in rows:
        if (g, t) not in seen:
            seen.add((g, t))
            out.append((g, t, n))
    return out


def test_top_per_group_matches_python(spark):
    @settings(max_examples=10, deadline=None)
    @given(grouped_counts())
    def check(rows):
        df = spark.createDataFrame(rows, "g string, t string, n long")
        got = sorted((tuple(r) for r in R.top_per_group(df, "g", "n", "t").collect()), key=str)
        expected = []
        for g in {r[0] for r in rows}:
            members = [r for r in rows if r[0] == g]
            best = min(members, key=lambda r: (-r[2], _key(r[1])))
            expected.append((g, best[1], best[2]))
        assert got == sorted(expected, key=str)

    check()


def test_rank_band_and_top_k_match_python(spark):
    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3))), max_size=10, unique=True),
           st.integers(1, 4), st.integers(0, 4))
    def check(totals, lo, width):
        rows = [(f"M{i}", t[0]) for i, t in enumerate(totals)] + [(None, 2)]
        df = spark.createDataFrame(rows, "key string, total long")
        ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), _key(r[0])))
        hi = lo + width
        band = [(r.key, r.position, r.total)
                for r in R.rank_band(df, "total", "key", lo, hi, position="position").collect()]
        assert band == [(k, i + 1, t) for i, (k, t) in enumerate(ordered) if lo <= i + 1 <= hi]
        top = [tuple(r) for r in R.top_k(df, "total", "key", 3).collect()]
        assert top == ordered[:3]

    check()


def test_rows_are_split_by_keys_without_losing_any(spark):
    rows = spark.range(500).select(F.when(F.col("id") % 7 > 0, F.col("id") % 100).cast("int").alias("k"), "id")
    chosen = spark.createDataFrame([(3,), (50,), (None,), (1 << 40,)], "k long")
    for words in (1, 1 << 20):
        others, candidates = R.split_by_keys(rows, chosen, ["k"], words)
        left, right = ([r["id"] for r in part.collect()] for part in (others, candidates))
        assert sorted(left + right) == list(range(500))
        assert {i for i in range(500) if i % 7 == 0 or i % 100 in (3, 50)} <= set(right)
    assert len(left) > 350
