"""Row differences between two results, and the speeding report's commonest values."""

from __future__ import annotations

from roadlens.operators.relational import in_top_values
from roadlens.operators.quality import CONTRADICTED_CASUALTIES_SQL
from roadlens import jobs
from row_checks import assert_same_rows, duck


def test_commonest_values_of_a_summary(spark):
    rows = [("x", "p", 3), ("x", "q", 2), ("y", "p", 5), ("z", "p", 4), (None, "p", 9)]
    found = in_top_values(spark.createDataFrame(rows, "state string, color string, n long"), "state", 3, "n", "common")
    assert {(r["state"], r["common"]) for r in found.collect()} == {
        ("x", True), ("y", True), ("z", False), (None, False)}


def test_contradicted_casualties_match_sql(spark, sf0001, odd):
    for base in (sf0001, odd):
        assert_same_rows(jobs.reconcile_casualty_counts(spark, base).collect(), duck(base, CONTRADICTED_CASUALTIES_SQL))
