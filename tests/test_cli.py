"""The command-line runner writes a job's result."""

from __future__ import annotations

from roadlens.__main__ import job_names, main
from roadlens.plans import reports as Q
from roadlens.sources.tables import CrashTables


def test_cli_writes_job_result(spark, tmp_path, sf0001):
    assert "top_makes_speeding" in job_names() and "report_suite" in job_names()
    out = str(tmp_path / "out")
    main(["top_state_non_female", sf0001, "--out", out])
    written = [tuple(r) for r in spark.read.parquet(out).collect()]
    expected = [tuple(r) for r in Q.top_state_non_female(CrashTables(spark, sf0001).persons).collect()]
    assert written == expected
