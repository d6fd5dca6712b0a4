"""Plan checks: reports stay in the JVM, avoid Cartesian products, read only needed columns and
use bounded top-k operators."""

from __future__ import annotations

import pytest

from roadlens.plans.catalog import REPORTS, PreparedTables
from roadlens.sources.tables import CrashTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("step", list(REPORTS))
def test_report_plans(spark, sf0001, step):
    tables = PreparedTables.from_crash_tables(CrashTables(spark, sf0001))
    text = plan_text(REPORTS[step](tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_k_is_bounded_and_scans_prune(spark, sf0001):
    from roadlens.plans import reports as Q

    t = CrashTables(spark, sf0001)
    text = plan_text(Q.top_state_non_female(t.persons))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<prsn_gndr_id:string,drvr_lic_state_id:string>" in text \
        or "ReadSchema: struct<drvr_lic_state_id:string,prsn_gndr_id:string>" in text
    assert "PushedFilters" in text


def test_person_side_is_counted_before_the_join(spark, sf0001):
    """The unit-person reports shrink the person side with a partial aggregate before any
    exchange, so a crash number holding many person rows is collapsed map-side."""
    from roadlens.plans import reports as Q

    t = CrashTables(spark, sf0001)
    for df in (Q.top_makes_fatal_no_airbag(t.units, t.persons),
               Q.top_zips_alcohol(t.units, t.persons),
               Q.top_ethnicity_per_body_style(t.units, t.persons)):
        text = df._jdf.queryExecution().executedPlan().toString()
        scan = text.index("crash_persons")
        before_scan = text[:scan]
        last_exchange = before_scan.rfind("Exchange")
        assert "partial_count" in text[last_exchange:scan]


def test_units_deduplicated_once_in_speeding_report(spark, sf0001):
    from roadlens.plans import reports as Q

    t = CrashTables(spark, sf0001)
    text = plan_text(Q.top_makes_speeding(t.units, t.persons, t.charges))
    assert text.count("crash_units.parquet") == 1
