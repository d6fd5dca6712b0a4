"""The ten reports against plain SQL in DuckDB, on generated tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck
from roadlens import jobs
from roadlens.plans import reports as Q

CASES = [
    ("crashes_with_male_deaths", Q.CRASHES_WITH_MALE_DEATHS_SQL, False),
    ("motorcycle_units", Q.MOTORCYCLE_UNITS_SQL, False),
    ("top_makes_fatal_no_airbag", Q.TOP_MAKES_FATAL_NO_AIRBAG_SQL, True),
    ("licensed_hit_and_run", Q.LICENSED_HIT_AND_RUN_SQL, False),
    ("top_state_non_female", Q.TOP_STATE_NON_FEMALE_SQL, True),
    ("makes_by_casualty_rank", Q.MAKES_BY_CASUALTY_RANK_SQL, True),
    ("top_ethnicity_per_body_style", Q.TOP_ETHNICITY_PER_BODY_STYLE_SQL, True),
    ("top_zips_alcohol", Q.TOP_ZIPS_ALCOHOL_SQL, True),
    ("insured_severe_no_property_damage", Q.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL, False),
    ("top_makes_speeding", Q.TOP_MAKES_SPEEDING_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, folder, name, sql, ordered):
    base = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, base)
    assert_same_rows(result.collect(), duck(base, sql), ordered=ordered)


def test_reports_ignore_copies_and_partitioning(spark, sf0001):
    from roadlens.plans.catalog import REPORTS, PreparedTables
    from roadlens.sources.tables import CrashTables

    t = CrashTables(spark, sf0001)
    base = PreparedTables.from_crash_tables(t)

    def doubled(name):
        raw = t.raw(name)
        return raw.unionByName(raw).repartition(7).dropDuplicates()

    shuffled = PreparedTables(doubled("crash_units"), t.persons.repartition(5),
                              doubled("crash_charges"), doubled("crash_damages"))
    for step, report in REPORTS.items():
        ordered = step in ("Analysis_3", "Analysis_5", "Analysis_6", "Analysis_7", "Analysis_8",
                           "Analysis_10")
        assert_same_rows(report(shuffled).collect(), report(base).collect(), ordered=ordered)

    twice = PreparedTables(base.units, base.persons.unionByName(base.persons), base.charges,
                           base.damages)
    assert (Q.licensed_hit_and_run(twice.units, twice.persons).first().n_persons
            == 2 * Q.licensed_hit_and_run(base.units, base.persons).first().n_persons)
