"""Every query with a SQL statement of its result, against DuckDB on generated and odd tables."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck
from roadlens import jobs
from roadlens.operators import quality as DQ
from roadlens.plans import profiles as PR
from roadlens.plans import status as ST

CASES = [
    ("helmet_fatality_rates", PR.HELMET_FATALITY_RATES_SQL),
    ("restriction_fatality_rates", PR.RESTRICTION_FATALITY_RATES_SQL),
    ("endorsement_fatality_rates", PR.ENDORSEMENT_FATALITY_RATES_SQL),
    ("injury_severity_by_age_band", PR.INJURY_SEVERITY_BY_AGE_BAND_SQL),
    ("speed_charge_rate_by_make", PR.SPEED_CHARGE_RATE_BY_MAKE_SQL),
    ("step_start_counts", ST.STEP_START_COUNTS_SQL),
    ("report_suite", jobs.REPORT_SUITE_SQL),
    ("model_year_severity", PR.MODEL_YEAR_SEVERITY_SQL),
    ("persons_per_crash", PR.PERSONS_PER_CRASH_SQL),
    ("persons_by_style_ethnicity", PR.PERSONS_BY_STYLE_ETHNICITY_SQL),
    ("crashes_with_many_killed", PR.CRASHES_WITH_MANY_KILLED_SQL),
    ("casualties_by_make", PR.CASUALTIES_BY_MAKE_SQL),
    ("distinct_crash_count", DQ.DISTINCT_CRASH_COUNT_SQL),
    ("casualty_rank_band", PR.CASUALTY_RANK_BAND_SQL),
    ("top_make_per_plate_state", PR.TOP_MAKE_PER_PLATE_STATE_SQL),
    ("speed_charge_counts", PR.SPEED_CHARGE_COUNTS_SQL),
    ("alcohol_units", PR.ALCOHOL_UNITS_SQL),
    ("severe_damage_units", PR.SEVERE_DAMAGE_UNITS_SQL),
    ("dedup_units", DQ.DEDUP_UNITS_SQL),
    ("dedup_charges", DQ.DEDUP_CHARGES_SQL),
    ("dedup_damages", DQ.DEDUP_DAMAGES_SQL),
    ("units_persons_join", PR.UNITS_PERSONS_JOIN_SQL),
    ("persons_charges_join", PR.PERSONS_CHARGES_JOIN_SQL),
    ("crashes_without_damages", PR.CRASHES_WITHOUT_DAMAGES_SQL),
    ("units_in_top_plate_states_colors", PR.UNITS_IN_TOP_PLATE_STATES_COLORS_SQL),
    ("commonest_plate_states", PR.COMMONEST_PLATE_STATES_SQL),
    ("conflicting_unit_keys", DQ.CONFLICTING_UNIT_KEYS_SQL),
    ("orphan_persons", DQ.ORPHAN_PERSONS_SQL),
    ("units_without_persons", DQ.UNITS_WITHOUT_PERSONS_SQL),
    ("charges_without_person", DQ.CHARGES_WITHOUT_PERSON_SQL),
    ("exact_copy_counts", DQ.EXACT_COPY_COUNTS_SQL),
    ("invalid_zip_quarantine", DQ.INVALID_ZIP_QUARANTINE_SQL),
    ("crash_profile", PR.CRASH_PROFILE_SQL),
    ("status_upsert", ST.STATUS_UPSERT_SQL),
    ("status_table_overwrite", ST.STATUS_UPSERT_SQL),
    ("next_batch_ids", ST.NEXT_BATCH_IDS_SQL),
    ("pending_steps", ST.PENDING_STEPS_SQL),
    ("step_durations", ST.STEP_DURATIONS_SQL),
    ("failed_steps_report", ST.FAILED_STEPS_REPORT_SQL),
    ("batch_completion_summary", ST.BATCH_COMPLETION_SUMMARY_SQL),
    ("run_history_per_batch_name", ST.RUN_HISTORY_PER_BATCH_NAME_SQL),
    ("latest_batch_per_name", ST.LATEST_BATCH_PER_NAME_SQL),
    ("step_done_in_latest_batch", ST.STEP_DONE_IN_LATEST_BATCH_SQL),
    ("stale_started_steps", ST.STALE_STARTED_STEPS_SQL),
    ("daily_status_counts", ST.DAILY_STATUS_COUNTS_SQL),
    ("status_event_validation", ST.STATUS_EVENT_VALIDATION_SQL),
    ("late_status_events", ST.LATE_STATUS_EVENTS_SQL),
]

# Queries whose rows come back in a defined order.
ORDERED = {"persons_by_style_ethnicity", "casualty_rank_band", "commonest_plate_states"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, base)
    assert_same_rows(result.collect(), duck(base, sql), ordered=name in ORDERED)
