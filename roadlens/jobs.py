"""Runnable jobs: each takes a session and the folder holding the stored tables.

A job loads what it reads from ``<base_dir>/<table>.parquet``, runs the library's transformations
and returns the result DataFrame.  Jobs whose purpose includes an output (a report folder, a
table) write it under the session's shared folder (see :func:`roadlens.session.work_path`)
before returning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import approx as A
from roadlens.operators import model as M
from roadlens.operators import odds as O
from roadlens.operators import quality as DQ
from roadlens.operators import spelling as SP
from roadlens.plans import profiles as PR
from roadlens.plans import batch as B
from roadlens.plans import circumstances as CI
from roadlens.plans import patterns as PT
from roadlens.plans import release as RL
from roadlens.plans import reports as Q
from roadlens.plans import status as ST
from roadlens.session import work_path
from roadlens.sources import catalog as CAT
from roadlens.sources.csv import read_back_report, write_csv_replace
from roadlens.sources.tables import (CHARGES, CRASH_TABLES, DAMAGES, ENDORSEMENTS, PERSONS,
                                    RESTRICTIONS, UNITS, CrashTables)


def _tables(spark: SparkSession, base_dir: str) -> CrashTables:
    return CrashTables(spark, base_dir)


def publish_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Write a report as a headerless CSV folder (replacing earlier output) and return it.

    Report results are small (one row, a top-k, or one row per label), so the result is kept in
    memory once computed; the CSV write and the caller's read reuse it.
    """
    report = report.persist()
    write_csv_replace(report, work_path(spark, "reports", name))
    return report


# ---------------------------------------------------------------------------------------------
# The ten reports
# ---------------------------------------------------------------------------------------------

def crashes_with_male_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes with more than two person rows of killed males."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "crashes_with_male_deaths", Q.crashes_with_male_deaths(t.persons))


def motorcycle_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated unit rows whose body style is exactly MOTORCYCLE."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "motorcycle_units", Q.motorcycle_units(t.units))


def top_makes_fatal_no_airbag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five makes by killed persons whose airbag did not deploy."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "top_makes_fatal_no_airbag",
                          Q.top_makes_fatal_no_airbag(t.units, t.persons))


def licensed_hit_and_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-person rows of hit-and-run units with a licensed person."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "licensed_hit_and_run", Q.licensed_hit_and_run(t.units, t.persons))


def top_state_non_female(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence state with the most non-female person rows."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "top_state_non_female", Q.top_state_non_female(t.persons))


def makes_by_casualty_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Makes ranked third to fifth by deaths plus injuries."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "makes_by_casualty_rank", Q.makes_by_casualty_rank(t.units))


def top_ethnicity_per_body_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commonest ethnicity per body style."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "top_ethnicity_per_body_style",
                          Q.top_ethnicity_per_body_style(t.units, t.persons))


def top_zips_alcohol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five driver ZIPs among persons of alcohol-related units."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "top_zips_alcohol", Q.top_zips_alcohol(t.units, t.persons))


def insured_severe_no_property_damage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct crashes with no damaged property and an insured, badly damaged unit."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "insured_severe_no_property_damage",
                          Q.insured_severe_no_property_damage(t.units, t.damages))


def top_makes_speeding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five makes by speed charges against licensed drivers in common states and colours."""
    t = _tables(spark, base_dir)
    return publish_report(spark, "top_makes_speeding",
                          Q.top_makes_speeding(t.units, t.persons, t.charges))


# ---------------------------------------------------------------------------------------------
# Analytic queries
# ---------------------------------------------------------------------------------------------

def _save(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Store a result as catalog table ``roadlens_<name>`` under the shared folder."""
    return CAT.save_table(spark, f"roadlens_{name}", df, work_path(spark, "tables", name))


def persons_per_crash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows per crash number."""
    return PR.persons_per_crash(_tables(spark, base_dir).persons)


def persons_by_style_ethnicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined unit-person rows per body style and ethnicity."""
    t = _tables(spark, base_dir)
    return PR.persons_by_style_ethnicity(t.units, t.persons)


def crashes_with_many_killed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes with more than two killed person rows."""
    return PR.crashes_with_many_killed(_tables(spark, base_dir).persons)


def casualties_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths and injuries per make."""
    return PR.casualties_by_make(_tables(spark, base_dir).units)


def distinct_crash_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct crash numbers per crash table."""
    t = _tables(spark, base_dir)
    return DQ.distinct_crash_counts({n: t.raw(n) for n in (UNITS, PERSONS, CHARGES, DAMAGES)})


def approx_distinct_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct crash numbers per crash table."""
    t = _tables(spark, base_dir)
    return DQ.distinct_crash_counts({n: t.raw(n) for n in (UNITS, PERSONS, CHARGES, DAMAGES)},
                                    approximate=True)


def casualty_rank_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Makes ranked 1 to 10 by deaths plus injuries, with totals."""
    return PR.casualty_rank_band(_tables(spark, base_dir).units)


def top_make_per_plate_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commonest make per plate state."""
    return PR.top_make_per_plate_state(_tables(spark, base_dir).units)


def speed_charge_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed-related charges per charge text."""
    return PR.speed_charge_counts(_tables(spark, base_dir).charges)


def alcohol_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units with an alcohol contributing factor."""
    return PR.alcohol_units(_tables(spark, base_dir).units)


def severe_damage_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units with a damage scale above DAMAGED 4."""
    return PR.severe_damage_units(_tables(spark, base_dir).units)


def approx_frequent_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Makes holding at least one percent of de-duplicated units."""
    return A.frequent_values(_tables(spark, base_dir).units, "veh_make_id", 0.01, "n_units_est")


def approx_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quartiles per injury severity."""
    return A.age_quartiles(_tables(spark, base_dir).persons)


def stratified_unit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible ten percent sample of de-duplicated units within each body style."""
    sample = A.stratified_sample(_tables(spark, base_dir).units, 0.1, 42)
    return sample.select("crash_id", "unit_nbr", "veh_body_styl_id", "veh_make_id")


def dedup_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct unit rows, stored as a table."""
    return _save(spark, "dedup_units", DQ.dedup_rows(_tables(spark, base_dir).raw(UNITS)))


def dedup_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct charge rows."""
    return DQ.dedup_rows(_tables(spark, base_dir).raw(CHARGES))


def dedup_damages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct damaged-property rows."""
    return DQ.dedup_rows(_tables(spark, base_dir).raw(DAMAGES))


def units_persons_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows attached to their unit rows."""
    t = _tables(spark, base_dir)
    return PR.units_persons_join(t.units, t.persons)


def persons_charges_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, persons and charges joined."""
    t = _tables(spark, base_dir)
    return PR.persons_charges_join(t.units, t.persons, t.charges)


def crashes_without_damages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crash numbers of units without any damaged-property row."""
    t = _tables(spark, base_dir)
    return PR.crashes_without_damages(t.raw(UNITS), t.raw(DAMAGES))


def units_in_top_plate_states_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units in the 25 commonest plate states and 10 commonest colours."""
    return PR.units_in_top_plate_states_colors(_tables(spark, base_dir).units)


def commonest_plate_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 commonest plate states."""
    return PR.commonest_plate_states(_tables(spark, base_dir).units)


def conflicting_unit_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit keys with several different rows."""
    return DQ.conflicting_unit_keys(_tables(spark, base_dir).units)


def orphan_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows without a unit; stores the orphaned and the matched rows as two tables."""
    t = _tables(spark, base_dir)
    matched, orphaned = DQ.split_orphan_persons(t.raw(UNITS), t.persons)
    _save(spark, "persons_clean", matched)
    stored = _save(spark, "persons_orphaned", orphaned)
    return stored.select("crash_id", "unit_nbr", "prsn_nbr", "prsn_type_id",
                         "prsn_injry_sev_id", "drvr_zip")


def units_without_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit keys without any person row."""
    t = _tables(spark, base_dir)
    return DQ.units_without_persons(t.raw(UNITS), t.persons)


def charges_without_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge rows whose person is missing."""
    t = _tables(spark, base_dir)
    return DQ.charges_without_person(t.charges, t.persons)


def exact_copy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and exact copies per crash table."""
    t = _tables(spark, base_dir)
    return DQ.exact_copy_counts({n: t.raw(n) for n in CRASH_TABLES})


def placeholder_label_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and placeholder counts per string column of units and persons."""
    t = _tables(spark, base_dir)
    return DQ.placeholder_label_profile({UNITS: t.raw(UNITS), PERSONS: t.raw(PERSONS)})


def label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels differing only in case or spacing, per column of units and persons."""
    t = _tables(spark, base_dir)
    return DQ.label_variants({UNITS: t.raw(UNITS), PERSONS: t.raw(PERSONS)})


def invalid_zip_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows whose ZIP is not five digits; stores quarantined and valid rows."""
    valid, bad = DQ.split_invalid_zips(_tables(spark, base_dir).persons)
    _save(spark, "persons_valid_zip", valid)
    stored = _save(spark, "persons_invalid_zip", bad)
    return stored.select("crash_id", "unit_nbr", "prsn_nbr", "drvr_zip")


def crash_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per crash, stored as a table."""
    t = _tables(spark, base_dir)
    return _save(spark, "crash_profile", PR.crash_profile(t.units, t.persons, t.charges, t.damages))


def casualty_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes, persons and deaths per make, body style, ethnicity and licence state, with all subtotals."""
    t = _tables(spark, base_dir)
    return CI.casualty_cube(t.units, t.persons)


def collision_partner_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and deaths per pair of body styles that collided."""
    t = _tables(spark, base_dir)
    return CI.collision_partner_deaths(t.raw(UNITS), t.persons)


def adjusted_fatality_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds ratio of being killed per label of seven factors, the others held equal."""
    t = _tables(spark, base_dir)
    return O.adjusted_fatality_odds(t.units, t.persons)


def release_deidentified_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person records fit for publication, stored as a table."""
    return _save(spark, "persons_released", RL.deidentified_persons(_tables(spark, base_dir).persons))


def standardise_crash_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all six crash tables with one spelling per label; returns the replaced spellings."""
    tables = {n: _tables(spark, base_dir).raw(n) for n in CRASH_TABLES}
    changes = _save(spark, "spelling_changes", SP.spelling_changes(tables))
    for name, df in tables.items():
        _save(spark, f"standard_{name}", SP.respelled(df, name, changes))
    return changes


def helmet_fatality_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Killed share of motorcycle riders and passengers per helmet label."""
    t = _tables(spark, base_dir)
    return PR.helmet_fatality_rates(t.units, t.persons)


def restriction_fatality_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of units with a death per licence restriction code."""
    t = _tables(spark, base_dir)
    return PR.restriction_fatality_rates(t.units, t.raw(RESTRICTIONS))


def endorsement_fatality_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of units with a death per licence endorsement code."""
    t = _tables(spark, base_dir)
    return PR.endorsement_fatality_rates(t.units, t.raw(ENDORSEMENTS))


def injury_severity_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows per ten-year age band and injury severity, with each band's killed share."""
    return PR.injury_severity_by_age_band(_tables(spark, base_dir).persons)


def alcohol_result_vs_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement between alcohol test results and the units' alcohol factors."""
    t = _tables(spark, base_dir)
    return PR.alcohol_result_vs_factor(t.units, t.persons)


def model_year_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Killed share of persons per vehicle model-year band."""
    t = _tables(spark, base_dir)
    return PR.model_year_severity(t.units, t.persons)


def speed_charge_rate_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed charges per thousand de-duplicated units of each make."""
    t = _tables(spark, base_dir)
    return PR.speed_charge_rate_by_make(t.units, t.persons, t.charges)


def fatal_crash_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of vehicle types and contributing factors in at least one percent of crashes, and how
    much more often those are fatal."""
    t = _tables(spark, base_dir)
    return PT.fatal_crash_patterns(t.raw(UNITS), t.persons)


def reconcile_casualty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units whose recorded deaths or injuries are missing or contradict their person rows."""
    t = _tables(spark, base_dir)
    return DQ.contradicted_casualties(t.raw(UNITS), t.persons)


def report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ten reports over the stored tables, sharing one de-duplication pass; each report is
    written as a headerless CSV folder and the rows written per report are returned."""
    out_root = work_path(spark, "report_suite")
    with B.stored_inputs(spark, base_dir) as tables:
        return B.report_suite(spark, tables, out_root)


# ---------------------------------------------------------------------------------------------
# Status table
# ---------------------------------------------------------------------------------------------

STATUS_TABLE = "roadlens_status"


def status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status table after merging the stored status events."""
    t = _tables(spark, base_dir)
    return ST.status_upsert(t.run_log, t.run_events)


def status_table_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the status events and store the result as the status table's new contents."""
    t = _tables(spark, base_dir)
    merged = ST.status_upsert(t.run_log, t.run_events)
    return CAT.replace_table_contents(spark, STATUS_TABLE, merged,
                                      work_path(spark, "tables", STATUS_TABLE))


def next_batch_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch number each batch name's next run uses."""
    t = _tables(spark, base_dir)
    return ST.next_batch_ids(t.run_log, t.run_steps)


def pending_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps still to run in each batch name's next batch."""
    t = _tables(spark, base_dir)
    return ST.pending_steps(t.run_log, t.run_steps)


def step_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run time of completed steps per step name."""
    return ST.step_durations(_tables(spark, base_dir).run_log)


def failed_steps_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps whose merged status is failed."""
    t = _tables(spark, base_dir)
    return ST.failed_steps(ST.status_upsert(t.run_log, t.run_events))


def batch_completion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status counts per batch name and batch number."""
    t = _tables(spark, base_dir)
    return ST.batch_completion_summary(t.run_log, t.run_steps)


def run_history_per_batch_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches run and completed per batch name, with the activity span."""
    t = _tables(spark, base_dir)
    return ST.run_history_per_batch_name(t.run_log, t.run_steps)


def latest_batch_per_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest recorded batch number per batch name."""
    t = _tables(spark, base_dir)
    return ST.latest_batch_per_name(t.run_log, t.run_steps)


def step_done_in_latest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each configured step completed in its name's latest batch."""
    t = _tables(spark, base_dir)
    return ST.step_done_in_latest_batch(t.run_log, t.run_steps)


STALE_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def stale_started_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps left started for more than a day before 2027-01-01 UTC."""
    t = _tables(spark, base_dir)
    return ST.stale_started_steps(ST.status_upsert(t.run_log, t.run_events), STALE_AS_OF)


def daily_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct status events per UTC day and status."""
    return ST.daily_status_counts(_tables(spark, base_dir).run_events)


def status_event_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid status events with their reasons, stored as a quarantine table; the valid events
    are merged into the status log and stored as the validated status table."""
    t = _tables(spark, base_dir)
    rejected = _save(spark, "status_events_rejected", ST.validate_events(t.run_events, t.run_steps))
    _save(spark, "status_validated",
          ST.status_upsert(t.run_log, ST.valid_events(t.run_events, t.run_steps)))
    return rejected


def step_start_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts, retries and final status of each step key in the status events."""
    return ST.step_start_counts(_tables(spark, base_dir).run_events)


def late_status_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status events stamped earlier than an earlier-emitted event of their batch name."""
    return ST.late_events(_tables(spark, base_dir).run_events)


# ---------------------------------------------------------------------------------------------
# Sources and sinks
# ---------------------------------------------------------------------------------------------

def report_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the speeding report as a headerless CSV folder and read it back as text columns."""
    t = _tables(spark, base_dir)
    report = Q.top_makes_speeding(t.units, t.persons, t.charges)
    return read_back_report(spark, report, work_path(spark, "round_trip", "top_makes_speeding"))


# ---------------------------------------------------------------------------------------------
# Fatality risk model
# ---------------------------------------------------------------------------------------------

def fatality_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the fatality model on every joined person, store it, and score every person."""
    t = _tables(spark, base_dir)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return M.fatality_risk_scores(t.units, t.persons, t.charges,
                                  work_path(spark, "models", "fatality_risk", version))


# The round trip's rows in plain SQL: the speeding report with both columns as text.
REPORT_CSV_ROUND_TRIP_SQL = (
    "SELECT veh_make_id AS _c0, CAST(n_charges AS VARCHAR) AS _c1 FROM ("
    + Q.TOP_MAKES_SPEEDING_SQL + ") r")


# The suite's rows in plain SQL: how many rows each of the ten reports has.
REPORT_SUITE_SQL = " UNION ALL ".join(
    f"SELECT 'Analysis_{i}' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql}) r{i}"
    for i, sql in enumerate((Q.CRASHES_WITH_MALE_DEATHS_SQL, Q.MOTORCYCLE_UNITS_SQL,
                             Q.TOP_MAKES_FATAL_NO_AIRBAG_SQL, Q.LICENSED_HIT_AND_RUN_SQL,
                             Q.TOP_STATE_NON_FEMALE_SQL, Q.MAKES_BY_CASUALTY_RANK_SQL,
                             Q.TOP_ETHNICITY_PER_BODY_STYLE_SQL, Q.TOP_ZIPS_ALCOHOL_SQL,
                             Q.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL, Q.TOP_MAKES_SPEEDING_SQL),
                            start=1))
