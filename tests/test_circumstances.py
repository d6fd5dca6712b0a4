"""Subtotals, collisions, released records and adjusted odds against SQL, hand-worked rows and Newton's method."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from roadlens import jobs
from roadlens.operators.odds import adjusted_fatality_odds, circumstances
from roadlens.plans.circumstances import (CASUALTY_CUBE_SQL, COLLISION_PARTNER_DEATHS_SQL, casualty_cube,
                                          collision_partner_deaths)
from roadlens.plans.release import DEIDENTIFIED_PERSONS_SQL, deidentified_persons
from roadlens.sources.tables import PERSONS, UNITS, CrashTables
from row_checks import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (jobs.casualty_cube, CASUALTY_CUBE_SQL), (jobs.collision_partner_deaths, COLLISION_PARTNER_DEATHS_SQL),
    (jobs.release_deidentified_persons, DEIDENTIFIED_PERSONS_SQL)])
def test_same_as_sql(spark, sf0001, odd, job, sql):
    for base in (sf0001, odd):
        assert_same_rows(job(spark, base).collect(), duck(base, sql))


def test_collisions_are_seen_from_both_sides(spark):
    units = spark.createDataFrame(
        [(1, 1, "CAR"), (1, 2, "BUS"), (1, 2, "BUS"), (1, None, "VAN"), (2, 1, "CAR"), (2, 2, "CAR"), (3, 1, "CAR"),
         (4, 1, "CAR"), (4, 2, "BUS"), (4, 3, "BUS"), (5, 1, None), (5, 2, "CAR")],
        "crash_id long, unit_nbr int, veh_body_styl_id string")
    persons = spark.createDataFrame(
        [(1, 1, 1, "KILLED"), (1, 1, 1, "UNKNOWN"), (1, 1, None, "KILLED"), (1, 2, 1, None), (1, 2, 2, "KILLED "),
         (2, 1, 1, "KILLED"), (4, 1, 1, "KILLED")],
        "crash_id long, unit_nbr int, prsn_nbr int, prsn_injry_sev_id string")
    assert set(map(tuple, collision_partner_deaths(units, persons).collect())) == {
        ("CAR", "BUS", 1, 1, 1), ("BUS", "CAR", 1, 2, 0), ("CAR", "CAR", 2, 1, 1), (None, "CAR", 1, 0, 0),
        ("CAR", None, 1, 0, 0)}


def test_rare_details_are_coarsened_or_withheld(spark):
    def people(n: int, zip_code: str | None, age: int | None):
        return [(zip_code, age, "MALE", None, "DRIVER", str(i), None, None) for i in range(n)]

    rows = people(3, "75001", 31) + people(2, "75002", 39) + people(1, None, 35) + people(2, "10001", 35) \
        + people(2, None, None)
    persons = spark.createDataFrame(
        rows + rows, "drvr_zip string, prsn_age int, prsn_gndr_id string, prsn_ethnicity_id string, prsn_type_id "
        "string, prsn_injry_sev_id string, prsn_airbag_id string, prsn_helmet_id string")

    def found(least: int) -> Counter:
        return Counter((r["round"], r["zip"], r["age_from"]) for r in deidentified_persons(persons, least).collect())

    assert found(3) == {(1, "75001", 30): 3, (3, None, 30): 5}
    assert found(4) == {(2, "750", 30): 5}
    assert found(9) == {}


def test_odds_match_newtons_method(spark, sf0001):
    tables = CrashTables(spark, sf0001)
    groups = circumstances(tables.units, tables.persons).collect()
    terms = sorted({t for g in groups for t in g["terms"]})
    place = {t: i + 1 for i, t in enumerate(terms)}
    x = np.zeros((len(groups), len(terms) + 1))
    x[:, 0] = 1
    for row, g in enumerate(groups):
        x[row, [place[t] for t in g["terms"]]] = 1
    y, n = (np.array([g[c] for g in groups], float) for c in ("killed", "n"))
    penalty = np.diag([0.0] + [1.0] * len(terms))
    w = np.zeros(len(terms) + 1)
    w[0] = np.log((n @ y) / (n @ (1 - y)))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (n * (p - y)) + penalty @ w)
    found = {f"{r['factor']}={r['label']}": r for r in adjusted_fatality_odds(tables.units, tables.persons).collect()}
    assert sorted(found) == terms
    for term, row in found.items():
        assert row["odds_ratio"] == pytest.approx(np.exp(w[place[term]]), rel=1e-4)
        assert row["n_persons"] == n @ x[:, place[term]] and row["n_killed"] == n @ (y * x[:, place[term]])


def test_no_odds_without_deaths(spark, sf0001):
    tables = CrashTables(spark, sf0001)
    alive = tables.raw(PERSONS).where("prsn_injry_sev_id <> 'KILLED'")
    assert adjusted_fatality_odds(tables.raw(UNITS), alive).isEmpty()


def test_subtotals_per_crash_are_not_shuffled(spark, sf0001):
    t = CrashTables(spark, sf0001)
    plan = casualty_cube(t.units, t.persons)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert keys and not [k for k in keys if "crash_id" in k and ("subset" in k or "grouping_id" in k)]


def test_subtotals_are_made_from_totals_not_from_every_crash(spark, sf0001):
    t = CrashTables(spark, sf0001)
    plan = casualty_cube(t.units, t.persons)._jdf.queryExecution().optimizedPlan().toString()
    totals = re.findall(r"Generate inline.*\n.*Aggregate \[(.*?)\]", plan)
    assert totals and not [keys for keys in totals if "crash_id" in keys]


def test_a_crash_counts_once_per_subtotal_with_missing_labels_and_copies(spark):
    units = spark.createDataFrame(
        [(1, 1, None, "CAR"), (1, 2, None, "BUS"), (1, 3, "FORD", "CAR"), (2, 1, None, None), (2, None, "KIA", "CAR")],
        "crash_id long, unit_nbr int, veh_make_id string, veh_body_styl_id string")
    persons = spark.createDataFrame(
        [(1, 1, "KILLED", None, "TX"), (1, 1, "KILLED", None, "TX"), (1, 2, None, None, None), (1, 3, "NA", "W", "TX"),
         (2, 1, "KILLED", None, None), (2, None, "KILLED", "W", "TX")],
        "crash_id long, unit_nbr int, prsn_injry_sev_id string, prsn_ethnicity_id string, drvr_lic_state_id string")
    rows = [tuple(r) for r in casualty_cube(units, persons).collect()]
    found = {(tuple(r[0]), *r[1:5]): r[5:] for r in rows}
    assert len(found) == len(rows)
    assert found[(), None, None, None, None] == (2, 5, 3)
    assert found[("veh_make_id",), None, None, None, None] == (2, 4, 3)
    assert found[("veh_body_styl_id",), None, "CAR", None, None] == (1, 3, 2)
    assert found[("prsn_ethnicity_id", "drvr_lic_state_id"), None, None, None, None] == (2, 2, 1)
    assert found[("veh_make_id", "prsn_ethnicity_id"), None, None, None, None] == (2, 4, 3)
    assert found[("drvr_lic_state_id",), None, None, None, "TX"] == (1, 3, 2)
