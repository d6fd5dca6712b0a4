"""Approximate summaries and sampling against exact answers and their stated bounds."""

from __future__ import annotations

import math

import pandas as pd

from roadlens.operators import approx as A
from roadlens.operators import quality as DQ
from roadlens.sources.tables import CrashTables, read_table


def test_distinct_estimates_within_five_percent(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in ("crash_units", "crash_persons")}
    est = {r.table_name: r.n_crashes_est for r in
           DQ.distinct_crash_counts(tables, approximate=True).collect()}
    for name, df in tables.items():
        exact = df.where("crash_id is not null").select("crash_id").distinct().count()
        assert abs(est[name] - exact) <= 0.05 * exact


def test_frequent_values_bounds(spark, odd):
    units = CrashTables(spark, odd).units
    got = {r.veh_make_id: r.n_units_est for r in A.frequent_values(units, "veh_make_id").collect()}
    pdf = units.select("veh_make_id").toPandas()
    n = len(pdf)
    exact = pdf["veh_make_id"].value_counts()
    for make, count in exact.items():
        if count >= 0.01 * n:
            assert make in got
        if count < 0.005 * n:
            assert make not in got
    for make, estimate in got.items():
        assert abs(estimate - exact[make]) <= 0.005 * n


def test_quartiles_ranks(spark, sf001):
    persons = read_table(spark, sf001, "crash_persons")
    got = A.age_quartiles(persons).collect()
    pdf = persons.select("prsn_injry_sev_id", "prsn_age").toPandas().dropna(subset=["prsn_age"])
    groups = dict(tuple(pdf.groupby(pdf["prsn_injry_sev_id"].fillna("<null>"))))
    for row in got:
        ages = groups["<null>" if row.prsn_injry_sev_id is None else row.prsn_injry_sev_id]["prsn_age"]
        ordered = sorted(ages)
        n = len(ordered)
        assert row.q25 <= row.q50 <= row.q75
        for q, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            lo = sum(1 for a in ordered if a < value)
            hi = sum(1 for a in ordered if a <= value)
            assert value in set(ordered)
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    units = CrashTables(spark, sf001).units
    s1 = A.stratified_sample(units, 0.1, 42)
    s2 = A.stratified_sample(units.repartition(7), 0.1, 42)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    m = units.groupBy("veh_body_styl_id").count().toPandas()
    k = s1.groupBy("veh_body_styl_id").count().toPandas()
    merged = m.merge(k, on="veh_body_styl_id", how="left", suffixes=("_m", "_k")).fillna(0)
    for _, r in merged.iterrows():
        assert abs(r.count_k - 0.1 * r.count_m) <= 3 * math.sqrt(0.09 * r.count_m) + 1
    assert s1.count() == s1.distinct().count()
    assert isinstance(merged, pd.DataFrame)
