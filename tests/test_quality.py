"""Data-quality checks against brute-force pandas versions on the odd-rows tables."""

from __future__ import annotations

import re

from row_checks import assert_same_rows
from roadlens.operators import quality as DQ
from roadlens.sources.tables import read_table


def test_placeholder_profile_matches_pandas(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in ("crash_units", "crash_persons")}
    expected = []
    for name, df in tables.items():
        pdf = df.toPandas()
        for c in DQ.string_columns(df):
            s = pdf[c]
            expected.append((name, c, len(s), int(s.isna().sum()), int((s == "NA").sum()),
                             int(s.dropna().map(lambda v: v.strip(" ").upper() == "UNKNOWN").sum())))
    assert_same_rows(DQ.placeholder_label_profile(tables).collect(), expected)


def test_label_variants_match_pandas(spark, odd):
    tables = {n: read_table(spark, odd, n) for n in ("crash_units", "crash_persons")}
    expected = []
    for name, df in tables.items():
        pdf = df.toPandas()
        for c in DQ.string_columns(df):
            s = pdf[c].dropna()
            norm = s.map(lambda v: re.sub(" +", " ", v.strip(" ")).upper())
            for form, group in s.groupby(norm):
                raw = sorted(set(group), key=lambda v: v.encode())
                if len(raw) >= 2:
                    expected.append((name, c, form, raw, len(group)))
    got = DQ.label_variants(tables).collect()
    assert_same_rows(got, expected)
    assert any(r.normal_form == "OTHER (EXPLAIN IN NARRATIVE)" for r in got)


def test_splits_partition_the_input(spark, odd):
    persons = read_table(spark, odd, "crash_persons")
    units = read_table(spark, odd, "crash_units")
    valid, bad = DQ.split_invalid_zips(persons)
    assert valid.count() + bad.count() == persons.count()
    assert all(not re.fullmatch(r"[0-9]{5}", r.drvr_zip) for r in bad.select("drvr_zip").collect())
    matched, orphaned = DQ.split_orphan_persons(units, persons)
    assert matched.count() + orphaned.count() == persons.count()
    assert orphaned.where("crash_id = 99999999").count() == persons.where("crash_id = 99999999").count()


def test_dedup_ignores_order_and_doubling(spark, odd):
    units = read_table(spark, odd, "crash_units")
    once = DQ.dedup_rows(units)
    doubled = DQ.dedup_rows(units.unionByName(units).repartition(5))
    assert_same_rows(once.collect(), doubled.collect())
    assert once.count() == once.distinct().count()


def test_persons_are_not_shuffled_to_find_the_few_without_unit(spark):
    units = spark.range(5000).selectExpr("id AS crash_id", "1 AS unit_nbr")
    persons = spark.range(5003).selectExpr("id AS crash_id", "if(id = 7, null, 1) AS unit_nbr", "'x' AS drvr_zip")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        matched, orphaned = DQ.split_orphan_persons(units, persons)
        for part in (matched, orphaned):
            assert "Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["crash_id"] for r in orphaned.collect()) == [7, 5000, 5001, 5002]
        assert matched.count() == 4999
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_copies_are_removed_by_comparing_few_rows(spark, monkeypatch):
    rows = [(i % 300, None if i % 5 == 0 else f"v{i % 300}") for i in range(330)] + [(None, None), (None, None)]
    table = spark.createDataFrame(rows, "a long, b string")
    compared, split = [], DQ.R.split_by_keys

    def counted(*args):
        parts = split(*args)
        compared.append(parts[1].count())
        return parts

    monkeypatch.setattr(DQ.R, "split_by_keys", counted)
    assert sorted(DQ.dedup_stored_rows(table).collect(), key=str) == sorted(set(rows), key=str)
    assert compared == [62]
    assert DQ.exact_copy_counts({"t": table}).collect() == [("t", 332, 301, 31)]
    assert DQ.exact_copy_counts({"t": table.limit(0)}).collect() == [("t", 0, 0, 0)]
