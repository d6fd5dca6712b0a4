"""CSV, manifest and catalog round trips in fresh temporary folders."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from roadlens.sources import catalog as CAT
from roadlens.sources import csv as CSV
from roadlens.sources.tables import STATUS_SCHEMA, read_table


def test_report_folder_replaced_and_read_back(spark, tmp_path):
    out = str(tmp_path / "report")
    five = spark.createDataFrame([(f"MAKE {i}", i) for i in range(5)], "m string, n bigint")
    two = spark.createDataFrame([(None, 7), ("MAKE  X ", 12345)], "m string, n bigint")
    CSV.read_back_report(spark, five, out).collect()
    back = CSV.read_back_report(spark, two, out)
    assert back.columns == ["_c0", "_c1"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(None, "7"), ("MAKE  X ", "12345")], key=str)
    assert not any(line.startswith("m,") for line in
                   (r.value for r in spark.read.text(out).collect()))


def _stage(spark, tmp_path, sf_dir, tables):
    paths = {}
    for key, table in tables.items():
        path = str(tmp_path / table)
        (read_table(spark, sf_dir, table).coalesce(1).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
        paths[key] = path
    manifest = tmp_path / "manifest.json"
    manifest.write_text(json.dumps({"Input": paths, "Output": {"Analysis_1": str(tmp_path / "o")}},
                                   indent=2))
    return str(manifest)


def test_manifest_and_named_tables(spark, tmp_path, sf0001):
    manifest = _stage(spark, tmp_path, sf0001, CSV.TABLE_KEYS)
    inputs = CSV.manifest_section(CSV.read_manifest(spark, manifest), "Input")
    persons = CSV.scan_named_table(spark, inputs, "primary person")
    stored = read_table(spark, sf0001, "crash_persons")
    assert dict(persons.dtypes)["drvr_zip"] == "string"
    assert dict(persons.dtypes)["crash_id"] == "bigint"
    assert_same_rows(persons.collect(), stored.collect())
    with pytest.raises(ValueError):
        CSV.scan_named_table(spark, inputs, "person")
    with pytest.raises(ValueError):
        CSV.scan_named_table(spark, inputs, " units")
    counts = {r.table_name: r.n_rows
              for r in CSV.table_row_counts(spark, CSV.load_named_tables(spark, inputs)).collect()}
    assert counts["UNITS"] == read_table(spark, sf0001, "crash_units").distinct().count()
    assert counts["PRIMARY PERSON"] == stored.count()


def test_named_tables_are_parsed_once_and_lose_their_copies(spark, tmp_path):
    # Made-up damages for the test: the second row comes twice, once in each file.
    (tmp_path / "damages").mkdir()
    for number, rows in enumerate(("1,FENCE\n2,\n", "2,\n2,FENCE\n")):
        (tmp_path / "damages" / f"{number}.csv").write_text("crash_id,damaged_property\n" + rows)
    loaded = CSV.load_named_tables(spark, {"DAMAGES": str(tmp_path / "damages")}, str(tmp_path / "kept"))
    assert all("/kept/" in file for file in loaded["DAMAGES"].inputFiles())
    assert_same_rows(loaded["DAMAGES"].collect(), [(1, "FENCE"), (2, None), (2, "FENCE")])


def test_typed_load_binds_by_name_and_rejects(spark, tmp_path):
    path = str(tmp_path / "units.csv")
    # Made-up unit rows for the test, columns deliberately out of order.
    (tmp_path / "units.csv").write_text(
        "veh_make_id,death_cnt,crash_id,veh_body_styl_id,unit_nbr,tot_injry_cnt\n"
        "MAKE 1,0,1,MOTORCYCLE ,1,2\n"
        "NA,NA,2,PICKUP,1,NA\n"
        "MAKE 3,,3,,2,1\n")
    typed, rejects = CSV.typed_units_load(spark, path)
    rows = sorted(typed.collect(), key=lambda r: r.crash_id)
    assert [tuple(r) for r in rows] == [(1, 1, 0, 2, "MAKE 1", "MOTORCYCLE "),
                                        (2, 1, None, None, "NA", "PICKUP"),
                                        (3, 2, None, 1, "MAKE 3", None)]
    assert sorted(map(tuple, rejects.collect())) == [("death_cnt", "NA"), ("tot_injry_cnt", "NA")]


def test_create_if_absent_and_versioned_replace(spark, tmp_path, sf0001):
    loc = str(tmp_path / "status")
    name = "status_sources_test"
    assert CAT.create_status_table(spark, name, loc).count() == 0
    assert spark.table(name).schema == STATUS_SCHEMA
    log = read_table(spark, sf0001, "run_log")
    CAT.replace_table_contents(spark, name, log, loc)
    held = spark.table(name)
    again = CAT.create_status_table(spark, name, loc)
    assert again.count() == log.count()
    CAT.replace_table_contents(spark, name, log.where(F.col("status") == "failed"), loc)
    assert held.count() == log.count()
    assert spark.table(name).count() == log.where(F.col("status") == "failed").count()


def test_exact_import_keeps_text_as_written(spark, tmp_path):
    from roadlens.sources.csv import control_totals, import_crash_extract

    # A made-up extract with quotes, commas and line breaks inside values.
    rows = ['CRASH_ID,Unit_Nbr,CITATION_NBR,CHARGE', '1,2,0042,"said ""go"", then\nleft"', '1,2,0042,"said ""go"", then\nleft"',
            '2,,NA," spaced "', '3,1,"",\\back\\', '4,1,7,"a\r\nb"']
    (tmp_path / "charges").mkdir()
    (tmp_path / "charges" / "1.csv").write_text("\n".join(rows) + "\n", newline="")
    saved = []
    tables = import_crash_extract(spark, {"charges": str(tmp_path / "charges")},
                                  lambda name, df: saved.append(name) or df)
    assert saved == ["crash_charges"]
    found = tables["crash_charges"]
    assert found.dtypes == [("crash_id", "bigint"), ("unit_nbr", "int"), ("citation_nbr", "string"), ("charge", "string")]
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, "0042", 'said "go", then\nleft'), (2, None, "NA", " spaced "), (3, 1, None, "\\back\\"), (4, 1, "7", "a\r\nb")]
    totals = {r["column_name"]: tuple(r)[2:] for r in control_totals(tables).collect()}
    assert totals == {"crash_id": (4, 0, 4), "unit_nbr": (4, 1, 3), "citation_nbr": (4, 1, 7), "charge": (4, 0, 20 + 8 + 6 + 4)}
