"""Rules that only unusual rows reveal: all rows here are made up for the tests."""

from roadlens.operators.quality import ZIP_PATTERN
from roadlens.plans.profiles import alcohol_result_vs_factor
from roadlens.sources.csv import read_csv_inferred


def test_zip_followed_by_a_line_end_is_invalid(spark):
    zips = spark.createDataFrame([("75001",), ("75001\n",), ("7500",)], "z string")
    assert [r[0] for r in zips.select(zips["z"].rlike(ZIP_PATTERN)).collect()] == [True, False, False]


def test_codes_keep_leading_zeros_whatever_the_header_case(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("CRASH_ID,DRVR_ZIP,Citation_Nbr\n1,01042,0123\n1,01042,123\n")
    rows = read_csv_inferred(spark, str(tmp_path / "rows.csv")).dropDuplicates().collect()
    assert sorted(tuple(r) for r in rows) == [(1, "01042", "0123"), (1, "01042", "123")]


def test_alcohol_results_against_factors(spark):
    units = spark.createDataFrame(
        [(1, 1, "HAD BEEN DRINKING"), (2, 1, None), (2, 1, "SPEEDING")],
        "crash_id long, unit_nbr int, contrib_factr_1_id string").selectExpr(
        "*", "cast(null as string) contrib_factr_2_id", "cast(null as string) contrib_factr_p1_id")
    persons = spark.createDataFrame(
        [(1, 1, "Positive"), (2, 1, "Positive"), (2, 1, "Negative"), (1, 1, None), (9, 1, "Negative")],
        "crash_id long, unit_nbr int, prsn_alc_rslt_id string")
    rows = {r[0]: tuple(r)[1:] for r in alcohol_result_vs_factor(units, persons).collect()}
    assert rows == {"Positive": (3, 1, 1 / 3), "Negative": (2, 0, 1.0), None: (1, 1, None)}
