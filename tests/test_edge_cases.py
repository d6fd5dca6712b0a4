"""Hand-built rows for the label, NULL and tie rules of the reports.  All rows are made up for
the tests."""

from __future__ import annotations

from roadlens.plans import profiles as PR
from roadlens.plans import reports as Q

UNIT_COLS = ("crash_id bigint, unit_nbr int, veh_make_id string, veh_body_styl_id string, "
             "veh_hnr_fl string, veh_lic_state_id string, veh_color_id string, "
             "contrib_factr_1_id string, contrib_factr_2_id string, contrib_factr_p1_id string, "
             "veh_dmag_scl_1_id string, veh_dmag_scl_2_id string, fin_resp_type_id string, "
             "death_cnt int, tot_injry_cnt int")
PERSON_COLS = ("crash_id bigint, unit_nbr int, prsn_nbr int, prsn_type_id string, "
               "prsn_injry_sev_id string, prsn_gndr_id string, prsn_airbag_id string, "
               "prsn_ethnicity_id string, drvr_lic_type_id string, drvr_lic_state_id string, "
               "drvr_zip string")


def unit(crash, nbr, make="M1", style="PICKUP", hnr="N", state="TX", color="WHI",
         f1=None, f2=None, fp=None, d1="DAMAGED 1 MINIMUM", d2=None, fin="NA", deaths=0, inj=0):
    return (crash, nbr, make, style, hnr, state, color, f1, f2, fp, d1, d2, fin, deaths, inj)


def person(crash, nbr, p=1, ptype="DRIVER", sev="NOT INJURED", gender="MALE", airbag="NA",
           eth="WHITE", lic="DRIVER LICENSE", state="Texas", zip_code="75001"):
    return (crash, nbr, p, ptype, sev, gender, airbag, eth, lic, state, zip_code)


def test_male_deaths_threshold_and_case(spark):
    rows = [person(1, 1, i, sev="KILLED") for i in range(3)]            # three: counts
    rows += [person(2, 1, i, sev="KILLED") for i in range(2)]           # two: does not
    rows += [person(3, 1, 1, sev="KILLED", gender="Male")] * 3          # wrong case
    rows += [person(4, None, 1, sev="KILLED")] * 3                      # copies count
    persons = spark.createDataFrame(rows, PERSON_COLS)
    assert Q.crashes_with_male_deaths(persons).first().n_crashes == 2
    assert Q.crashes_with_male_deaths(persons.limit(0)).first().n_crashes == 0


def test_motorcycle_exact_label(spark):
    units = spark.createDataFrame(
        [unit(1, 1, style="MOTORCYCLE"), unit(1, 2, style="MOTORCYCLE "),
         unit(1, 3, style="POLICE MOTORCYCLE"), unit(1, 4, style="Motorcycle"),
         unit(1, 5, style=None), unit(2, 1, style="MOTORCYCLE", make="M2")], UNIT_COLS)
    assert Q.motorcycle_units(units).first().n_units == 2


def test_airbag_report_keeps_unknown_and_counts_each_unit_version(spark):
    units = spark.createDataFrame(
        [unit(1, 1, make="UNKNOWN"), unit(2, 1, make="NA"), unit(3, 1, make=None),
         unit(4, 1, make="B"), unit(4, 1, make="A")], UNIT_COLS)
    killed = dict(sev="KILLED", airbag="NOT DEPLOYED", ptype="PASSENGER/OCCUPANT")
    persons = spark.createDataFrame(
        [person(1, 1, **killed), person(2, 1, **killed), person(3, 1, **killed),
         person(4, 1, **killed), person(4, None, **killed)], PERSON_COLS)
    got = [tuple(r) for r in Q.top_makes_fatal_no_airbag(units, persons).collect()]
    assert got == [("A", 1), ("B", 1), ("UNKNOWN", 1)]


def test_state_labels_are_exact(spark):
    persons = spark.createDataFrame(
        [person(1, 1, i, state="Unknown") for i in range(5)]
        + [person(1, 1, i, state="UNKNOWN") for i in range(3)]
        + [person(1, 1, i, state="texas", gender="FEMALE") for i in range(9)]
        + [person(1, 1, i, state="texas", gender=None) for i in range(9)]
        + [person(1, 1, i, state="Ohio", gender="Male") for i in range(3)], PERSON_COLS)
    assert [tuple(r) for r in Q.top_state_non_female(persons).collect()] == [("Ohio", 3)]


def test_rank_band_sum_of_sums_and_null_last(spark):
    units = spark.createDataFrame(
        [unit(1, 1, make="A", deaths=5, inj=None), unit(1, 2, make="A", deaths=None, inj=1),
         unit(2, 1, make="B", deaths=1, inj=None),                  # injuries all NULL -> NULL
         unit(3, 1, make="C", deaths=2, inj=2), unit(4, 1, make="D", deaths=2, inj=2),
         unit(5, 1, make="E", deaths=0, inj=1), unit(6, 1, make="UNKNOWN", deaths=9, inj=9)],
        UNIT_COLS)
    band = PR.casualty_rank_band(units, 1, 10).collect()
    assert [(r.veh_make_id, r.position, r.total) for r in band] == [
        ("A", 1, 6), ("C", 2, 4), ("D", 3, 4), ("E", 4, 1), ("B", 5, None)]
    assert [r.veh_make_id for r in Q.makes_by_casualty_rank(units).collect()] == ["D", "E", "B"]


def test_top_ethnicity_spacing_and_ties(spark):
    units = spark.createDataFrame(
        [unit(1, 1, style="OTHER  (EXPLAIN IN NARRATIVE)"), unit(2, 1, style="OTHER (EXPLAIN IN NARRATIVE)"),
         unit(3, 1, style="VAN")], UNIT_COLS)
    persons = spark.createDataFrame(
        [person(1, 1, 1, eth="WHITE"), person(2, 1, 1, eth="BLACK"), person(2, 1, 2, eth="ASIAN"),
         person(3, 1, 1, eth="UNKNOWN"), person(3, 1, 2, eth="HISPANIC")], PERSON_COLS)
    got = [tuple(r) for r in Q.top_ethnicity_per_body_style(units, persons).collect()]
    assert got == [("OTHER (EXPLAIN IN NARRATIVE)", "ASIAN", 1), ("VAN", "HISPANIC", 1)]


def test_alcohol_zip_counts_a_row_once(spark):
    units = spark.createDataFrame(
        [unit(1, 1, f1="HAD BEEN DRINKING", f2="UNDER INFLUENCE - ALCOHOL"),
         unit(2, 1, fp="UNDER INFLUENCE - DRUG")], UNIT_COLS)
    persons = spark.createDataFrame(
        [person(1, 1, 1, zip_code="01042"), person(1, 1, 2, zip_code=" 01042"),
         person(1, 1, 3, zip_code=None), person(2, 1, 1, zip_code="01042")], PERSON_COLS)
    got = sorted(tuple(r) for r in Q.top_zips_alcohol(units, persons).collect())
    assert got == [(" 01042", 1), ("01042", 1)]


def test_insured_damage_is_compared_as_text(spark):
    ins = "PROOF OF LIABILITY INSURANCE"
    units = spark.createDataFrame(
        [unit(1, 1, d1="DAMAGED 5", fin=ins), unit(2, 1, d1="DAMAGED 10", fin=ins),
         unit(3, 1, d1="UNKNOWN", fin=ins), unit(4, 1, d1="NO DAMAGE", d2="DAMAGED 4", fin=ins),
         unit(5, 1, d1="DAMAGED 7 HIGHEST", fin="Proof of liability insurance"),
         unit(6, 1, d2="DAMAGED 6", fin="LIABILITY INSURANCE POLICY"),
         unit(None, 1, d1="DAMAGED 6", fin=ins), unit(None, 2, d1="DAMAGED 6", fin=ins),
         unit(7, 1, d1="DAMAGED 6", fin=ins)], UNIT_COLS)
    damages = spark.createDataFrame([(7, None)], "crash_id bigint, damaged_property string")
    assert Q.insured_severe_no_property_damage(units, damages).first().n_crashes == 4


def test_speeding_lists_and_null_make(spark):
    units = spark.createDataFrame(
        [unit(1, 1, make=None, state="TX", color="RED"), unit(2, 1, make="NA", state=None),
         unit(3, 1, make="M3", state="OK", color=None)], UNIT_COLS)
    persons = spark.createDataFrame(
        [person(c, 1, 1, lic="COMMERCIAL DRIVER LIC.") for c in (1, 2, 3)], PERSON_COLS)
    charges = spark.createDataFrame(
        [(1, 1, 1, "unsafe speed", "c1"), (1, 1, 1, "Speeding ", "c2"), (1, 1, 1, None, "c3"),
         (2, 1, 1, "SPEED", "c4"), (3, 1, 1, "SPEED", "c5")],
        "crash_id bigint, unit_nbr int, prsn_nbr int, charge string, citation_nbr string")
    got = [tuple(r) for r in Q.top_makes_speeding(units, persons, charges).collect()]
    assert got == [(None, 2)]
    assert Q.licensed_hit_and_run(units, persons).first().n_persons == 0
