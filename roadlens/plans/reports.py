"""The ten crash reports.

Each report is a lazy function of prepared tables: ``units`` and ``charges`` without exact copies
(see :class:`roadlens.sources.tables.CrashTables`), ``persons`` as stored (copied person rows
count as separate people).  Thresholds, ``k`` and label lists are parameters with the standard
values as defaults.

Joins between units and persons multiply rows: a unit key with two different unit rows counts
each of its persons twice, and a copied person row counts twice.  Instead of materialising that
join, the person side is first counted per unit key (and per attribute the report groups by);
the counts are then joined to the units and summed.  The answers are identical, but the person
side shrinks map-side before any shuffle, so a crash number holding a large share of all person
rows (the catch-all crash) never arrives at one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.functions import predicates as P
from roadlens.operators import relational as R
from roadlens.sources.tables import PERSON_KEY, UNIT_KEY


def persons_per_unit(persons: DataFrame, attrs=(), where=None) -> DataFrame:
    """Person rows counted per unit key (and ``attrs``), as column ``n``; NULL unit keys dropped."""
    df = persons if where is None else persons.where(where)
    df = df.where(F.col("crash_id").isNotNull() & F.col("unit_nbr").isNotNull())
    return R.count_by(df, [*UNIT_KEY, *attrs], "n")


def weighted_unit_join(units: DataFrame, person_counts: DataFrame) -> DataFrame:
    """Inner-join unit rows to per-unit person counts; each joined row carries weight ``n``."""
    return units.join(person_counts, on=list(UNIT_KEY), how="inner")


def crashes_with_male_deaths(persons: DataFrame, threshold: int = 2) -> DataFrame:
    """Crashes with more than ``threshold`` person rows of killed males (one row: n_crashes)."""
    killed_males = persons.where((F.col("prsn_gndr_id") == L.MALE)
                                 & (F.col("prsn_injry_sev_id") == L.KILLED))
    return R.count_groups_having(killed_males, "crash_id", lambda c: c > threshold, "n_crashes")


def motorcycle_units(units: DataFrame, body_style: str = L.MOTORCYCLE) -> DataFrame:
    """Unit rows whose body style is exactly ``body_style`` (one row: n_units)."""
    return R.count_all(units.where(F.col("veh_body_styl_id") == body_style), "n_units")


def fatal_no_airbag_by_make(units: DataFrame, persons: DataFrame,
                            excluded_makes=L.MAKE_PLACEHOLDERS_FATAL) -> DataFrame:
    """Killed persons whose airbag did not deploy (passengers included), per make."""
    counts = persons_per_unit(persons, where=(F.col("prsn_injry_sev_id") == L.KILLED)
                              & (F.col("prsn_airbag_id") == L.AIRBAG_NOT_DEPLOYED))
    makes = units.select(*UNIT_KEY, "veh_make_id").where(P.not_in("veh_make_id", excluded_makes))
    return (weighted_unit_join(makes, counts)
            .groupBy("veh_make_id").agg(F.sum("n").cast("bigint").alias("n_persons")))


def top_makes_fatal_no_airbag(units: DataFrame, persons: DataFrame, k: int = 5,
                              excluded_makes=L.MAKE_PLACEHOLDERS_FATAL) -> DataFrame:
    """Top ``k`` makes by killed persons whose airbag did not deploy."""
    return R.top_k(fatal_no_airbag_by_make(units, persons, excluded_makes), "n_persons", "veh_make_id", k)


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person rows of hit-and-run units whose person is licensed (one row: n_persons)."""
    counts = persons_per_unit(persons, where=P.is_licensed())
    hnr = units.select(*UNIT_KEY, "veh_hnr_fl").where(F.col("veh_hnr_fl") == L.HIT_AND_RUN)
    return R.sum_or_zero(weighted_unit_join(hnr, counts), "n", "n_persons")


def non_female_by_state(persons: DataFrame, excluded_states=L.STATE_PLACEHOLDERS) -> DataFrame:
    """Person rows whose gender is present and not FEMALE, per licence state."""
    kept = persons.where(P.not_in("drvr_lic_state_id", excluded_states)
                         & (F.col("prsn_gndr_id") != L.FEMALE))
    return R.count_by(kept, "drvr_lic_state_id", "n_persons")


def top_state_non_female(persons: DataFrame, k: int = 1,
                         excluded_states=L.STATE_PLACEHOLDERS) -> DataFrame:
    """The licence state with most person rows whose gender is present and not FEMALE."""
    return R.top_k(non_female_by_state(persons, excluded_states), "n_persons", "drvr_lic_state_id", k)


def casualty_sums(units: DataFrame, excluded_makes=L.MAKE_PLACEHOLDERS_RANKED) -> DataFrame:
    """Deaths and injuries per make, each NULL where none of its units has a count."""
    kept = units.where(P.not_in("veh_make_id", excluded_makes))
    return kept.groupBy("veh_make_id").agg(F.sum("death_cnt").cast("bigint").alias("n_deaths"),
                                           F.sum("tot_injry_cnt").cast("bigint").alias("n_injuries"))


def makes_in_rank_band(sums: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """The makes of :func:`casualty_sums` ranked ``lo`` to ``hi`` by both together (NULL if one is)."""
    totals = sums.select("veh_make_id", (F.col("n_deaths") + F.col("n_injuries")).alias("total"))
    return R.rank_band(totals, "total", "veh_make_id", lo, hi).select("veh_make_id")


def casualty_totals(units: DataFrame, excluded_makes=L.MAKE_PLACEHOLDERS_RANKED) -> DataFrame:
    """Per make: ``sum(death_cnt) + sum(tot_injry_cnt)``, NULL when either sum has no input."""
    return casualty_sums(units, excluded_makes).select(
        "veh_make_id", (F.col("n_deaths") + F.col("n_injuries")).alias("total"))


def makes_by_casualty_rank(units: DataFrame, lo: int = 3, hi: int = 5,
                           excluded_makes=L.MAKE_PLACEHOLDERS_RANKED) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by deaths plus injuries; only the make is returned."""
    return makes_in_rank_band(casualty_sums(units, excluded_makes), lo, hi)


def persons_by_labelled_style(units: DataFrame, persons: DataFrame,
                              excluded_styles=L.BODY_STYLE_PLACEHOLDERS,
                              excluded_ethnicities=L.ETHNICITY_PLACEHOLDERS) -> DataFrame:
    """Persons per body style and ethnicity, without placeholders."""
    counts = persons_per_unit(persons, ["prsn_ethnicity_id"],
                              where=P.not_in("prsn_ethnicity_id", excluded_ethnicities))
    styles = (units.select(*UNIT_KEY, "veh_body_styl_id")
              .where(P.not_in("veh_body_styl_id", excluded_styles)))
    return (weighted_unit_join(styles, counts)
            .groupBy("veh_body_styl_id", "prsn_ethnicity_id")
            .agg(F.sum("n").cast("bigint").alias("n_persons")))


def commonest_ethnicities(pairs: DataFrame) -> DataFrame:
    """For each body style of ``pairs``, its commonest ethnicity (ties: smaller label), by style."""
    best = R.top_per_group(pairs, "veh_body_styl_id", "n_persons", "prsn_ethnicity_id")
    return (best.select("veh_body_styl_id", "prsn_ethnicity_id", "n_persons")
                .orderBy("veh_body_styl_id"))


def top_ethnicity_per_body_style(units: DataFrame, persons: DataFrame,
                                 excluded_styles=L.BODY_STYLE_PLACEHOLDERS,
                                 excluded_ethnicities=L.ETHNICITY_PLACEHOLDERS) -> DataFrame:
    """For each body style, its commonest ethnicity (ties: smaller label), ordered by style."""
    return commonest_ethnicities(persons_by_labelled_style(units, persons, excluded_styles, excluded_ethnicities))


def alcohol_persons_by_zip(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons of units with an alcohol contributing factor, per driver ZIP."""
    counts = persons_per_unit(persons, ["drvr_zip"], where=F.col("drvr_zip").isNotNull())
    alcohol = units.select(*UNIT_KEY, *L.FACTOR_COLUMNS).where(P.has_alcohol_factor())
    return (weighted_unit_join(alcohol.select(*UNIT_KEY), counts)
            .groupBy("drvr_zip").agg(F.sum("n").cast("bigint").alias("n_persons")))


def top_zips_alcohol(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIPs among persons of units with an alcohol contributing factor."""
    return R.top_k(alcohol_persons_by_zip(units, persons), "n_persons", "drvr_zip", k)


def insured_severe_units(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Insured units with a damage scale above DAMAGED 4 whose crash has no damages row."""
    crashes_with_damage = damages.select("crash_id").distinct()
    kept = units.where(F.col("fin_resp_type_id").isin(list(L.LIABILITY_INSURANCE))
                       & P.any_label_above())
    return kept.join(crashes_with_damage, on="crash_id", how="left_anti")


def insured_severe_no_property_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes (NULL counting once) of :func:`insured_severe_units` (one row)."""
    return R.count_distinct_keys(insured_severe_units(units, damages), "crash_id", "n_crashes")


def speeding_summary(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Units, and speed charges against their licensed drivers, per plate state, colour and make.

    Speed charges and licensed drivers are first counted per person key, so the three-way join
    moves one row per key instead of every charge.
    """
    speed = R.count_by(charges.where(P.mentions("charge")), list(PERSON_KEY), "c")
    drivers = R.count_by(persons.where((F.col("prsn_type_id") == L.DRIVER) & P.is_licensed()),
                         list(PERSON_KEY), "p")
    per_unit = (speed.join(drivers, on=list(PERSON_KEY), how="inner")
                .groupBy(*UNIT_KEY).agg(F.sum(F.col("c") * F.col("p")).alias("n")))
    return (units.select(*UNIT_KEY, "veh_lic_state_id", "veh_color_id", "veh_make_id")
            .join(per_unit, on=list(UNIT_KEY), how="left")
            .groupBy("veh_lic_state_id", "veh_color_id", "veh_make_id")
            .agg(F.count(F.lit(1)).alias("n_units"), F.sum("n").alias("n_charges")))


def speeding_makes(summary: DataFrame, k: int = 5, n_states: int = 25, n_colors: int = 10) -> DataFrame:
    """Top ``k`` makes of :func:`speeding_summary` by charges, within its commonest states and colours.

    The small summary gives both commonest-value lists and the ranking, so that the units are
    de-duplicated and scanned once.
    """
    summary = R.in_top_values(summary, "veh_lic_state_id", n_states, "n_units", "common_state")
    summary = R.in_top_values(summary, "veh_color_id", n_colors, "n_units", "common_color")
    kept = summary.where((F.col("n_charges") > 0) & F.col("common_state") & F.col("common_color"))
    per_make = kept.groupBy("veh_make_id").agg(F.sum("n_charges").cast("bigint").alias("n_charges"))
    return R.top_k(per_make, "n_charges", "veh_make_id", k)


def top_makes_speeding(units: DataFrame, persons: DataFrame, charges: DataFrame, k: int = 5,
                       n_states: int = 25, n_colors: int = 10) -> DataFrame:
    """Top ``k`` makes by speed charges against licensed drivers, within the ``n_states``
    commonest plate states and ``n_colors`` commonest colours of all units."""
    return speeding_makes(speeding_summary(units, persons, charges), k, n_states, n_colors)


# ---------------------------------------------------------------------------------------------
# The same reports in plain SQL over the stored tables, as an independent statement of what each
# returns (used by the tests against a second engine).  Exact copies are removed with DISTINCT.
# ---------------------------------------------------------------------------------------------

CRASHES_WITH_MALE_DEATHS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_crashes FROM (
  SELECT crash_id FROM crash_persons
  WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
  GROUP BY crash_id HAVING count(*) > 2) t
"""

MOTORCYCLE_UNITS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_units
FROM (SELECT DISTINCT * FROM crash_units) u WHERE veh_body_styl_id = 'MOTORCYCLE'
"""

TOP_MAKES_FATAL_NO_AIRBAG_SQL = """
SELECT u.veh_make_id, CAST(count(*) AS BIGINT) AS n_persons
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
WHERE p.prsn_injry_sev_id = 'KILLED' AND p.prsn_airbag_id = 'NOT DEPLOYED' AND u.veh_make_id <> 'NA'
GROUP BY u.veh_make_id
ORDER BY n_persons DESC, u.veh_make_id ASC NULLS LAST LIMIT 5
"""

LICENSED_HIT_AND_RUN_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_persons
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
WHERE u.veh_hnr_fl = 'Y' AND p.drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""

TOP_STATE_NON_FEMALE_SQL = """
SELECT drvr_lic_state_id, CAST(count(*) AS BIGINT) AS n_persons
FROM crash_persons
WHERE prsn_gndr_id <> 'FEMALE' AND drvr_lic_state_id NOT IN ('NA', 'Unknown')
GROUP BY drvr_lic_state_id
ORDER BY n_persons DESC, drvr_lic_state_id ASC NULLS LAST LIMIT 1
"""

MAKES_BY_CASUALTY_RANK_SQL = """
SELECT veh_make_id FROM (
  SELECT veh_make_id, row_number() OVER (ORDER BY total DESC NULLS LAST, veh_make_id ASC NULLS LAST) AS rk
  FROM (SELECT veh_make_id, CAST(sum(death_cnt) + sum(tot_injry_cnt) AS BIGINT) AS total
        FROM (SELECT DISTINCT * FROM crash_units) u
        WHERE veh_make_id NOT IN ('NA', 'UNKNOWN') GROUP BY veh_make_id) t) r
WHERE rk BETWEEN 3 AND 5 ORDER BY rk
"""

TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
SELECT veh_body_styl_id, prsn_ethnicity_id, n_persons FROM (
  SELECT veh_body_styl_id, prsn_ethnicity_id, n_persons,
         row_number() OVER (PARTITION BY veh_body_styl_id
                            ORDER BY n_persons DESC, prsn_ethnicity_id ASC) AS rn
  FROM (SELECT u.veh_body_styl_id, p.prsn_ethnicity_id, CAST(count(*) AS BIGINT) AS n_persons
        FROM (SELECT DISTINCT * FROM crash_units) u
        JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
        WHERE u.veh_body_styl_id NOT IN ('NA', 'UNKNOWN', 'OTHER  (EXPLAIN IN NARRATIVE)', 'NOT REPORTED')
          AND p.prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
        GROUP BY 1, 2) c) r
WHERE rn = 1 ORDER BY veh_body_styl_id
"""

TOP_ZIPS_ALCOHOL_SQL = """
SELECT p.drvr_zip, CAST(count(*) AS BIGINT) AS n_persons
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
WHERE p.drvr_zip IS NOT NULL
  AND (u.contrib_factr_1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
    OR u.contrib_factr_2_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
    OR u.contrib_factr_p1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL'))
GROUP BY p.drvr_zip
ORDER BY n_persons DESC, p.drvr_zip ASC LIMIT 5
"""

INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_crashes FROM (
  SELECT DISTINCT crash_id FROM (SELECT DISTINCT * FROM crash_units) u
  WHERE NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.crash_id = u.crash_id)
    AND u.fin_resp_type_id IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
    AND ((u.veh_dmag_scl_1_id > 'DAMAGED 4' AND u.veh_dmag_scl_1_id NOT IN ('INVALID VALUE', 'NA', 'NO DAMAGE'))
      OR (u.veh_dmag_scl_2_id > 'DAMAGED 4' AND u.veh_dmag_scl_2_id NOT IN ('INVALID VALUE', 'NA', 'NO DAMAGE')))) t
"""

TOP_MAKES_SPEEDING_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units),
     c AS (SELECT DISTINCT * FROM crash_charges),
     states AS (SELECT veh_lic_state_id FROM u GROUP BY 1
                ORDER BY count(*) DESC, veh_lic_state_id ASC NULLS LAST LIMIT 25),
     colors AS (SELECT veh_color_id FROM u GROUP BY 1
                ORDER BY count(*) DESC, veh_color_id ASC NULLS LAST LIMIT 10)
SELECT u.veh_make_id, CAST(count(*) AS BIGINT) AS n_charges
FROM u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
JOIN c ON c.crash_id = p.crash_id AND c.unit_nbr = p.unit_nbr AND c.prsn_nbr = p.prsn_nbr
JOIN states s ON s.veh_lic_state_id = u.veh_lic_state_id
JOIN colors k ON k.veh_color_id = u.veh_color_id
WHERE p.drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND p.prsn_type_id = 'DRIVER' AND upper(c.charge) LIKE '%SPEED%'
GROUP BY u.veh_make_id
ORDER BY n_charges DESC, u.veh_make_id ASC NULLS LAST LIMIT 5
"""
