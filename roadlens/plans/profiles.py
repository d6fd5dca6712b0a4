"""Analytic queries over the crash tables beyond the ten fixed reports.

Inputs follow the same conventions as :mod:`roadlens.plans.reports`: ``units``, ``charges`` and
``damages`` without exact copies where a query says so, ``persons`` as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.functions import predicates as P
from roadlens.operators import relational as R
from roadlens.plans.reports import casualty_totals, persons_per_unit, weighted_unit_join
from roadlens.sources.tables import PERSON_KEY, UNIT_KEY


def persons_per_crash(persons: DataFrame) -> DataFrame:
    """Person rows (copies counted) per crash number."""
    return R.count_by(persons, "crash_id", "n_persons")


def persons_by_style_ethnicity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Joined unit-person rows per (body style, ethnicity), NULL a group in both.

    Ordered by style, then count descending, then ethnicity, NULLs last in each.
    """
    counts = persons_per_unit(persons, ["prsn_ethnicity_id"])
    pairs = (weighted_unit_join(units.select(*UNIT_KEY, "veh_body_styl_id"), counts)
             .groupBy("veh_body_styl_id", "prsn_ethnicity_id")
             .agg(F.sum("n").cast("bigint").alias("n_persons")))
    return pairs.orderBy(F.col("veh_body_styl_id").asc_nulls_last(),
                         F.col("n_persons").desc_nulls_last(),
                         F.col("prsn_ethnicity_id").asc_nulls_last())


def crashes_with_many_killed(persons: DataFrame, n: int = 2) -> DataFrame:
    """Crashes with more than ``n`` killed person rows, with the count."""
    killed = persons.where(F.col("prsn_injry_sev_id") == L.KILLED)
    return R.count_by(killed, "crash_id", "n_killed").where(F.col("n_killed") > n)


def casualties_by_make(units: DataFrame) -> DataFrame:
    """Deaths, injuries and their total per make (NULL, NA and UNKNOWN are groups)."""
    return (units.groupBy("veh_make_id")
            .agg(F.count(F.lit(1)).alias("n_units"),
                 F.sum("death_cnt").cast("bigint").alias("deaths"),
                 F.sum("tot_injry_cnt").cast("bigint").alias("injuries"))
            .withColumn("total", F.col("deaths") + F.col("injuries")))


def casualty_rank_band(units: DataFrame, lo: int = 1, hi: int = 10) -> DataFrame:
    """Makes numbered ``lo`` to ``hi`` by deaths plus injuries, with position and total."""
    band = R.rank_band(casualty_totals(units), "total", "veh_make_id", lo, hi, position="position")
    return band.select("veh_make_id", F.col("position").cast("int"), "total")


def top_make_per_plate_state(units: DataFrame) -> DataFrame:
    """For each plate state (NULL included), its make with most units, ties by make, NULL last."""
    pairs = R.count_by(units, ["veh_lic_state_id", "veh_make_id"], "n_units")
    return R.top_per_group(pairs, "veh_lic_state_id", "n_units", "veh_make_id")


def speed_charge_counts(charges: DataFrame) -> DataFrame:
    """Charges mentioning speed in any case, counted per charge text as stored."""
    return R.count_by(charges.where(P.mentions("charge")), "charge", "n_charges")


def alcohol_units(units: DataFrame) -> DataFrame:
    """Unit rows with an alcohol code in any contributing-factor column, and how many columns."""
    return (units.where(P.has_alcohol_factor())
            .select(*UNIT_KEY, "veh_make_id",
                    P.count_matching(L.FACTOR_COLUMNS,
                                     lambda c: c.isin(list(L.ALCOHOL_FACTORS))
                                     ).alias("n_alcohol_factors")))


def severe_damage_units(units: DataFrame, label: str = L.DAMAGE_THRESHOLD,
                        excluded=L.DAMAGE_EXCLUDED) -> DataFrame:
    """Unit rows with a damage scale above ``label`` in string order, ignoring ``excluded``."""
    return (units.where(P.any_label_above(L.DAMAGE_COLUMNS, label, excluded))
            .select(*UNIT_KEY, *L.DAMAGE_COLUMNS, "fin_resp_type_id"))


def units_persons_join(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Each person row attached to its unit rows on crash and unit number."""
    u = units.select(*UNIT_KEY, "veh_make_id", "veh_body_styl_id", "veh_hnr_fl")
    p = persons.select(*PERSON_KEY, "prsn_type_id", "prsn_injry_sev_id", "prsn_gndr_id",
                       "drvr_lic_type_id", "drvr_zip")
    return (u.join(p, on=list(UNIT_KEY), how="inner")
            .select(*PERSON_KEY, "veh_make_id", "veh_body_styl_id", "veh_hnr_fl", "prsn_type_id",
                    "prsn_injry_sev_id", "prsn_gndr_id", "drvr_lic_type_id", "drvr_zip"))


def persons_charges_join(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Unit, person and charge rows joined on their shared keys."""
    u = units.select(*UNIT_KEY, "veh_make_id")
    p = persons.select(*PERSON_KEY, "prsn_type_id", "drvr_lic_type_id")
    c = charges.select(*PERSON_KEY, "charge")
    return (p.join(c, on=list(PERSON_KEY), how="inner")
            .join(u, on=list(UNIT_KEY), how="inner")
            .select(*PERSON_KEY, "veh_make_id", "prsn_type_id", "drvr_lic_type_id", "charge"))


def crashes_without_damages(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crash numbers of units whose crash has no damages row (NULL stays once)."""
    return (units.select("crash_id").distinct()
            .join(damages.select("crash_id").distinct(), on="crash_id", how="left_anti"))


def units_in_top_plate_states_colors(units: DataFrame, n_states: int = 25, n_colors: int = 10
                                     ) -> DataFrame:
    """Unit rows whose plate state and colour are among the commonest ones of all units.

    Units are counted once per (state, colour) pair; both commonest-value lists come from that
    small summary, and the unit rows are then filtered by the two broadcast lists (at most
    ``n_states`` and ``n_colors`` rows).
    """
    pairs = R.count_by(units, ["veh_lic_state_id", "veh_color_id"], "n_units")
    states = R.top_k_values(pairs, "veh_lic_state_id", n_states, weight="n_units")
    colors = R.top_k_values(pairs, "veh_color_id", n_colors, weight="n_units")
    kept = (units.select(*UNIT_KEY, "veh_lic_state_id", "veh_color_id", "veh_make_id")
            .join(F.broadcast(states), on="veh_lic_state_id", how="left_semi")
            .join(F.broadcast(colors), on="veh_color_id", how="left_semi"))
    return kept.select(*UNIT_KEY, "veh_lic_state_id", "veh_color_id", "veh_make_id")


def commonest_plate_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` commonest plate states with their unit counts, in rank order."""
    return R.top_k(R.count_by(units, "veh_lic_state_id", "n_units"), "n_units",
                   "veh_lic_state_id", k)


def crash_profile(units: DataFrame, persons: DataFrame, charges: DataFrame,
                  damages: DataFrame) -> DataFrame:
    """One row per crash number found in any table, summarising its units, persons, charges
    and damaged property.

    Each table is aggregated per crash on its own (map-side first), the partial rows are
    appended, and one more aggregation merges them: one shuffle per table and a final one,
    instead of a chain of full outer joins.
    """
    zero = F.lit(0).cast("bigint")
    no = F.lit(False)
    cols = ["crash_id", "n_units", "n_persons", "n_killed", "n_charges", "n_speed_charges",
            "has_damage"]

    # Distinct (crash, unit) pairs; count() skips the NULL unit number, so a crash whose units
    # all lack one still appears, with no units counted.
    u = (units.select("crash_id", "unit_nbr").distinct()
         .groupBy("crash_id").agg(F.count("unit_nbr").alias("n_units"))
         .select("crash_id", "n_units", zero.alias("n_persons"), zero.alias("n_killed"),
                 zero.alias("n_charges"), zero.alias("n_speed_charges"), no.alias("has_damage")))
    p = (persons.groupBy("crash_id")
         .agg(F.count(F.lit(1)).alias("n_persons"),
              F.count_if(F.col("prsn_injry_sev_id") == L.KILLED).alias("n_killed"))
         .select("crash_id", zero.alias("n_units"), "n_persons", "n_killed",
                 zero.alias("n_charges"), zero.alias("n_speed_charges"), no.alias("has_damage")))
    c = (charges.groupBy("crash_id")
         .agg(F.count(F.lit(1)).alias("n_charges"),
              F.count_if(F.coalesce(P.mentions("charge"), F.lit(False))).alias("n_speed_charges"))
         .select("crash_id", zero.alias("n_units"), zero.alias("n_persons"),
                 zero.alias("n_killed"), "n_charges", "n_speed_charges", no.alias("has_damage")))
    d = (damages.select("crash_id").distinct()
         .select("crash_id", zero.alias("n_units"), zero.alias("n_persons"),
                 zero.alias("n_killed"), zero.alias("n_charges"), zero.alias("n_speed_charges"),
                 F.lit(True).alias("has_damage")))
    parts = reduce(DataFrame.unionByName, [u, p, c, d])
    return (parts.groupBy("crash_id")
            .agg(F.sum("n_units").cast("bigint").alias("n_units"),
                 F.sum("n_persons").cast("bigint").alias("n_persons"),
                 F.sum("n_killed").cast("bigint").alias("n_killed"),
                 F.sum("n_charges").cast("bigint").alias("n_charges"),
                 F.sum("n_speed_charges").cast("bigint").alias("n_speed_charges"),
                 F.bool_or("has_damage").alias("has_damage"))
            .select(*cols))


def helmet_fatality_rates(units: DataFrame, persons: DataFrame,
                          styles=(L.MOTORCYCLE, "POLICE MOTORCYCLE")) -> DataFrame:
    """Per helmet label, persons of motorcycle units (copies counted), how many were killed,
    and the killed share.  Persons are counted per unit key and helmet label before the join."""
    counts = (persons.where(F.col("crash_id").isNotNull() & F.col("unit_nbr").isNotNull())
              .groupBy(*UNIT_KEY, "prsn_helmet_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("prsn_injry_sev_id") == L.KILLED).alias("k")))
    bikes = units.where(F.col("veh_body_styl_id").isin(list(styles))).select(*UNIT_KEY)
    per_helmet = (bikes.join(counts, on=list(UNIT_KEY), how="inner")
                  .groupBy("prsn_helmet_id")
                  .agg(F.sum("n").cast("bigint").alias("n_persons"),
                       F.sum("k").cast("bigint").alias("n_killed")))
    return per_helmet.withColumn("killed_share", F.col("n_killed") / F.col("n_persons"))


def _fatality_rates(units: DataFrame, codes: DataFrame, code: str) -> DataFrame:
    """Per value of ``code``, the distinct units carrying it, how many of those units recorded a
    death, and that share.  A unit counts as fatal when any of its rows has a positive death count."""
    fatal = (units.groupBy(*UNIT_KEY)
             .agg(F.max(F.coalesce(F.col("death_cnt") > 0, F.lit(False))).alias("fatal")))
    per_code = (codes.select(*UNIT_KEY, code).distinct()
                .join(fatal, on=list(UNIT_KEY), how="inner").groupBy(code)
                .agg(F.count(F.lit(1)).alias("n_units"),
                     F.count_if("fatal").alias("n_fatal_units")))
    return per_code.withColumn("fatal_share", F.col("n_fatal_units") / F.col("n_units"))


def restriction_fatality_rates(units: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Share of units with a recorded death per licence restriction code."""
    return _fatality_rates(units, restrictions, "drvr_lic_restric_id")


def endorsement_fatality_rates(units: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Share of units with a recorded death per licence endorsement code."""
    return _fatality_rates(units, endorsements, "drvr_lic_endors_id")


def injury_severity_by_age_band(persons: DataFrame, band_years: int = 10) -> DataFrame:
    """Person rows (copies counted) per age band and injury severity, with the band's killed
    share.  ``age_band`` is the band's lower bound; ages outside 0 to 120 and NULL ages form
    the NULL band."""
    age = F.col("prsn_age")
    band = F.when(age.between(0, 120), F.floor(age / band_years) * band_years).cast("int")
    counted = (persons.groupBy(band.alias("age_band"), "prsn_injry_sev_id")
               .agg(F.count(F.lit(1)).alias("n_persons")))
    # Band totals come from the per-(band, severity) counts, which are already small.
    per_band = (counted.groupBy(F.col("age_band").alias("_band"))
                .agg((F.sum(F.when(F.col("prsn_injry_sev_id") == L.KILLED, F.col("n_persons"))
                            .otherwise(0)) / F.sum("n_persons")).alias("band_killed_share")))
    return (counted.join(per_band, on=F.col("age_band").eqNullSafe(F.col("_band")), how="inner")
            .select("age_band", "prsn_injry_sev_id", "n_persons", "band_killed_share"))


def speed_charge_rate_by_make(units: DataFrame, persons: DataFrame, charges: DataFrame
                              ) -> DataFrame:
    """Per make: de-duplicated units, speed charges against their persons, and charges per
    thousand units, so makes can be compared independently of fleet size.

    Speed charges are counted per person key, then per unit key through the persons (copied
    person rows count twice, as in the unit-person join), and joined once to the units.
    """
    speed = R.count_by(charges.where(P.mentions("charge")), list(PERSON_KEY), "c")
    per_unit = (R.count_by(persons, list(PERSON_KEY), "copies")
                .join(speed, on=list(PERSON_KEY), how="inner")
                .groupBy(*UNIT_KEY).agg(F.sum(F.col("c") * F.col("copies")).alias("n")))
    per_make = (units.select(*UNIT_KEY, "veh_make_id")
                .join(per_unit, on=list(UNIT_KEY), how="left")
                .groupBy("veh_make_id")
                .agg(F.count(F.lit(1)).alias("n_units"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_speed_charges")))
    return per_make.withColumn("per_1000_units",
                               F.col("n_speed_charges") * 1000.0 / F.col("n_units"))


def model_year_severity(units: DataFrame, persons: DataFrame, band_years: int = 5,
                        first_year: int = 1900, last_year: int = 2100) -> DataFrame:
    """Persons of de-duplicated units per vehicle model-year band, how many were killed, and
    that share.  Years outside ``first_year`` to ``last_year`` (such as the junk year 9999) and
    NULL years form the NULL band.  Persons are counted per unit key before the join."""
    counts = (persons.where(F.col("crash_id").isNotNull() & F.col("unit_nbr").isNotNull())
              .groupBy(*UNIT_KEY)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("prsn_injry_sev_id") == L.KILLED).alias("k")))
    year = F.col("veh_mod_year")
    band = F.when(year.between(first_year, last_year),
                  F.floor(year / band_years) * band_years).cast("int")
    per_band = (units.select(*UNIT_KEY, band.alias("model_year_band"))
                .join(counts, on=list(UNIT_KEY), how="inner")
                .groupBy("model_year_band")
                .agg(F.sum("n").cast("bigint").alias("n_persons"),
                     F.sum("k").cast("bigint").alias("n_killed")))
    return per_band.withColumn("killed_share", F.col("n_killed") / F.col("n_persons"))


# ---------------------------------------------------------------------------------------------
# The same queries in plain SQL over the stored tables (an independent statement of each result,
# used by the tests against a second engine).
# ---------------------------------------------------------------------------------------------

PERSONS_PER_CRASH_SQL = """
SELECT crash_id, CAST(count(*) AS BIGINT) AS n_persons FROM crash_persons GROUP BY crash_id
"""

PERSONS_BY_STYLE_ETHNICITY_SQL = """
SELECT u.veh_body_styl_id, p.prsn_ethnicity_id, CAST(count(*) AS BIGINT) AS n_persons
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
GROUP BY 1, 2
ORDER BY 1 ASC NULLS LAST, 3 DESC NULLS LAST, 2 ASC NULLS LAST
"""

CRASHES_WITH_MANY_KILLED_SQL = """
SELECT crash_id, CAST(count(*) AS BIGINT) AS n_killed FROM crash_persons
WHERE prsn_injry_sev_id = 'KILLED' GROUP BY crash_id HAVING count(*) > 2
"""

CASUALTIES_BY_MAKE_SQL = """
SELECT veh_make_id, CAST(count(*) AS BIGINT) AS n_units,
       CAST(sum(death_cnt) AS BIGINT) AS deaths, CAST(sum(tot_injry_cnt) AS BIGINT) AS injuries,
       CAST(sum(death_cnt) + sum(tot_injry_cnt) AS BIGINT) AS total
FROM (SELECT DISTINCT * FROM crash_units) u GROUP BY veh_make_id
"""

CASUALTY_RANK_BAND_SQL = """
SELECT veh_make_id, CAST(rk AS INTEGER) AS position, total FROM (
  SELECT veh_make_id, total,
         row_number() OVER (ORDER BY total DESC NULLS LAST, veh_make_id ASC NULLS LAST) AS rk
  FROM (SELECT veh_make_id, CAST(sum(death_cnt) + sum(tot_injry_cnt) AS BIGINT) AS total
        FROM (SELECT DISTINCT * FROM crash_units) u
        WHERE veh_make_id NOT IN ('NA', 'UNKNOWN') GROUP BY veh_make_id) t) r
WHERE rk BETWEEN 1 AND 10 ORDER BY rk
"""

TOP_MAKE_PER_PLATE_STATE_SQL = """
SELECT veh_lic_state_id, veh_make_id, n_units FROM (
  SELECT veh_lic_state_id, veh_make_id, n_units,
         row_number() OVER (PARTITION BY veh_lic_state_id
                            ORDER BY n_units DESC, veh_make_id ASC NULLS LAST) AS rn
  FROM (SELECT veh_lic_state_id, veh_make_id, CAST(count(*) AS BIGINT) AS n_units
        FROM (SELECT DISTINCT * FROM crash_units) u GROUP BY 1, 2) c) r
WHERE rn = 1
"""

SPEED_CHARGE_COUNTS_SQL = """
SELECT charge, CAST(count(*) AS BIGINT) AS n_charges
FROM (SELECT DISTINCT * FROM crash_charges) c
WHERE upper(charge) LIKE '%SPEED%' GROUP BY charge
"""

ALCOHOL_UNITS_SQL = """
SELECT crash_id, unit_nbr, veh_make_id,
       CAST((CASE WHEN contrib_factr_1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL') THEN 1 ELSE 0 END)
          + (CASE WHEN contrib_factr_2_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL') THEN 1 ELSE 0 END)
          + (CASE WHEN contrib_factr_p1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL') THEN 1 ELSE 0 END)
            AS INTEGER) AS n_alcohol_factors
FROM (SELECT DISTINCT * FROM crash_units) u
WHERE contrib_factr_1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
   OR contrib_factr_2_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
   OR contrib_factr_p1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
"""

SEVERE_DAMAGE_UNITS_SQL = """
SELECT crash_id, unit_nbr, veh_dmag_scl_1_id, veh_dmag_scl_2_id, fin_resp_type_id
FROM (SELECT DISTINCT * FROM crash_units) u
WHERE (veh_dmag_scl_1_id > 'DAMAGED 4' AND veh_dmag_scl_1_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
   OR (veh_dmag_scl_2_id > 'DAMAGED 4' AND veh_dmag_scl_2_id NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
"""

UNITS_PERSONS_JOIN_SQL = """
SELECT u.crash_id, u.unit_nbr, p.prsn_nbr, u.veh_make_id, u.veh_body_styl_id, u.veh_hnr_fl,
       p.prsn_type_id, p.prsn_injry_sev_id, p.prsn_gndr_id, p.drvr_lic_type_id, p.drvr_zip
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
"""

PERSONS_CHARGES_JOIN_SQL = """
SELECT u.crash_id, u.unit_nbr, p.prsn_nbr, u.veh_make_id, p.prsn_type_id, p.drvr_lic_type_id, c.charge
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
JOIN (SELECT DISTINCT * FROM crash_charges) c
  ON c.crash_id = p.crash_id AND c.unit_nbr = p.unit_nbr AND c.prsn_nbr = p.prsn_nbr
"""

CRASHES_WITHOUT_DAMAGES_SQL = """
SELECT DISTINCT crash_id FROM crash_units u
WHERE NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.crash_id = u.crash_id)
"""

UNITS_IN_TOP_PLATE_STATES_COLORS_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units),
     states AS (SELECT veh_lic_state_id FROM u GROUP BY 1
                ORDER BY count(*) DESC, veh_lic_state_id ASC NULLS LAST LIMIT 25),
     colors AS (SELECT veh_color_id FROM u GROUP BY 1
                ORDER BY count(*) DESC, veh_color_id ASC NULLS LAST LIMIT 10)
SELECT crash_id, unit_nbr, veh_lic_state_id, veh_color_id, veh_make_id FROM u
WHERE veh_lic_state_id IN (SELECT veh_lic_state_id FROM states WHERE veh_lic_state_id IS NOT NULL)
  AND veh_color_id IN (SELECT veh_color_id FROM colors WHERE veh_color_id IS NOT NULL)
"""

COMMONEST_PLATE_STATES_SQL = """
SELECT veh_lic_state_id, CAST(count(*) AS BIGINT) AS n_units
FROM (SELECT DISTINCT * FROM crash_units) u GROUP BY 1
ORDER BY n_units DESC, veh_lic_state_id ASC NULLS LAST LIMIT 25
"""

CRASH_PROFILE_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units),
     c AS (SELECT DISTINCT * FROM crash_charges),
     ids AS (SELECT crash_id FROM u UNION SELECT crash_id FROM crash_persons
             UNION SELECT crash_id FROM c UNION SELECT crash_id FROM crash_damages)
SELECT i.crash_id,
  (SELECT CAST(count(DISTINCT unit_nbr) AS BIGINT) FROM u WHERE u.crash_id IS NOT DISTINCT FROM i.crash_id) AS n_units,
  (SELECT CAST(count(*) AS BIGINT) FROM crash_persons p WHERE p.crash_id IS NOT DISTINCT FROM i.crash_id) AS n_persons,
  (SELECT CAST(count(*) AS BIGINT) FROM crash_persons p WHERE p.crash_id IS NOT DISTINCT FROM i.crash_id
      AND p.prsn_injry_sev_id = 'KILLED') AS n_killed,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE c.crash_id IS NOT DISTINCT FROM i.crash_id) AS n_charges,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE c.crash_id IS NOT DISTINCT FROM i.crash_id
      AND upper(c.charge) LIKE '%SPEED%') AS n_speed_charges,
  EXISTS (SELECT 1 FROM crash_damages d WHERE d.crash_id IS NOT DISTINCT FROM i.crash_id) AS has_damage
FROM ids i
"""

HELMET_FATALITY_RATES_SQL = """
SELECT p.prsn_helmet_id, CAST(count(*) AS BIGINT) AS n_persons,
       CAST(count(*) FILTER (WHERE p.prsn_injry_sev_id = 'KILLED') AS BIGINT) AS n_killed,
       count(*) FILTER (WHERE p.prsn_injry_sev_id = 'KILLED') / count(*) AS killed_share
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
WHERE u.veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
GROUP BY p.prsn_helmet_id
"""

RESTRICTION_FATALITY_RATES_SQL = """
WITH fatal AS (SELECT crash_id, unit_nbr, bool_or(coalesce(death_cnt > 0, false)) AS fatal
               FROM crash_units GROUP BY 1, 2)
SELECT r.drvr_lic_restric_id, CAST(count(*) AS BIGINT) AS n_units,
       CAST(count(*) FILTER (WHERE f.fatal) AS BIGINT) AS n_fatal_units,
       count(*) FILTER (WHERE f.fatal) / count(*) AS fatal_share
FROM (SELECT DISTINCT crash_id, unit_nbr, drvr_lic_restric_id FROM crash_restrictions) r
JOIN fatal f ON f.crash_id = r.crash_id AND f.unit_nbr = r.unit_nbr
GROUP BY r.drvr_lic_restric_id
"""

ENDORSEMENT_FATALITY_RATES_SQL = """
WITH fatal AS (SELECT crash_id, unit_nbr, bool_or(coalesce(death_cnt > 0, false)) AS fatal
               FROM crash_units GROUP BY 1, 2)
SELECT e.drvr_lic_endors_id, CAST(count(*) AS BIGINT) AS n_units,
       CAST(count(*) FILTER (WHERE f.fatal) AS BIGINT) AS n_fatal_units,
       count(*) FILTER (WHERE f.fatal) / count(*) AS fatal_share
FROM (SELECT DISTINCT crash_id, unit_nbr, drvr_lic_endors_id FROM crash_endorsements) e
JOIN fatal f ON f.crash_id = e.crash_id AND f.unit_nbr = e.unit_nbr
GROUP BY e.drvr_lic_endors_id
"""

INJURY_SEVERITY_BY_AGE_BAND_SQL = """
WITH b AS (SELECT CASE WHEN prsn_age BETWEEN 0 AND 120 THEN CAST(floor(prsn_age / 10) * 10 AS INTEGER) END AS age_band,
                  prsn_injry_sev_id FROM crash_persons)
SELECT age_band, prsn_injry_sev_id, CAST(count(*) AS BIGINT) AS n_persons,
       (SELECT count(*) FILTER (WHERE x.prsn_injry_sev_id = 'KILLED') / count(*) FROM b x
        WHERE x.age_band IS NOT DISTINCT FROM b.age_band) AS band_killed_share
FROM b GROUP BY age_band, prsn_injry_sev_id
"""

SPEED_CHARGE_RATE_BY_MAKE_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units),
     c AS (SELECT DISTINCT * FROM crash_charges WHERE upper(charge) LIKE '%SPEED%'),
     per_unit AS (SELECT p.crash_id, p.unit_nbr, count(*) AS n FROM crash_persons p
                  JOIN c ON c.crash_id = p.crash_id AND c.unit_nbr = p.unit_nbr AND c.prsn_nbr = p.prsn_nbr
                  GROUP BY 1, 2)
SELECT u.veh_make_id, CAST(count(*) AS BIGINT) AS n_units,
       CAST(coalesce(sum(per_unit.n), 0) AS BIGINT) AS n_speed_charges,
       coalesce(sum(per_unit.n), 0) * 1000.0 / count(*) AS per_1000_units
FROM u LEFT JOIN per_unit ON per_unit.crash_id = u.crash_id AND per_unit.unit_nbr = u.unit_nbr
GROUP BY u.veh_make_id
"""

MODEL_YEAR_SEVERITY_SQL = """
SELECT CASE WHEN u.veh_mod_year BETWEEN 1900 AND 2100 THEN CAST(floor(u.veh_mod_year / 5) * 5 AS INTEGER) END
         AS model_year_band,
       CAST(count(*) AS BIGINT) AS n_persons,
       CAST(count(*) FILTER (WHERE p.prsn_injry_sev_id = 'KILLED') AS BIGINT) AS n_killed,
       count(*) FILTER (WHERE p.prsn_injry_sev_id = 'KILLED') / count(*) AS killed_share
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
GROUP BY 1
"""


def alcohol_result_vs_factor(units: DataFrame, persons: DataFrame) -> DataFrame:
    """How often a person's alcohol test agrees with the contributing factors of their unit.

    Per test result: pairs of a person and a unit row, pairs whose unit has an alcohol factor, and
    the share that agrees (a factor for ``Positive``, none for ``Negative``, NULL otherwise).
    Persons are counted per unit key and result before the join.
    """
    counts = R.count_by(persons.where(F.col("crash_id").isNotNull() & F.col("unit_nbr").isNotNull()),
                        [*UNIT_KEY, "prsn_alc_rslt_id"], "n")
    factor = F.coalesce(P.has_alcohol_factor(), F.lit(False)).alias("factor")
    pairs = (units.select(*UNIT_KEY, factor).join(counts, on=list(UNIT_KEY), how="inner")
             .groupBy("prsn_alc_rslt_id")
             .agg(F.sum("n").alias("n_persons"),
                  F.sum(F.when(F.col("factor"), F.col("n")).otherwise(0)).alias("n_with_factor")))
    share = F.col("n_with_factor") / F.col("n_persons")
    return pairs.withColumn("agreement", F.when(F.col("prsn_alc_rslt_id") == "Positive", share)
                            .when(F.col("prsn_alc_rslt_id") == "Negative", 1 - share))


ALCOHOL_RESULT_VS_FACTOR_SQL = """
SELECT prsn_alc_rslt_id, count(*)::BIGINT AS n_persons,
       coalesce(sum(factor::INT), 0)::BIGINT AS n_with_factor,
       CASE prsn_alc_rslt_id WHEN 'Positive' THEN avg(factor::INT)
                             WHEN 'Negative' THEN avg(1 - factor::INT) END AS agreement
FROM (SELECT DISTINCT * FROM crash_units) u JOIN crash_persons p USING (crash_id, unit_nbr),
     LATERAL (SELECT list_has_any([contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id],
              ['HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL']) AS factor)
GROUP BY prsn_alc_rslt_id
"""
