"""How many people are hurt under which circumstances: subtotals over every combination of labels,
and deaths in collisions of two kinds of vehicle."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.sources.tables import UNIT_KEY

UNIT_LABELS = ("veh_make_id", "veh_body_styl_id")
PERSON_LABELS = ("prsn_ethnicity_id", "drvr_lic_state_id")
CUBE_LABELS = UNIT_LABELS + PERSON_LABELS
_MAKE, _STYLE, _ETHNICITY, _STATE = CUBE_LABELS
# Every set of the labels begins one of these orders, so that six sorts bring equal labels together for all.
CUBE_ORDERS = ((_MAKE, _STYLE, _ETHNICITY, _STATE), (_STYLE, _ETHNICITY, _STATE), (_ETHNICITY, _STATE, _MAKE),
               (_STATE, _MAKE, _STYLE), (_MAKE, _ETHNICITY), (_STYLE, _STATE))


def casualty_cube(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes, persons and deaths for every combination of the labels in ``CUBE_LABELS``, with all
    subtotals.

    Persons are paired with the rows of their unit.  ``grouped_by`` names the columns that a row is
    about, so that null in one of these is a missing label and null elsewhere a subtotal.  Persons and
    units are counted per key before they meet.  A crash counts once in every row, however many of its
    persons belong there: for each set of labels, only the first of its rows with the same labels stands for
    the crash.  So subtotals are made from one row per combination of labels, not from every crash.
    """
    per_unit = units.groupBy(*UNIT_KEY, *UNIT_LABELS).agg(F.count("*").alias("copies"))
    killed = F.count_if(F.col("prsn_injry_sev_id") == L.KILLED)
    per_person = persons.groupBy(*UNIT_KEY, *PERSON_LABELS).agg(F.count("*").alias("n"), killed.alias("killed"))
    pairs = per_unit.join(per_person, list(UNIT_KEY)).select(
        "crash_id", *CUBE_LABELS, (F.col("n") * F.col("copies")).alias("n"),
        (F.col("killed") * F.col("copies")).alias("killed"))
    per_crash = pairs.repartition("crash_id").groupBy("crash_id", *CUBE_LABELS) \
        .agg(F.sum("n").alias("n"), F.sum("killed").alias("killed"))
    subsets = [some for k in range(len(CUBE_LABELS) + 1) for some in combinations(CUBE_LABELS, k)]
    for order in CUBE_ORDERS:
        in_order = Window.partitionBy("crash_id").orderBy(*order)
        per_crash = per_crash.withColumn("above", F.lag(F.struct(*order)).over(in_order))
        begun = {subsets.index(tuple(c for c in CUBE_LABELS if c in order[:k])): order[:k]
                 for k in range(len(order) + 1)}
        per_crash = per_crash.withColumns({f"first_{i}": reduce(or_, [
            ~F.col(c).eqNullSafe(F.col("above")[c]) for c in some], F.col("above").isNull())
            for i, some in begun.items() if f"first_{i}" not in per_crash.columns}).drop("above")
    per_labels = per_crash.groupBy(*CUBE_LABELS).agg(
        F.sum("n").alias("n"), F.sum("killed").alias("killed"),
        *[F.count_if(f"first_{i}").alias(f"crashes_{i}") for i in range(len(subsets))])
    rows = F.array(*[F.struct(F.lit(i).alias("subset"), *[
        (F.col(c) if c in some else F.lit(None).cast("string")).alias(c) for c in CUBE_LABELS],
        F.col(f"crashes_{i}").alias("crashes")) for i, some in enumerate(subsets)])
    names = F.array(*[F.array(*map(F.lit, some)).cast("array<string>") for some in subsets])
    return per_labels.select("n", "killed", F.inline(rows)).groupBy("subset", *CUBE_LABELS).agg(
        F.sum("crashes").alias("n_crashes"), F.sum("n").alias("n_persons"), F.sum("killed").alias("n_killed")) \
        .select(F.get(names, F.col("subset")).alias("grouped_by"), *CUBE_LABELS, "n_crashes", "n_persons", "n_killed")


CASUALTY_CUBE_SQL = """
SELECT list_filter([CASE WHEN grouping(veh_make_id) = 0 THEN 'veh_make_id' END,
                    CASE WHEN grouping(veh_body_styl_id) = 0 THEN 'veh_body_styl_id' END,
                    CASE WHEN grouping(prsn_ethnicity_id) = 0 THEN 'prsn_ethnicity_id' END,
                    CASE WHEN grouping(drvr_lic_state_id) = 0 THEN 'drvr_lic_state_id' END],
                   lambda x: x IS NOT NULL) AS grouped_by,
       veh_make_id, veh_body_styl_id, prsn_ethnicity_id, drvr_lic_state_id,
       count(DISTINCT crash_id) AS n_crashes, count(*) AS n_persons,
       count(*) FILTER (prsn_injry_sev_id = 'KILLED') AS n_killed
FROM (SELECT DISTINCT * FROM crash_units) u JOIN crash_persons p USING (crash_id, unit_nbr)
GROUP BY CUBE (veh_make_id, veh_body_styl_id, prsn_ethnicity_id, drvr_lic_state_id)
"""


def collision_partner_deaths(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each pair of body styles that met in a crash of exactly two units: the units of ``own_style``,
    the people in them and how many of these were killed.

    Every collision is seen from both sides.  A unit whose rows disagree on its style stands for each of
    them.  Copied rows change nothing.
    """
    # Structs keep a missing style, which collecting would otherwise leave out.
    styles = units.where(F.col("unit_nbr").isNotNull()).groupBy(*UNIT_KEY).agg(
        F.collect_set(F.struct(F.col("veh_body_styl_id").alias("style"))).alias("styles"))
    unit = F.struct("unit_nbr", "styles")
    two = styles.groupBy("crash_id").agg(F.count("*").alias("n"), F.min(unit).alias("a"), F.max(unit).alias("b")) \
        .where("n = 2")
    sides = two.select("crash_id", F.inline(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                                    F.struct(F.col("b").alias("own"), F.col("a").alias("other")))))
    people = persons.where(F.col("unit_nbr").isNotNull() & F.col("prsn_nbr").isNotNull()) \
        .groupBy(*UNIT_KEY, "prsn_nbr") \
        .agg(F.max(F.coalesce(F.col("prsn_injry_sev_id") == L.KILLED, F.lit(False)).cast("int")).alias("killed")) \
        .groupBy(*UNIT_KEY).agg(F.count("*").alias("n"), F.sum("killed").alias("killed"))
    none = F.lit(0).cast("bigint")
    return (sides.select("crash_id", F.col("own.unit_nbr").alias("unit_nbr"), F.col("own.styles").alias("own"),
                         F.col("other.styles").alias("other"))
            .join(people, list(UNIT_KEY), "left")
            .select("n", "killed", "other", F.inline("own").alias("own_style"))
            .select("n", "killed", "own_style", F.inline("other").alias("other_style"))
            .groupBy("own_style", "other_style")
            .agg(F.count("*").alias("n_units"), F.coalesce(F.sum("n"), none).alias("n_persons"),
                 F.coalesce(F.sum("killed"), none).alias("n_killed")))


COLLISION_PARTNER_DEATHS_SQL = """
WITH s AS (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id AS style FROM crash_units
           WHERE unit_nbr IS NOT NULL
             AND crash_id IN (SELECT crash_id FROM crash_units GROUP BY 1 HAVING count(DISTINCT unit_nbr) = 2)),
p AS (SELECT crash_id, unit_nbr, count(DISTINCT prsn_nbr) AS n,
             count(DISTINCT prsn_nbr) FILTER (prsn_injry_sev_id = 'KILLED') AS killed
      FROM crash_persons GROUP BY 1, 2)
SELECT a.style AS own_style, b.style AS other_style, count(*) AS n_units,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_persons, CAST(coalesce(sum(killed), 0) AS BIGINT) AS n_killed
FROM s a JOIN s b ON a.crash_id = b.crash_id AND a.unit_nbr <> b.unit_nbr
LEFT JOIN p ON p.crash_id = a.crash_id AND p.unit_nbr = a.unit_nbr
GROUP BY ALL
"""
