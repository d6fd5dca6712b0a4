"""Person records for publication, in which nobody stands out by personal details."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.quality import dedup_stored_rows
from roadlens.session import written

DETAILS = ("zip", "age_from", "prsn_gndr_id", "prsn_ethnicity_id")
RELEASED = ("prsn_type_id", "prsn_injry_sev_id", "prsn_airbag_id", "prsn_helmet_id")


def deidentified_persons(persons: DataFrame, least: int = 10) -> DataFrame:
    """Person records whose ZIP code, age band, gender and ethnicity at least ``least`` records share.

    Round 1 keeps whole ZIP codes, round 2 their first three characters and round 3 none.  Each round
    releases the combinations that are common enough among the records still left; what remains after
    the last is withheld.  Null is a value like any other.  The rounds work on one row per combination;
    the records themselves are only joined with the outcome.
    """
    records = written(dedup_stored_rows(persons).select(
        F.col("drvr_zip").alias("zip"), (F.floor(F.col("prsn_age") / 10) * 10).cast("int").alias("age_from"),
        *DETAILS[2:], *RELEASED))
    left = records.groupBy(*DETAILS).agg(F.count("*").alias("n"))
    outcome = []
    for number, zip_code in enumerate((F.col("zip"), F.substring("zip", 1, 3), F.lit(None).cast("string")), 1):
        # Combinations that become equal are counted together and keep a list of what they were: at most
        # the ZIP codes of an area, each once.
        coarse = left.withColumn("as_zip", zip_code)
        same = ["as_zip", *DETAILS[1:]]
        totals = coarse.groupBy(*same).agg(F.sum("n").alias("total"))
        totals = totals.select(*[F.col(c).alias(f"t_{c}") for c in same], "total")
        counted = coarse.join(totals, reduce(and_, [F.col(c).eqNullSafe(F.col(f"t_{c}")) for c in same]))
        outcome.append(counted.where(F.col("total") >= least)
                       .select(*[F.col(c).alias(f"was_{c}") for c in DETAILS], "as_zip", F.lit(number).alias("round")))
        left = counted.where(F.col("total") < least).select(*DETAILS, "n")
    released = reduce(DataFrame.unionByName, outcome)
    return records.join(released, reduce(and_, [F.col(c).eqNullSafe(F.col(f"was_{c}")) for c in DETAILS])) \
        .select("round", F.col("as_zip").alias("zip"), *DETAILS[1:], *RELEASED)


DEIDENTIFIED_PERSONS_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, drvr_zip, CAST(floor(prsn_age / 10) * 10 AS INT) AS age_from, * EXCLUDE (drvr_zip)
           FROM (SELECT DISTINCT * FROM crash_persons)),
one AS (SELECT *, count(*) OVER (PARTITION BY drvr_zip, age_from, prsn_gndr_id, prsn_ethnicity_id) AS n FROM r),
two AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY left(drvr_zip, 3), age_from, prsn_gndr_id, prsn_ethnicity_id) AS n
        FROM one WHERE n < 10),
three AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY age_from, prsn_gndr_id, prsn_ethnicity_id) AS n
          FROM two WHERE n < 10),
released AS (SELECT 1 AS round, drvr_zip AS zip, * FROM one WHERE n >= 10
             UNION ALL SELECT 2, left(drvr_zip, 3), * FROM two WHERE n >= 10
             UNION ALL SELECT 3, NULL, * FROM three WHERE n >= 10)
SELECT round, zip, age_from, prsn_gndr_id, prsn_ethnicity_id, prsn_type_id, prsn_injry_sev_id, prsn_airbag_id, prsn_helmet_id
FROM released
"""
