"""Data-quality checks: exact copies, conflicting keys, orphans, placeholder labels, label
spelling variants and malformed ZIP codes.

Checks that split a table ("quarantine") return the two parts as separate DataFrames; together
they are exactly the input.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions import labels as L
from roadlens.operators import relational as R
from roadlens.session import written
from roadlens.sources.tables import PERSON_KEY, UNIT_KEY

# A valid driver ZIP: exactly five ASCII digits.
ZIP_PATTERN = r"^[0-9]{5}\z"


def dedup_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once (all columns compared, NULL equal to NULL, text byte for byte).

    Copies are collapsed map-side before the shuffle, so a row copied many times moves once per
    map task.
    """
    return df.dropDuplicates()


def dedup_stored_rows(df: DataFrame) -> DataFrame:
    """:func:`dedup_rows` for a large stored table with few copies.

    Rows are first counted by a hash.  Only those whose hash may occur again are shuffled and compared
    in full; all others stay where they are.  ``df`` is read three times for that.
    """
    hashed = df.withColumn("row_hash", F.xxhash64(*df.columns))
    again = hashed.groupBy("row_hash").agg(F.count("*").alias("n")).where("n > 1")
    single, doubtful = R.split_by_keys(hashed, again, ["row_hash"])
    return single.unionByName(doubtful.dropDuplicates()).drop("row_hash")


def conflicting_unit_keys(units: DataFrame) -> DataFrame:
    """Unit keys with two or more different rows after removing exact copies.

    A NULL unit number is a key value of its own here (grouping, not joining).
    """
    return (R.count_by(units, list(UNIT_KEY), "n_versions")
            .where(F.col("n_versions") >= 2))


def split_orphan_persons(units: DataFrame, persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split person rows into (matched, orphaned) by whether a unit row has their unit key.

    NULL unit numbers never match.  Only keys are compared, each once; person rows are then told apart by
    the keys without a unit, which are few as a rule, so that they need not be shuffled.
    """
    lost = written(persons.select(*UNIT_KEY).distinct()
                   .join(units.select(*UNIT_KEY).distinct(), on=list(UNIT_KEY), how="left_anti")
                   .select(*[F.col(k).alias(f"lost_{k}") for k in UNIT_KEY]))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"lost_{k}")) for k in UNIT_KEY])
    return persons.join(lost, same, "left_anti"), persons.join(lost, same, "left_semi")


def units_without_persons(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct unit keys (unit number present) that no person row matches."""
    keys = units.select(*UNIT_KEY).where(F.col("unit_nbr").isNotNull()).distinct()
    person_keys = persons.select(*UNIT_KEY).where(F.col("unit_nbr").isNotNull()).distinct()
    return keys.join(person_keys, on=list(UNIT_KEY), how="left_anti")


def charges_without_person(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charge rows whose (crash, unit, person) key has no person row."""
    person_keys = persons.select(*PERSON_KEY).distinct()
    return charges.join(person_keys, on=list(PERSON_KEY), how="left_anti")


def exact_copy_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows and the difference (exact copies).

    Only rows whose hash occurs again are compared in full (:func:`dedup_stored_rows`).
    """
    none = F.lit(0).cast("bigint")
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("n_rows"), none.alias("n_distinct")).unionByName(
            dedup_stored_rows(df).agg(none.alias("n_rows"), F.count("*").alias("n_distinct")))
        parts.append(counts.agg(F.sum("n_rows").alias("n_rows"), F.sum("n_distinct").alias("n_distinct"))
                     .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("n_copies", F.col("n_rows") - F.col("n_distinct"))


def distinct_crash_counts(tables: dict[str, DataFrame], approximate: bool = False,
                          relative_error: float = 0.01) -> DataFrame:
    """Per table, the number of distinct crash numbers.

    Exact counts treat NULL as one value.  Approximate counts use HyperLogLog++ with the given
    relative standard deviation and skip NULL; they need one pass and no shuffle of the values.
    """
    parts = []
    for name, df in tables.items():
        if approximate:
            part = df.agg(F.approx_count_distinct("crash_id", relative_error)
                          .cast("bigint").alias("n_crashes_est"))
        else:
            part = R.count_distinct_keys(df, "crash_id", "n_crashes")
        parts.append(part.select(F.lit(name).alias("table_name"), *part.columns))
    return reduce(DataFrame.unionByName, parts)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unpivot_strings(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, value) for every string column of every row."""
    cols = string_columns(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in cols])
    return (df.select(F.inline(pairs))
              .select(F.lit(table_name).alias("table_name"), "column_name", "value"))


def placeholder_label_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per string column: rows, NULLs, exact ``NA`` and ``UNKNOWN`` after trim and upper-case.

    One aggregation pass per table computes every column's counts; the wide row is then turned
    into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                     F.count_if(F.col(c) == "NA").alias(f"{c}__na"),
                     F.count_if(F.upper(F.trim(F.col(c))) == "UNKNOWN").alias(f"{c}__unknown")]
        wide = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  F.col(f"{c}__null").alias("n_null"),
                                  F.col(f"{c}__na").alias("n_na"),
                                  F.col(f"{c}__unknown").alias("n_unknown")) for c in cols])
        parts.append(wide.select(F.lit(name).alias("table_name"), "n_rows", F.inline(rows))
                     .select("table_name", "column_name", "n_rows", "n_null", "n_na", "n_unknown"))
    return reduce(DataFrame.unionByName, parts)


def normal_form(value: Column) -> Column:
    """Trim, collapse inner runs of spaces to one, upper-case."""
    return F.upper(F.regexp_replace(F.trim(value), " +", " "))


def label_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Labels that differ only in case or spacing, per column.

    Values are first counted per (column, raw value) map-side, so every later step works on
    distinct spellings; a variant array holds only the spellings of one normal form.
    """
    long = reduce(DataFrame.unionByName,
                  [_unpivot_strings(df, name) for name, df in tables.items()])
    per_value = (long.where(F.col("value").isNotNull())
                 .groupBy("table_name", "column_name", "value")
                 .agg(F.count(F.lit(1)).alias("n")))
    grouped = (per_value.withColumn("normal_form", normal_form(F.col("value")))
               .groupBy("table_name", "column_name", "normal_form")
               .agg(F.count(F.lit(1)).alias("n_variants"),
                    F.sort_array(F.collect_list("value")).alias("variants"),
                    F.sum("n").cast("bigint").alias("n_rows")))
    return (grouped.where(F.col("n_variants") >= 2)
            .select("table_name", "column_name", "normal_form", "variants", "n_rows"))


def split_invalid_zips(persons: DataFrame, zip_col: str = "drvr_zip"
                       ) -> tuple[DataFrame, DataFrame]:
    """Split person rows into (valid, quarantined): a present ZIP must be five ASCII digits."""
    bad = F.col(zip_col).isNotNull() & ~F.col(zip_col).rlike(ZIP_PATTERN)
    return persons.where(~bad), persons.where(bad)


# ---------------------------------------------------------------------------------------------
# The same checks in plain SQL over the stored tables (an independent statement of each result,
# used by the tests against a second engine).
# ---------------------------------------------------------------------------------------------

DEDUP_UNITS_SQL = "SELECT DISTINCT * FROM crash_units"
DEDUP_CHARGES_SQL = "SELECT DISTINCT * FROM crash_charges"
DEDUP_DAMAGES_SQL = "SELECT DISTINCT * FROM crash_damages"

DISTINCT_CRASH_COUNT_SQL = """
SELECT 'crash_units' AS table_name, CAST(count(*) AS BIGINT) AS n_crashes FROM (SELECT DISTINCT crash_id FROM crash_units)
UNION ALL SELECT 'crash_persons', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT crash_id FROM crash_persons)
UNION ALL SELECT 'crash_charges', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT crash_id FROM crash_charges)
UNION ALL SELECT 'crash_damages', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT crash_id FROM crash_damages)
"""

CONFLICTING_UNIT_KEYS_SQL = """
SELECT crash_id, unit_nbr, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT DISTINCT * FROM crash_units) u GROUP BY crash_id, unit_nbr HAVING count(*) >= 2
"""

ORPHAN_PERSONS_SQL = """
SELECT crash_id, unit_nbr, prsn_nbr, prsn_type_id, prsn_injry_sev_id, drvr_zip FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr)
"""

UNITS_WITHOUT_PERSONS_SQL = """
SELECT DISTINCT crash_id, unit_nbr FROM crash_units u
WHERE unit_nbr IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crash_persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr)
"""

CHARGES_WITHOUT_PERSON_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM crash_charges) c
WHERE NOT EXISTS (SELECT 1 FROM crash_persons p
                  WHERE p.crash_id = c.crash_id AND p.unit_nbr = c.unit_nbr AND p.prsn_nbr = c.prsn_nbr)
"""

EXACT_COPY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_distinct, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_copies"
    for t in ("crash_units", "crash_persons", "crash_charges", "crash_damages",
              "crash_endorsements", "crash_restrictions"))

INVALID_ZIP_QUARANTINE_SQL = """
SELECT crash_id, unit_nbr, prsn_nbr, drvr_zip FROM crash_persons
WHERE drvr_zip IS NOT NULL AND NOT regexp_full_match(drvr_zip, '[0-9]{5}')
"""


# What a person's severity counts as; injuries include deaths.
INJURED = ("POSSIBLE INJURY", "SUSPECTED MINOR INJURY", "SUSPECTED SERIOUS INJURY", L.KILLED)


def contradicted_casualties(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Units whose recorded deaths or injuries are missing or differ from their person rows.

    One row per (crash_id, unit_nbr): the largest recorded counts of its unit rows (NULL when none is
    recorded) and the numbers of distinct persons killed, and injured or killed.  Copied rows change
    nothing.
    """
    recorded = units.where(F.col("unit_nbr").isNotNull()).groupBy(*UNIT_KEY).agg(
        F.max("death_cnt").alias("recorded_deaths"), F.max("tot_injry_cnt").alias("recorded_injuries"))
    counted = (persons.where(F.col("prsn_injry_sev_id").isin(*INJURED) & F.col("prsn_nbr").isNotNull())
               .groupBy(*UNIT_KEY, "prsn_nbr")
               .agg(F.max((F.col("prsn_injry_sev_id") == L.KILLED).cast("int")).alias("killed"))
               .groupBy(*UNIT_KEY).agg(F.sum("killed").alias("deaths"), F.count("*").alias("injuries")))
    none = F.lit(0).cast("bigint")
    return (recorded.join(counted, list(UNIT_KEY), "left")
            .select(*UNIT_KEY, "recorded_deaths", F.coalesce("deaths", none).alias("counted_deaths"),
                    "recorded_injuries", F.coalesce("injuries", none).alias("counted_injuries"))
            .where(~F.col("recorded_deaths").eqNullSafe(F.col("counted_deaths"))
                   | ~F.col("recorded_injuries").eqNullSafe(F.col("counted_injuries"))))


CONTRADICTED_CASUALTIES_SQL = """
SELECT * FROM (
  SELECT crash_id, unit_nbr, max(death_cnt) AS recorded_deaths,
    (SELECT count(DISTINCT prsn_nbr) FROM crash_persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
       AND prsn_injry_sev_id = 'KILLED') AS counted_deaths,
    max(tot_injry_cnt) AS recorded_injuries,
    (SELECT count(DISTINCT prsn_nbr) FROM crash_persons p WHERE p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
       AND prsn_injry_sev_id IN ('POSSIBLE INJURY', 'SUSPECTED MINOR INJURY', 'SUSPECTED SERIOUS INJURY', 'KILLED'))
      AS counted_injuries
  FROM crash_units u WHERE unit_nbr IS NOT NULL GROUP BY crash_id, unit_nbr)
WHERE recorded_deaths IS DISTINCT FROM counted_deaths OR recorded_injuries IS DISTINCT FROM counted_injuries
"""
