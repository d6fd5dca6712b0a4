"""Streaming jobs over crash rows: running report figures and a de-duplicated charge table.

Rows land as files and are read as a stream.  Exact copies may land in different micro-batches;
jobs that must count a copy once look new rows up in the table that they have stored so far, so
copies are dropped across micro-batches and restarts without any streaming state.  Persons are never de-duplicated: copied person rows count as separate people.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import labels as L
from roadlens.functions import predicates as P
from roadlens.sources import catalog as CAT
from roadlens.sources.tables import UNIT_KEY
from roadlens.sources.versions import read_version
from roadlens.streaming.common import append_new_rows, keyed_table, merge_keyed_rows, start

COUNT_SCHEMA = T.StructType([T.StructField("n_units", T.LongType())])
CRASH_COUNT_SCHEMA = T.StructType([T.StructField("crash_id", T.LongType()),
                                   T.StructField("n", T.LongType())])
ZIP_COUNT_SCHEMA = T.StructType([T.StructField("drvr_zip", T.StringType()),
                                 T.StructField("n_persons", T.LongType())])


def _start_distinct_rows(spark: SparkSession, rows: DataFrame, table: str, location: str, checkpoint: str,
                         trigger: dict | None) -> StreamingQuery:
    """Keep each distinct row of a stream once in ``table``.  Neighbouring crash numbers lie together, so a
    micro-batch of recent crashes is compared with few stored parts."""
    target = keyed_table(spark, table, location, rows.schema, ("crash_id",), parts=64, together=10_000)

    def add(batch: DataFrame, epoch_id: int) -> None:
        append_new_rows(target, batch, str(epoch_id))

    return start(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger)


def start_motorcycle_units(spark: SparkSession, units: DataFrame, table: str, location: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the distinct motorcycle unit rows in ``table``, for :func:`motorcycle_count`."""
    return _start_distinct_rows(spark, units.where(F.col("veh_body_styl_id") == L.MOTORCYCLE), table, location,
                                checkpoint, trigger)


def motorcycle_count(spark: SparkSession, table: str) -> DataFrame:
    """The number of stored motorcycle rows, 0 before any has landed."""
    if not CAT.table_exists(spark, table):
        return spark.createDataFrame([(0,)], COUNT_SCHEMA)
    return read_version(spark, table).agg(F.count("*").alias("n_units"))


def start_male_death_counts(spark: SparkSession, persons: DataFrame, table: str, location: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain killed-male person rows per crash in ``table`` (copies count)."""
    per_crash = (persons.where((F.col("prsn_gndr_id") == L.MALE)
                               & (F.col("prsn_injry_sev_id") == L.KILLED))
                 .groupBy("crash_id").agg(F.count(F.lit(1)).alias("n")))

    target = keyed_table(spark, table, location, CRASH_COUNT_SCHEMA, ("crash_id",))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_keyed_rows(target, batch)

    writer = (per_crash.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    return start(writer, trigger)


def crashes_over(spark: SparkSession, table: str, threshold: int = 2) -> DataFrame:
    """Crashes in the per-crash table with more than ``threshold`` rows (one row: n_crashes)."""
    if not CAT.table_exists(spark, table):
        return spark.createDataFrame([(0,)], "n_crashes bigint")
    return read_version(spark, table).agg(F.count_if(F.col("n") > threshold).alias("n_crashes"))


def start_alcohol_zips(spark: SparkSession, persons: DataFrame, units: DataFrame, table: str,
                       location: str, checkpoint: str, trigger: dict | None = None
                       ) -> StreamingQuery:
    """Maintain per-ZIP counts of person rows joined to alcohol-related units.

    ``units`` is the static, de-duplicated unit table.  Its alcohol-related rows are reduced to
    unit keys with a weight (how many distinct unit rows share the key) and written once to a new
    folder next to the target table, so each micro-batch joins against that small stored table
    instead of de-duplicating the units again.
    """
    static_path = f"{location.rstrip('/')}-alcohol-unit-keys-{uuid.uuid4().hex}"
    (units.where(P.has_alcohol_factor()).groupBy(*UNIT_KEY)
     .agg(F.count(F.lit(1)).alias("w")).write.mode("errorifexists").parquet(static_path))
    alcohol_keys = spark.read.parquet(static_path)
    per_zip = (persons.where(F.col("drvr_zip").isNotNull())
               .join(alcohol_keys, on=list(UNIT_KEY), how="inner")
               .groupBy("drvr_zip").agg(F.sum("w").alias("n_persons")))

    target = keyed_table(spark, table, location, ZIP_COUNT_SCHEMA, ("drvr_zip",))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_keyed_rows(target, batch)

    writer = (per_zip.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    return start(writer, trigger)


def start_charge_ingest(spark: SparkSession, charges: DataFrame, table: str, location: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Add each distinct charge row once to ``table``, across micro-batches and restarts; read it with
    :func:`roadlens.sources.versions.read_version`."""
    return _start_distinct_rows(spark, charges, table, location, checkpoint, trigger)


# What the alcohol-ZIP stream leaves behind once every person row has been consumed.
ALCOHOL_ZIPS_SQL = """
SELECT p.drvr_zip, CAST(count(*) AS BIGINT) AS n_persons
FROM (SELECT DISTINCT * FROM crash_units) u
JOIN crash_persons p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
WHERE p.drvr_zip IS NOT NULL
  AND (u.contrib_factr_1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
    OR u.contrib_factr_2_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
    OR u.contrib_factr_p1_id IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL'))
GROUP BY p.drvr_zip
"""
