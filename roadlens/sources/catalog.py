"""Catalog tables: the status table and other stored results.

Tables are external Parquet tables whose files live under a caller-supplied folder.  Replacing a
table's contents never overwrites the files being read: the new contents are written to a new
version folder and the table is then pointed at it in one catalog operation, so readers see
either the old rows or the new ones, never a mix and never missing files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens.sources.tables import STATUS_SCHEMA


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def storage_folder(spark: SparkSession, path: str):
    """A folder's Hadoop path and file system, so that any storage Spark can write to will do."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the present contents of table ``name``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}")
    return described.where("col_name = 'Location'").first()["data_type"].rstrip("/")


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, location: str
                           ) -> DataFrame:
    """Create an empty external Parquet table unless one of that name exists; return its rows.

    An existing table is left exactly as it is, rows and schema.
    """
    if not table_exists(spark, name):
        spark.createDataFrame([], schema).write.mode("ignore").format("parquet") \
            .option("path", f"{location.rstrip('/')}/v-{uuid.uuid4().hex}").saveAsTable(name)
    return spark.table(name)


def create_status_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the empty status table with its fixed eight-column schema unless it exists."""
    return create_table_if_absent(spark, name, STATUS_SCHEMA, location)


def replace_table_contents(spark: SparkSession, name: str, df: DataFrame, location: str
                           ) -> DataFrame:
    """Store ``df`` as the new contents of table ``name`` without disturbing its readers.

    The rows are written to a fresh version folder under ``location``; only when that write has
    committed is the table switched to it (created if absent).  A failure before the switch
    leaves the table unchanged.  Earlier version folders are kept for readers still using them.
    """
    version = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version, source="parquet")
    return spark.table(name)


def save_table(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Store a job's result table (new contents replace old ones as in
    :func:`replace_table_contents`) and return the stored rows."""
    return replace_table_contents(spark, name, df, location)
