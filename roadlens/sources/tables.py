"""Table names, schemas and loaders for stored crash and status tables.

Crash tables are stored one Parquet dataset per table under a base folder
(``<base>/<name>.parquet``).  Loading is lazy: Spark prunes columns and pushes filters into
the scan, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

UNITS = "crash_units"
PERSONS = "crash_persons"
CHARGES = "crash_charges"
DAMAGES = "crash_damages"
ENDORSEMENTS = "crash_endorsements"
RESTRICTIONS = "crash_restrictions"
RUN_STEPS = "run_steps"
RUN_LOG = "run_log"
RUN_EVENTS = "run_events"

CRASH_TABLES = (UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)

# Tables whose exact copies are removed before use; persons, endorsements and restrictions are
# kept as read (copied person rows count as separate people).
DEDUPLICATED = frozenset({UNITS, CHARGES, DAMAGES})

# Status table: eight nullable columns in this order.
STATUS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("parent_process", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
])
STATUS_COLUMNS = tuple(f.name for f in STATUS_SCHEMA.fields)
STATUS_KEY = ("parent_process", "process", "batch_id")

UNIT_KEY = ("crash_id", "unit_nbr")
PERSON_KEY = ("crash_id", "unit_nbr", "prsn_nbr")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


class CrashTables:
    """Lazy access to the crash and status tables under one base folder.

    ``units``, ``charges`` and ``damages`` come back without exact copies, the rest as stored.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def clean(self, name: str) -> DataFrame:
        df = self.raw(name)
        return df.dropDuplicates() if name in DEDUPLICATED else df

    @property
    def units(self) -> DataFrame:
        return self.clean(UNITS)

    @property
    def persons(self) -> DataFrame:
        return self.clean(PERSONS)

    @property
    def charges(self) -> DataFrame:
        return self.clean(CHARGES)

    @property
    def damages(self) -> DataFrame:
        return self.clean(DAMAGES)

    @property
    def run_steps(self) -> DataFrame:
        return self.raw(RUN_STEPS)

    @property
    def run_log(self) -> DataFrame:
        return self.raw(RUN_LOG)

    @property
    def run_events(self) -> DataFrame:
        return self.raw(RUN_EVENTS)
