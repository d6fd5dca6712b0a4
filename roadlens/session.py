"""Session settings and the shared working folder.

Jobs write durable outputs (report folders, tables, checkpoints) under the folder the cluster
names in ``spark.checkpoint.dir``.  On a local master with no such setting a fresh temporary
folder is taken instead; on a cluster the setting is required, because a machine-local folder
would not be visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a session for these jobs should carry.  Adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time (the catch-all crash number holds a
# large share of person rows); UTC keeps calendar dates and hours stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20,
                           minimum: int = 8) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    About one partition per ``target_bytes`` of input; adaptive execution then coalesces small
    partitions and splits skewed ones at run time.  For 100 TB this gives about 400,000, which
    keeps each shuffle block well inside executor memory.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "roadlens", extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    The number of shuffle partitions is left as the cluster sets it unless the caller gives one (see
    :func:`shuffle_partitions_for`).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """The session setting ``key`` is ``value`` within the block and what it was before afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When neither is set and
    the master is local, a fresh temporary folder is taken and registered; on a cluster an unset
    folder is an error.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    try:
        sc = spark.sparkContext
    except Exception as exc:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from exc
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder: later steps read it from there, also after an
    executor is lost.  Set ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have it removed when
    it is no longer referenced."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df``, written once as Parquet to the shared folder (or below ``folder``) and read from there.  Spark
    then knows its size before it plans a join, and sends a small result to all tasks instead of shuffling the
    other side."""
    path = f"{folder or work_path(df.sparkSession, 'written')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for one job's outputs."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "roadlens", *parts)
