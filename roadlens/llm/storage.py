"""Intermediate results kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's checkpoint folder.

    Later stages reread it from there, also after an executor is lost, and Spark removes the files
    when the result is no longer referenced (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, computed once, and marked for broadcasting only if it has at most ``most_rows``
    rows; otherwise Spark chooses how to join it."""
    df = stored(df)
    return F.broadcast(df) if df.count() <= most_rows else df
