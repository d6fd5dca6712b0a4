"""Numbering rows in order without bringing a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored


def numbered(df: DataFrame, key: Column, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: how many rows of the same ``key`` come earlier in ``order``.

    The rows are sorted over all tasks, so a key with very many rows is dealt among several.  A row's
    number is its place in its task and the sizes of the key's parts in the tasks before.
    """
    rows = stored(df.withColumn("_key", key).orderBy("_key", *order)
                  .withColumn("_row", F.monotonically_increasing_id())) \
        .withColumn("_task", F.shiftright("_row", 33))
    before = Window.partitionBy("_key").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_key", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0).cast("bigint"))).drop("_n")
    return rows.join(parts, ["_key", "_task"]) \
        .withColumn(name, F.col("_row") - F.col("_first") + F.col("_before")) \
        .drop("_key", "_task", "_row", "_first", "_before")
