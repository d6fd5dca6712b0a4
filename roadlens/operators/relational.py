"""Reusable relational operators: counting, top-k, rank bands, top row per group, key joins.

Design rules that keep these operators safe at scale:

* Aggregations are plain ``groupBy().agg()`` so Spark aggregates map-side before the shuffle;
  a key holding a third of all rows is collapsed in every map task before it moves.
* "Top row per group" is an aggregate of a ``struct`` (measure, tie-breaker) rather than a
  window, so no group is ever gathered into one task.
* Top-k and rank bands use ``orderBy().limit()``, which Spark runs as a per-partition top-k
  followed by a merge of at most ``k`` rows per partition; nothing unbounded reaches one task.
* Broadcast hints are given only to sides whose size is bounded by a literal ``limit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_all(df: DataFrame, name: str = "n") -> DataFrame:
    """Global row count; always exactly one row."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key; NULL forms its own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_keys(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Exact number of distinct values of ``key``, NULL counting as one value."""
    return count_all(df.select(key).distinct(), name)


def count_groups_having(df: DataFrame, key: str, predicate, name: str = "n") -> DataFrame:
    """Count the groups of ``key`` whose row count ``c`` satisfies ``predicate(c)``."""
    per_group = count_by(df, key, "_group_rows")
    return count_all(per_group.where(predicate(F.col("_group_rows"))), name)


def sum_or_zero(df: DataFrame, col: str, name: str) -> DataFrame:
    """One-row total of an integer column; 0 (not NULL) over no rows."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(name))


def ranked_order(measure: str, key: str) -> list[Column]:
    """Measure descending (NULL last), then key ascending (NULL last): a total order for ties."""
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest measure, ties by key; rows come back in rank order."""
    return df.orderBy(*ranked_order(measure, key)).limit(k)


def top_k_values(df: DataFrame, col: str, k: int, weight: str | None = None) -> DataFrame:
    """The ``k`` commonest values of ``col`` (NULL is a value that sorts last among ties).

    Rows count once each, or ``weight`` times when a weight column is given (for inputs that are
    already counts).  The result has at most ``k`` rows, so callers may broadcast it.
    """
    if weight is None:
        counted = count_by(df, col, "_value_rows")
    else:
        counted = df.groupBy(col).agg(F.sum(weight).alias("_value_rows"))
    return top_k(counted, "_value_rows", col, k).select(col)


def rank_band(df: DataFrame, measure: str, key: str, lo: int, hi: int,
              position: str | None = None) -> DataFrame:
    """Rows numbered ``lo`` to ``hi`` (inclusive) by measure descending, ties by key.

    Numbers are unique (row_number).  Only the first ``hi`` rows are ever ranked, which Spark
    computes as a bounded top-k, so the window below sees at most ``hi`` rows.
    """
    if hi < lo or hi < 1:
        return df.limit(0).withColumn(position or "_position", F.lit(None).cast("int"))
    head = top_k(df, measure, key, hi)
    numbered = head.withColumn(
        "_position", F.row_number().over(Window.orderBy(*ranked_order(measure, key))))
    band = numbered.where(F.col("_position").between(lo, hi)).orderBy("_position")
    if position:
        return band.withColumnRenamed("_position", position)
    return band.drop("_position")


def top_per_group(df: DataFrame, group_keys, measure: str, tie: str) -> DataFrame:
    """For each group, the row with the largest ``measure``; ties go to the smaller ``tie``.

    NULL ``tie`` values lose ties.  Computed as ``min(struct(-measure, tie is null, tie))``,
    an aggregate with a map-side partial step: no group is collected into one task.
    """
    group_keys = [group_keys] if isinstance(group_keys, str) else list(group_keys)
    best = F.min(F.struct(
        (-F.col(measure)).alias("neg"),
        F.col(tie).isNull().alias("tie_null"),
        F.col(tie).alias("tie"),
    )).alias("_best")
    return (df.groupBy(*group_keys).agg(best)
              .select(*group_keys, F.col("_best.tie").alias(tie),
                      (-F.col("_best.neg")).alias(measure)))


def in_top_values(summary: DataFrame, col: str, k: int, weight: str, name: str) -> DataFrame:
    """``summary`` with ``name``: whether the row's ``col`` is one of its ``k`` commonest values, each row
    counting ``weight`` times (NULL can take a place but is never in).

    The values are ranked over the rows of ``summary``, which must be counts per combination of labels:
    such a table does not grow with the data, and one task sorts it.
    """
    total = F.sum(weight).over(Window.partitionBy(col))
    by_total = Window.orderBy(F.desc("_total"), F.asc_nulls_last(col))
    return summary.withColumn("_total", total).withColumn("_place", F.dense_rank().over(by_total)) \
        .withColumn(name, F.col(col).isNotNull() & (F.col("_place") <= k)).drop("_total", "_place")


def split_by_keys(rows: DataFrame, chosen: DataFrame, key, words: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` is surely not in ``chosen``, and those that may have one of its
    keys.  NULL is a key value like any other.

    All tasks get a table of ``words`` long integers at most, in which one bit stands for the hash of a key.
    So no row is shuffled, however many keys there are; keys that share a bit with a chosen one come
    with the second part.
    """
    kinds = rows.select(*key).unionByName(chosen.select(*key)).schema
    bit = F.pmod(F.xxhash64(*[F.col(k).cast(kinds[k].dataType) for k in key]), F.lit(64 * words))
    place, offset = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    marks = chosen.select(place.alias("mark_place"), F.expr("1L").alias("one"), offset.alias("offset")) \
        .groupBy("mark_place").agg(F.bit_or(F.expr("shiftleft(one, offset)")).alias("mark_bits"))
    looked_up = rows.join(F.broadcast(marks), place == F.col("mark_place"), "left")
    may_be = F.coalesce(F.getbit("mark_bits", offset) == 1, F.lit(False))
    return looked_up.where(~may_be).select(*rows.columns), looked_up.where(may_be).select(*rows.columns)
