"""Approximate summaries and sampling for quick sizing at scale.

These run in one pass with bounded per-task state: HyperLogLog++ for distinct counts, Greenwald-
Khanna summaries for quantiles, and a hash of the row for reproducible sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators import relational as R


def age_quartiles(persons: DataFrame, group: str = "prsn_injry_sev_id", value: str = "prsn_age",
                  accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of ``value`` per group.

    ``percentile_approx`` returns values present in the group, with rank error at most
    ``1/accuracy`` of the group size; NULL values are ignored and groups without values vanish.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (persons.where(F.col(value).isNotNull()).groupBy(group).agg(q.alias("_q"))
            .select(group, *[F.col("_q")[i].cast("int").alias(n)
                             for i, n in enumerate(("q25", "q50", "q75"))]))


def frequent_values(df: DataFrame, col: str, min_share: float = 0.01,
                    name: str = "n_units_est") -> DataFrame:
    """Values of ``col`` (NULL excluded) holding at least ``min_share`` of all rows, with counts.

    Counts come from a grouped count, which Spark aggregates map-side: each map task sends one
    row per distinct value, so the shuffle is as small as a sketch's and the counts are exact
    (well inside any approximation bound).  The row total is a scalar subquery.
    """
    total = R.count_all(df, "_total").scalar()
    counted = R.count_by(df, col, name)
    return counted.where(F.col(col).isNotNull() & (F.col(name) >= F.lit(min_share) * total))


def row_uniform(cols, seed: int) -> Column:
    """A number in [0, 1) derived from the row's values and ``seed``; the same row always gets
    the same number, whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def stratified_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Because every row's draw is independent, the sample is stratified in the sense that each
    stratum keeps about ``fraction`` of its rows.  Draws come from a hash of the whole row and
    the seed, so the same seed and rows give the same sample on any cluster layout; exact copies
    share a draw, so the input should be de-duplicated first.
    """
    return df.where(row_uniform(df.columns, seed) < fraction)
