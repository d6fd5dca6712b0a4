"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (node, link) with ``least``, the smallest link of each node or the node itself.

    The extra key makes both sides of the join shuffle anew, so that adaptive execution can split the
    edges of a node that very many others link to."""
    least = edges.groupBy("node").agg(F.min("link").alias("least")).select(
        F.xxhash64("node").alias("node_key"), "node", F.least("node", "least").alias("least"))
    return edges.withColumn("node_key", F.xxhash64("node")).join(least, ["node_key", "node"])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "link").cast("decimal(38,0)")))
                 .first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The ``component`` of each ``node`` that ``links`` (columns ``a`` and ``b``) connect to a smaller
    one: the smallest node it can reach.  Nodes missing from the result are the smallest of theirs.

    Alternates two steps until nothing changes: each node links its larger neighbours to its smallest
    one, then its smaller neighbours.  Every step keeps what is connected and shortens paths.
    """
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("link"))
                   .where("node <> link").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("link").alias("node"), F.col("node").alias("link")))
        larger = _with_least(both).where("link > node").select(
            F.col("link").alias("node"), F.col("least").alias("link")).distinct()
        smaller = _with_least(larger)
        edges = stored(smaller.select(F.col("link").alias("node"), F.col("least").alias("link"))
                       .unionByName(smaller.select("node", F.col("least").alias("link")))
                       .where("node <> link").distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select("node", F.col("link").alias("component"))
