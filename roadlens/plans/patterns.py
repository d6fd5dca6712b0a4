"""Combinations of circumstances that occur together in crashes, and how deadly they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.session import stored

NO_ITEM = ("NA", "UNKNOWN")


def crash_items(units: DataFrame) -> DataFrame:
    """Each crash's distinct body styles and contributing factors, over all its units and without
    placeholders: ``crash_id`` and ``item``."""
    labels = F.array(F.struct(F.lit("STYLE: ").alias("kind"), F.col("veh_body_styl_id").alias("label")),
                     *[F.struct(F.lit("FACTOR: ").alias("kind"), F.col(c).alias("label"))
                       for c in L.FACTOR_COLUMNS])
    return units.select("crash_id", F.inline(labels)) \
        .where(F.col("label").isNotNull() & ~F.col("label").isin(*NO_ITEM)) \
        .select("crash_id", F.concat("kind", "label").alias("item")).distinct()


def frequent_sets(items: DataFrame, marked: DataFrame, basket: str, least: int) -> DataFrame:
    """Every set of one or more items that at least ``least`` baskets hold in full.

    ``items`` has distinct rows of ``basket`` and ``item``, ``marked`` distinct baskets.  Returned are
    ``items`` in ascending binary order, ``n`` (baskets with all of them) and ``n_marked`` (marked ones
    among these).  Sets grow by one item in each pass.  A set can only be frequent if the one that it has
    grown from is, so the others are dropped on the way; there is no limit on the size of a set.
    """
    counts = [F.sum("n").alias("n"), F.sum("n_marked").alias("n_marked")]
    common = items.groupBy("item").count().where(F.col("count") >= least).select("item")
    # Baskets that are equal but for rare items become one row, which counts for all of them.
    sets = stored(
        items.join(common, "item", "left_semi")
        .groupBy(basket).agg(F.array_sort(F.collect_list("item")).alias("rest"))
        .join(marked.select(basket, F.lit(1).alias("mark")), basket, "left")
        .select("rest", F.lit(1).alias("n"), F.coalesce("mark", F.lit(0)).alias("n_marked"))
        .groupBy("rest").agg(*counts).withColumn("items", F.array().cast("array<string>")))
    found = []
    while True:
        # Each set grows by each item of its basket that comes later in order.
        larger = sets.select("items", "n", "n_marked", "rest", F.posexplode("rest").alias("at", "item")) \
            .select(F.concat("items", F.array("item")).alias("items"), "n", "n_marked",
                    F.expr("slice(rest, at + 2, size(rest))").alias("rest"))
        frequent = stored(larger.groupBy("items").agg(*counts).where(F.col("n") >= least))
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        # The extra key makes both sides shuffle anew, so that a set in very many baskets can be split.
        sets = stored(larger.where(F.size("rest") > 0).withColumn("items_key", F.xxhash64("items")).join(
            frequent.select(F.xxhash64("items").alias("items_key"), "items"), ["items_key", "items"],
            "left_semi"))


def fatal_crash_patterns(units: DataFrame, persons: DataFrame, percent: int = 1) -> DataFrame:
    """The sets of body styles and contributing factors that at least ``percent`` of all crashes show,
    and ``lift``: how many times likelier a death is in these than in any crash (null without deaths)."""
    crashes = units.select("crash_id").distinct()
    fatal = persons.where(F.col("prsn_injry_sev_id") == L.KILLED).select("crash_id").distinct() \
        .join(crashes, "crash_id", "left_semi")
    total, n_fatal = crashes.count(), fatal.count()
    sets = frequent_sets(crash_items(units), fatal, "crash_id", max(1, -(-total * percent // 100)))
    share = F.lit(n_fatal / total if n_fatal else None).cast("double")
    return sets.select("items", F.col("n").alias("n_crashes"), F.col("n_marked").alias("n_fatal"),
                       (F.col("n_marked") / F.col("n") / share).alias("lift"))
