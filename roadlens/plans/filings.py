"""Crash numbers that probably describe one accident, because they name largely the same vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.components import components
from roadlens.operators.relational import split_by_keys
from roadlens.session import stored

# Up to this many vehicles, crashes are matched by whole combinations of vehicles (at most 2^6 each).
FEW = 6


def crash_vehicles(units: DataFrame) -> DataFrame:
    """Each crash's distinct vehicle numbers, in upper case and without surrounding spaces: ``crash_id``
    and the sorted array ``vehicles``.  Crashes without any are left out."""
    return (units.select("crash_id", F.upper(F.trim("vin")).alias("vin")).where("vin <> ''")
            .groupBy("crash_id").agg(F.array_sort(F.collect_set("vin")).alias("vehicles")))


def _needed(a: Column, b: Column) -> Column:
    """How many vehicles two crashes with ``a`` and ``b`` of them must share to have half of all in common."""
    return F.ceil((a + b) / 3).cast("int")


def _links_of_few(sets: DataFrame) -> DataFrame:
    """Links between matching sets of at most ``FEW`` vehicles.

    Two sets match exactly if some combination of the needed size lies in both.  All sets with the same
    combination therefore match, so each is linked to the smallest id among them and never to all others,
    however many crashes name a placeholder for a vehicle.
    """
    size, other = F.col("size"), F.col("other")
    combinations = F.aggregate("vehicles", F.array(F.array().cast("array<string>")), lambda found, vin: F.concat(
        found, F.transform(found, lambda one: F.concat(one, F.array(vin)))))
    keys = stored(
        sets.where(size <= FEW)
        .select("id", "size", combinations.alias("all"),
                F.explode(F.sequence(F.ceil(size / 2).cast("int"), F.least(2 * size, F.lit(FEW)))).alias("other"))
        .select("id", "size", F.least(size, other).alias("low"), F.greatest(size, other).alias("high"),
                F.explode(F.filter("all", lambda one: F.size(one) == _needed(size, other))).alias("shared")))
    key = ["low", "high", "shared"]
    # Sets of two sizes match each other, not their own kind: there must be one of either size.
    least = stored(keys.groupBy(*key).agg(F.min("id").alias("least"), F.count("*").alias("n"),
                                          (F.min("size") < F.max("size")).alias("both_sizes"))
                   .where(F.when(F.col("low") == F.col("high"), F.col("n") > 1).otherwise(F.col("both_sizes")))
                   .drop("n", "both_sizes"))
    _, shared = split_by_keys(keys, least, key)  # most combinations are in one set only, and need not move
    # The extra key makes both sides shuffle anew, so that a combination in very many sets can be split.
    return shared.withColumn("split", F.xxhash64(*key)) \
        .join(least.withColumn("split", F.xxhash64(*key)), ["split", *key]).select("id", "least")


def _links_of_many(sets: DataFrame) -> DataFrame:
    """Links between matching sets of which at least one has more than ``FEW`` vehicles.

    With vehicles in a common order, rarest first, two matching sets share one of their first few: of
    ``size`` vehicles, all but the needed number less one.  Pairs found that way are compared in full.
    """
    able = sets.where(2 * F.col("size") > FEW)
    vins = able.select("id", F.explode("vehicles").alias("vin"))
    common = vins.groupBy("vin").agg(F.count("*").alias("n")).where("n > 1")
    ordered = vins.join(common, "vin").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "vin"))).alias("seen"))
    size = F.col("size")
    # Vehicles of no other crash would come first of all.  They match nothing and only use up places.
    smallest = F.greatest(F.ceil(size / 2).cast("int"), F.when(size <= FEW, FEW + 1).otherwise(0))
    places = F.size("seen") - _needed(size, smallest) + 1
    first = stored(able.join(ordered, "id").where(places > 0)
                   .select("id", "size", "vehicles", F.explode(F.slice("seen", F.lit(1), places)).alias("at"))
                   .select("id", "size", "vehicles", F.col("at.vin").alias("vin")))
    a, b = first.alias("a"), first.alias("b")
    shared = F.size(F.array_intersect("a.vehicles", "b.vehicles"))
    return (a.join(b, F.expr(f"a.vin = b.vin AND a.id < b.id AND greatest(a.size, b.size) > {FEW} "
                             "AND a.size <= 2 * b.size AND b.size <= 2 * a.size"))
            .where(shared >= _needed(F.col("a.size"), F.col("b.size")))
            .select(F.col("b.id").alias("id"), F.col("a.id").alias("least")).distinct())


def double_reported_crashes(units: DataFrame) -> DataFrame:
    """Crashes of which others name largely the same vehicles, with the smallest number of their group.

    Two crashes match when at least half of all their vehicles are in both; chains of matches form a group.
    Only crashes in a group of two or more are returned, with ``accident_id`` and ``n_vehicles``.
    """
    crashes = stored(crash_vehicles(units))
    sets = stored(crashes.groupBy("vehicles").agg(F.min("crash_id").alias("id"), F.count("*").alias("n_crashes"))
                  .withColumn("size", F.size("vehicles")))
    links = _links_of_few(sets).unionByName(_links_of_many(sets))
    found = stored(components(links, "id", "least"))
    group = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    return (sets.join(group, sets["id"] == group["node"], "left")
            .where(F.col("component").isNotNull() | (F.col("n_crashes") > 1))
            .select("vehicles", F.coalesce("component", "id").alias("accident_id"))
            .join(crashes, "vehicles")
            .select("crash_id", "accident_id", F.size("vehicles").cast("bigint").alias("n_vehicles")))
