"""Deliveries of crash records: merging them into the stored tables, and what that changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.sources.tables import (CHARGES, DAMAGES, ENDORSEMENTS, PERSONS, RESTRICTIONS, UNITS)
from roadlens.sources.versions import VersionedTables

COUNTS = {UNITS: "n_units", PERSONS: "n_persons", CHARGES: "n_charges", DAMAGES: "n_damages",
          ENDORSEMENTS: "n_endorsements", RESTRICTIONS: "n_restrictions"}


def crash_store(spark: SparkSession, name: str, location: str, tables: dict[str, DataFrame],
                parts: int = 16) -> VersionedTables:
    """A store of the crash tables by crash number, with the columns of ``tables``; it starts empty."""
    return VersionedTables(spark, name, location, {t: df.schema for t, df in tables.items()},
                           ["crash_id"], parts)


def merge_crash_delivery(store: VersionedTables, delivery: dict[str, DataFrame]) -> DataFrame:
    """Replace each crash of ``delivery`` as a whole, in all tables at once, and add new ones.

    A crash found in any delivered table loses its stored rows everywhere, also where the delivery has
    none for it any more.  Returns one row per stored crash: its rows per table, the person rows of
    killed people, and ``change``: ``added``, ``replaced`` or ``unchanged``.
    """
    replaced = store.replace_keys(delivery, report=True)

    def rows(df: DataFrame, **counted) -> DataFrame:
        columns = [*COUNTS.values(), "n_killed", "delivered", "existed"]
        return df.groupBy("crash_id").agg(*[
            F.sum(counted.get(c, F.lit(0))).cast("bigint").alias(c) for c in columns])

    one = F.lit(1)
    killed = F.when(F.col("prsn_injry_sev_id") == L.KILLED, 1).otherwise(0)
    parts = [rows(store.read(t), **{n: one}, **({"n_killed": killed} if t == PERSONS else {}))
             for t, n in COUNTS.items()]
    parts.append(rows(replaced, delivered=one, existed=F.col("existed").cast("int")))
    total = reduce(DataFrame.unionByName, parts).groupBy("crash_id").agg(*[
        F.sum(c).alias(c) for c in parts[0].columns[1:]])
    change = F.when(F.col("delivered") == 0, "unchanged").when(F.col("existed") > 0, "replaced") \
        .otherwise("added")
    return total.select("crash_id", change.alias("change"), "n_units", "n_persons", "n_killed", "n_charges",
                        "n_damages", "n_endorsements", "n_restrictions")


def withdraw_deliveries(store: VersionedTables, version: int) -> DataFrame:
    """Return all crash tables to an earlier kept ``version`` at once, when a delivery turns out to be wrong.

    Returns per table its rows before (``n_withdrawn``) and after (``n_restored``).  The withdrawn state
    stays a version like any other, so it can be restored in turn."""
    wrong = store.version()
    store.restore(version)

    def counts(number: int, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [store.read(t, number).agg(
            F.lit(t).alias("table_name"), F.count("*").alias(name)) for t in store.schemas])

    return counts(wrong, "n_withdrawn").join(counts(store.version(), "n_restored"), "table_name")
