"""One spelling for every label: find the commonest one and rewrite tables with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.quality import normal_form, string_columns


def spelling_changes(tables: dict[str, DataFrame]) -> DataFrame:
    """The spellings to replace in each string column: ``table_name``, ``column_name``, ``old_value``,
    ``new_value``, ``n_replaced`` (rows with the old one) and ``n_after`` (rows with the new one afterwards).

    Values that differ only in case or spaces are one label, whose commonest spelling wins; of equally
    common ones, the first in binary order.  Values are counted before they are compared, and the winner
    is an aggregate, so no label's spellings are ever collected.
    """
    def counts(name: str, df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"))
                          for c in string_columns(df)])
        return df.select(F.lit(name).alias("table_name"), F.inline(pairs))

    values = reduce(DataFrame.unionByName, [counts(name, df) for name, df in tables.items()]) \
        .where(F.col("old_value").isNotNull()).groupBy("table_name", "column_name", "old_value") \
        .agg(F.count("*").alias("n_replaced")).withColumn("label", normal_form(F.col("old_value")))
    label = ["table_name", "column_name", "label"]
    # The smallest of (-rows, spelling) is the commonest spelling, and the first of those on a tie.
    winners = values.groupBy(*label).agg(
        F.min(F.struct((-F.col("n_replaced")).alias("rank"), "old_value"))["old_value"].alias("new_value"),
        F.sum("n_replaced").alias("n_after"), F.count("*").alias("spellings")).where("spellings > 1")
    return values.join(winners, label).where("old_value <> new_value") \
        .select("table_name", "column_name", "old_value", "new_value", "n_replaced", "n_after")


def respelled(df: DataFrame, name: str, changes: DataFrame) -> DataFrame:
    """``df``, the table ``name``, with the replacements of ``changes`` made and nothing else changed.

    Only columns with a replacement are looked up.  ``changes`` should be a stored table: Spark then knows
    its size and sends it to every task if it is small, or shuffles both sides if it is not.
    """
    own = changes.where(F.col("table_name") == name)
    for (column,) in own.select("column_name").distinct().orderBy("column_name").collect():
        new = own.where(F.col("column_name") == column).select(
            F.col("old_value").alias("_old_value"), F.col("new_value").alias("_new_value"))
        df = df.join(new, F.col(column) == F.col("_old_value"), "left") \
            .withColumn(column, F.coalesce("_new_value", column)).drop("_old_value", "_new_value")
    return df
