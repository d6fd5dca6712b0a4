"""Column expressions on document text that several jobs share.

A word is a maximal run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """The id, the text (null as empty) and ``others`` of each row, under the names ``doc_id``,
    ``text`` and their own; further columns of ``docs`` are left behind."""
    return docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       *[docs[c].alias(c) for c in others])


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array where there are none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, SPACE_RUN))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (an array, not empty), it and all before it, combined: a running total, say.

    Each step combines every result with the one twice as far before it as in the last step, so an array
    of n values takes log n passes over it."""
    def widen(done: Column, step: Column) -> Column:
        back = F.pow(F.lit(2), step).cast("int")
        return F.transform(done, lambda x, i: F.when(i < back, x).otherwise(combine(F.get(done, i - back), x)))

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")), values, widen)


def unused(docs: DataFrame, *names: str) -> list[str]:
    """``names``, changed where needed so that no column of ``docs`` has them."""
    taken = {c.lower() for c in docs.columns}
    mark = next("_" * n for n in range(1, len(taken) + 2) if not any("_" * n + name in taken for name in names))
    return [mark + name for name in names]


def row_key(id_: Column, text: Column) -> Column:
    """Tells rows apart whose ids can be null or repeated: rows share a key only if both their id and
    their text (null as empty) are equal."""
    return F.concat_ws(":", F.sha2(F.coalesce(text, F.lit("")), 256), id_.cast("string"))


def one_of_each(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``key`` that is among the ``row_key`` values of ``chosen``."""
    (name,) = unused(docs, "row_key")
    return docs.withColumn(name, key).join(chosen.select(F.col("row_key").alias(name)), name, "left_semi") \
        .dropDuplicates([name]).drop(name)


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not among the ``doc_id`` values of ``rejected``."""
    (gone,) = unused(docs, "rejected_id")
    rejected = rejected.select(F.col("doc_id").alias(gone))
    return docs.join(rejected, docs[id_col] == rejected[gone], "left_anti")
