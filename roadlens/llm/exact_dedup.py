"""Exact de-duplication of documents by recipes of content-defined chunks.

Each text is cut where its content says so (at the first full stop or line end after a minimum
length), so equal passages give equal chunks wherever they stand.  A chunk's identifier is a
128-bit hash that is checked against the chunk texts themselves: each distinct chunk travels once,
and an identifier with two texts makes the job start again with other hash seeds.  From then on
documents are compared by their short, ordered lists of identifiers, and no text moves again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored
from roadlens.llm.text import ascii_lower, id_and_text, one_of_each, row_key


def chunks(text: Column, least: int = 512, most: int = 4096) -> Column:
    """``text`` cut after the first full stop or line end beyond ``least`` characters, or after
    ``most`` characters where there is none.  Joined together the chunks are the text."""
    cut = rf"(?s).{{{least},{most - 1}}}?[.\n]|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def identifier(chunk: Column, seed: int) -> Column:
    """A 128-bit hash of ``chunk`` as two numbers."""
    return F.array(F.xxhash64(F.lit(2 * seed), chunk), F.xxhash64(F.lit(2 * seed + 1), chunk))


def ambiguous_identifiers(identified: DataFrame) -> DataFrame:
    """The values of ``id`` that stand for more than one text in ``identified`` (id, chunk)."""
    distinct = identified.select("id", "chunk").distinct()
    return distinct.groupBy("id").count().where("count > 1").select("id")


def _verified_seed(texts: DataFrame) -> int:
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    seed = 0
    while not ambiguous_identifiers(
            pieces.select(identifier(F.col("chunk"), seed).alias("id"), "chunk")).isEmpty():
        seed += 1
    return seed


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of its group),
    ``group_size``, ``kept`` (whether this is the row that stays) and ``text_sha256`` of the
    lower-cased text.  A null text counts as empty, and all empty texts are equal.  Ids are
    expected to be unique: rows that repeat an id share its verdict.  A row with a null id stays
    only where its whole group has none.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", ascii_lower(F.col("text")))
    seed = _verified_seed(texts)
    recipes = stored(texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.flatten(F.transform(chunks(F.col("text")), lambda c: identifier(c, seed)))
        .alias("recipe")))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    # The extra key makes both sides of the join shuffle anew, so that adaptive execution can
    # split the documents of one very large group over several tasks.
    keyed = groups.select(F.xxhash64("recipe").alias("recipe_key"), "recipe", "keep_id",
                          "group_size")
    return recipes.withColumn("recipe_key", F.xxhash64("recipe")) \
        .join(keyed, ["recipe_key", "recipe"]) \
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                          ) -> DataFrame:
    """One row of each group of :func:`exact_duplicates`: the one with the largest id, or any of them
    where several rows have that id or none has one."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.concat_ws(":", "text_sha256", F.col("doc_id").cast("string")).alias("row_key"))
    return one_of_each(docs, row_key(docs[id_col], ascii_lower(docs[text_col])), kept)
