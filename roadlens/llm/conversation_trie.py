"""The trie of all beginnings that conversations share.

Conversations are cut into blocks of a fixed number of turns.  Those that agree in everything up to a
block are told apart by the digest of the whole block first.  Only where their blocks differ are the
turns inside compared one by one; elsewhere one conversation stands for all.  Digests are 128 bits wide
and combine by exclusive or, each turn being hashed with its place, so that a very long conversation
can be digested in parts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.ordering import numbered
from roadlens.llm.storage import stored

SPAN = 1024
BLOCK_KEY = ["block", "a_before", "b_before", "a", "b"]


class Trie(NamedTuple):
    """``nodes``, one row per distinct beginning, and ``ends``, the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _xor(name: str, over=None) -> Column:
    total = F.bit_xor(name)
    return F.coalesce(total if over is None else total.over(over), F.lit(0).cast("bigint"))


def _sum(name: str, over=None) -> Column:
    total = F.sum(name)
    return F.coalesce(total if over is None else total.over(over), F.lit(0).cast("bigint"))


def _digested(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's turns from depth 1, as digests, below one at depth 0 that all share."""
    hashes = [F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2)]
    small = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", hashes[0].alias("a"),
                         hashes[1].alias("b"), F.length("text").cast("bigint").alias("chars"))
    root = conversations.select("conv_id", F.lit(False).alias("is_turn"), *[
        F.lit(0).cast(small.schema[c].dataType).alias(c) for c in ("turn", "a", "b", "chars")])
    placed = numbered(small.unionByName(root), F.col("conv_id"),
                      [F.col("is_turn"), F.asc_nulls_first("turn"), F.col("a"), F.col("b")], "depth")
    return placed.select("conv_id", "depth", "chars", *[
        F.xxhash64(F.lit(seed), "depth", "a", "b").alias(c) for seed, c in ((3, "a"), (4, "b"))])


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks, with their digests and those of all turns before them.

    What lies before is added up over spans of many blocks first, so that no task needs all blocks of
    one conversation."""
    totals = [_xor("a").alias("a"), _xor("b").alias("b"), _sum("chars").alias("chars")]
    blocks = turns.groupBy("conv_id", "block").agg(*totals).withColumn("span", F.floor(F.col("block") / SPAN))

    def before(df: DataFrame, keys: list[str], order: str, suffix: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({f"a{suffix}": _xor("a", earlier), f"b{suffix}": _xor("b", earlier),
                               f"chars{suffix}": _sum("chars", earlier)})

    spans = before(blocks.groupBy("conv_id", "span").agg(*totals), ["conv_id"], "span", "_spans") \
        .drop("a", "b", "chars")
    within = before(blocks, ["conv_id", "span"], "block", "_within")
    return within.join(spans, ["conv_id", "span"]).select(
        "conv_id", "block", "a", "b", "chars",
        F.col("a_spans").bitwiseXOR(F.col("a_within")).alias("a_before"),
        F.col("b_spans").bitwiseXOR(F.col("b_within")).alias("b_before"),
        (F.col("chars_spans") + F.col("chars_within")).alias("chars_before"))


def _looked_up(df: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``df`` with the columns of ``table``, which has one row per ``keys``.  The extra key makes both
    sides shuffle anew, so that adaptive execution can split the rows of ``df`` that share a key."""
    return df.withColumn("looked_up", F.xxhash64(*keys)).join(
        table.withColumn("looked_up", F.xxhash64(*keys)), ["looked_up", *keys], how).drop("looked_up")


def _told_apart(blocks: DataFrame) -> DataFrame:
    """The distinct blocks: how many conversations hold each (``n_convs``), the smallest of these, and
    whether others that agree so far go on differently (``diverges``)."""
    distinct = blocks.groupBy(*BLOCK_KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                              F.min("chars_before").alias("chars_before"))
    before = BLOCK_KEY[:3]
    siblings = distinct.groupBy(*before).agg((F.count("*") > 1).alias("diverges"))
    return _looked_up(distinct, siblings, before)


def _steps(turns: DataFrame, distinct: DataFrame) -> DataFrame:
    """The turns of the distinct blocks, each with the digests of all turns before it (``_from``) and
    including it (``_to``)."""
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    rows = turns.join(distinct.drop("a", "b"), ["conv_id", "block"])
    to = {c: F.col(f"{c}_before").bitwiseXOR(_xor(c, so_far)) for c in ("a", "b")}
    return rows.select("conv_id", "block", "depth", "diverges", "n_convs", "chars",
                       (F.col("chars_before") + _sum("chars", so_far) - F.col("chars")).alias("chars_from"),
                       *[to[c].alias(f"{c}_to") for c in to],
                       *[to[c].bitwiseXOR(F.col(c)).alias(f"{c}_from") for c in to])


def _by_node(steps: DataFrame, totals: list[str], of_smallest: list[str]) -> DataFrame:
    """One row per node: the steps of diverging blocks are grouped by the digest of all turns so far,
    with sums of ``totals``; all other steps are nodes as they are."""
    node = ["depth", "a_to", "b_to"]
    grouped = steps.where("diverges").groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in totals],
        *[F.min_by(c, "conv_id").alias(c) for c in of_smallest])
    return steps.where("NOT diverges").select(*grouped.columns).unionByName(grouped)


def _linked(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children`` and ``parent_conv_id``."""
    below = nodes.where("depth > 0")
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("a_from").alias("a_to"),
                             F.col("b_from").alias("b_to")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a_to").alias("a_from"),
                           F.col("b_to").alias("b_from"), F.col("conv_id").alias("parent_conv_id"))
    return _looked_up(nodes.join(children, ["depth", "a_to", "b_to"], "left"), parents,
                      ["depth", "a_from", "b_from"], "left").fillna(0, ["n_children"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                block_turns: int = 8) -> Trie:
    """Every distinct beginning of the conversations, from the empty one at depth 0, as a node.

    ``nodes`` has ``conv_id``, the smallest conversation with that beginning, which with ``depth``
    identifies the node; ``parent_conv_id`` (null at depth 0); ``n_convs``, ``n_children``; and for the
    node with all below it ``n_leaves`` and ``saved_chars``, the characters that need not be stored
    again where conversations share turns.  ``ends`` has ``end_conv_id``, ``conv_id`` and ``depth``: each
    conversation and the node that is all of it.

    Turns go by their number, null first, and those with equal numbers in a fixed order.  A null role or
    text counts as empty.  ``conversations`` (``conv_id``) names those without turns, too.  Turns without
    a conversation id belong to none and are left out.
    """
    given = turns.select(turns[id_col].alias("conv_id"), turns[turn_col].alias("turn"), *[
        F.coalesce(turns[c], F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]) \
        .where("conv_id IS NOT NULL")
    named = given.select("conv_id") if conversations is None else \
        given.select("conv_id").unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    placed = stored(_digested(given, named.distinct())
                    .withColumn("block", F.floor(F.col("depth") / block_turns)))
    blocks = stored(_blocks(placed))
    steps = stored(_steps(placed, _told_apart(blocks)))
    nodes = stored(_linked(_by_node(steps, ["n_convs"], ["a_from", "b_from", "chars", "chars_from"])))

    # A conversation's own nodes are those where it is the smallest: all from some depth on.  What it
    # shares with smaller ones lies before.  Sums of this over the conversations of a node tell what is
    # saved below it, without walking the trie.
    own = nodes.groupBy("conv_id").agg(F.sum("chars").alias("own"),
                                       F.max((F.col("n_children") == 0).cast("bigint")).alias("leaves"))
    whole = placed.groupBy("conv_id").agg(F.max("depth").alias("depth"), _sum("chars").alias("chars"),
                                          _xor("a").alias("a_to"), _xor("b").alias("b_to"))
    shares = whole.join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("leaves", F.lit(0).cast("bigint")).alias("leaves"),
        (F.col("chars") - F.coalesce("own", F.lit(0).cast("bigint"))).alias("shared"))
    in_block = blocks.join(shares, "conv_id").groupBy(*BLOCK_KEY).agg(
        F.min_by("shared", "conv_id").alias("shared_by_smallest"), F.min("conv_id").alias("conv_id"),
        F.sum("shared").alias("shared"), F.sum("leaves").alias("leaves"))
    below = _by_node(steps.join(in_block.drop(*BLOCK_KEY[1:]), ["conv_id", "block"]),
                     ["shared", "leaves"], ["shared_by_smallest"]).drop("a_to", "b_to")
    ends = _looked_up(whole.withColumnRenamed("conv_id", "end_conv_id"),
                      nodes.select("conv_id", "depth", "a_to", "b_to"), ["depth", "a_to", "b_to"])
    return Trie(nodes.join(below, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        (F.col("shared") - F.col("shared_by_smallest") - (F.col("n_convs") - 1) * F.col("chars_from"))
        .alias("saved_chars")), ends.select("end_conv_id", "conv_id", "depth"))
