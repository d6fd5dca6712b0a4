"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into 32 segments of two bits, and each segment is replaced by its number of set
bits.  The Manhattan distance of these counts is never larger than the number of differing bits, so
fingerprints within the limit lie close together on the grid of counts: cut into limit + 3 groups of
segments, at least three groups agree.  Each fingerprint is entered once for every choice of three
groups; only fingerprints that meet in a cell are compared, first by the distance of their counts and
then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow import text_slices
from roadlens.llm.storage import broadcast_if_small, stored
from roadlens.llm.text import one_of_each, row_key
from roadlens.operators.components import components

SEED = 42
AGREEING = 3
LOW_BITS = 0x5555555555555555


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit fingerprint of ``text``: a bit is set if more than half of its shingles' hashes have
    it.  Shingles are runs of words, A-Z lower-cased; a shorter text is one shingle, and a text
    without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle, len(words))
    starts = np.cumsum([0, *[len(word) + 1 for word in words]]).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], SEED)
                       for a, b in zip(starts, starts[size:])], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little")
               .view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
                 ) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` (as a signed number) of every document; a null text
    counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.record_batch([ids, pa.array([fingerprint(t, shingle) for t in texts],
                                                 pa.int64())], ["doc_id", "fingerprint"])

    row = F.struct(docs[id_col].cast("bigint").alias("doc_id"),
                   row_key(docs[id_col], docs[text_col]).alias("row_key"))
    return docs.select(row.alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        compute, "doc_id struct<doc_id: bigint, row_key: string>, fingerprint bigint") \
        .select("doc_id.*", "fingerprint")


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """The set bits of each two-bit segment in unary (0, 1 or 3), so that the Manhattan distance of
    two embeddings is the number of bits in which they differ."""
    low, above = np.uint64(LOW_BITS), prints >> np.uint64(1)
    return ((prints | above) & low) | (((prints & above) & low) << np.uint64(1))


def _bit_counts(print_: Column) -> Column:
    above = F.shiftrightunsigned(print_, 1)
    return print_.bitwiseOR(above).bitwiseAND(LOW_BITS).bitwiseOR(
        F.shiftleft(print_.bitwiseAND(above).bitwiseAND(LOW_BITS), 1))


def _masks(distance: int) -> list[int]:
    """For each choice of agreeing groups, the bits of their segments as a signed number."""
    bounds = [2 * round(32 * i / (distance + AGREEING)) for i in range(distance + AGREEING + 1)]
    groups = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(groups, AGREEING)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def spanning_links(cells: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Positions of pairs within ``distance`` bits that connect all such pairs of each cell.

    ``cells`` is sorted.  Every pair of a cell is compared, but a pair already connected adds no link,
    so a cell of n fingerprints gives at most n - 1.
    """
    counts, links = bit_counts(prints), []
    group = np.arange(len(cells))
    first = np.arange(len(cells))
    step = 0
    while len(first):
        step += 1
        first = first[first + step < len(cells)]
        first = first[cells[first] == cells[first + step]]
        near = first[np.bitwise_count(counts[first] ^ counts[first + step]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
        near = near[group[near] != group[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while (group[group] != group).any():
                group = group[group]
    return links


def _links(prints: DataFrame, distance: int, most_in_cell: int) -> DataFrame:
    """Links (a, b) between the ids of ``prints`` (node, fingerprint) that connect all fingerprints
    within ``distance`` bits.  A cell with more than ``most_in_cell`` entries is cut into tiles, and
    every pair of tiles is compared in a group of its own."""
    counts = _bit_counts(F.col("fingerprint"))
    cells = prints.select("node", "fingerprint", F.posexplode(F.array(
        *[counts.bitwiseAND(F.lit(mask)) for mask in _masks(distance)])).alias("choice", "cell"))
    sizes = cells.groupBy("choice", "cell").agg(F.count("*").alias("entries"))
    crowded = broadcast_if_small(sizes.where(F.col("entries") > most_in_cell).select(
        "choice", "cell", F.ceil(F.col("entries") / most_in_cell).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = cells.join(crowded, ["choice", "cell"], "left") \
        .withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", tile) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .select("node", "fingerprint", F.xxhash64(
            "choice", "cell", F.least("tile", "other"), F.greatest("tile", "other")).alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3

        def linked(part: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            groups, starts, sizes_ = np.unique(part[0], return_index=True, return_counts=True)
            large = sizes_ > 64
            small = ~np.repeat(large, sizes_)
            for rows in [small, *[slice(a, a + n) for a, n in zip(starts[large], sizes_[large])]]:
                nodes = part[2][rows]
                found = np.array(spanning_links(part[0][rows], part[1][rows].view(np.uint64),
                                                distance), np.int64).reshape(-1, 2)
                yield pa.record_batch([pa.array(nodes[found[:, 0]]), pa.array(nodes[found[:, 1]])],
                                      ["a", "b"])

        for batch in batches:
            held = [np.concatenate([old, batch.column(name).to_numpy(zero_copy_only=False)])
                    for old, name in zip(held, ("group", "fingerprint", "node"))]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:
                yield from linked([column[:whole] for column in held])
                held = [column[whole:] for column in held]
        yield from linked(held)

    return dealt.repartition("group").sortWithinPartitions("group") \
        .mapInArrow(compare, "a bigint, b bigint")


def _grouped(prints: DataFrame, distance: int, most_in_cell: int) -> DataFrame:
    """``prints`` with ``component``, a fingerprint that stands for all those connected to it, and
    ``component_id``, the smallest id among their documents."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    joined = components(_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"),
                               distance, most_in_cell), "a", "b")
    members = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    # The extra keys make both sides of the joins shuffle anew, so that adaptive execution can split
    # a very large component and the documents of one very common fingerprint.
    ids = members.groupBy("component").agg(F.min("least_id").alias("component_id")).select(
        F.xxhash64("component").alias("component_key"), "component", "component_id")
    groups = members.withColumn("component_key", F.xxhash64("component")) \
        .join(ids, ["component_key", "component"]).select(
            F.xxhash64("fingerprint").alias("print_key"), "fingerprint", "component", "component_id")
    return prints.withColumn("print_key", F.xxhash64("fingerprint")) \
        .join(groups, ["print_key", "fingerprint"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3, most_in_cell: int = 4096) -> DataFrame:
    """Group the documents whose fingerprints are connected by steps of at most ``distance`` bits.

    Returns per row ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that can be reached.  Equal fingerprints are compared once.  Ids are integers, and may
    be null or repeated; a component without any id has a null one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle))
    return _grouped(prints, distance, most_in_cell).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 3, most_in_cell: int = 4096) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`: the one with the smallest
    id, where there is one."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = _grouped(prints, distance, most_in_cell).groupBy("component").agg(first.alias("first"))
    return one_of_each(docs, row_key(docs[id_col], docs[text_col]), kept.select("first.row_key"))
