"""Packing documents into training sequences of one length with little padding.

Documents longer than a sequence are first cut into full ones.  What remains of each document goes,
longest first, into the open sequence with the least room that still holds it (best-fit
decreasing).  Each task packs the documents of its own input split in blocks of bounded size, so
nothing is shuffled; only the last open sequences of a block stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadlens.llm.tokens import encoded_slices

ID_BYTES = 4


class OpenSequences:
    """Sequences with room left, found by the least room that is enough.

    A segment tree over the possible amounts of room counts the open sequences in each range.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and its room."""
        node = self._leaves + size
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._count[2 * node])
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit_decreasing(sizes: list[int], length: int) -> list[tuple[int, int]]:
    """For each size (1 to ``length``) the number of its sequence, from 0, and its offset there."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    open_, used = OpenSequences(length), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = open_.take(sizes[i])
        if found is None:
            found, used = (used, length), used + 1
        sequence, room = found
        placed[i] = sequence, length - room
        if room > sizes[i]:
            open_.add(sequence, room - sizes[i])
    return placed


def _packed(documents: list[tuple[object, bytes]], length: int, first: int
            ) -> tuple[list[tuple], int]:
    """The pieces of ``documents`` and the number of sequences used, numbered from ``first``."""
    pieces, rest, used = [], [], first
    for doc_id, ids in documents:
        total = len(ids) // ID_BYTES
        for start in range(0, total, length):
            size = min(length, total - start)
            piece = (doc_id, start, size, ids[start * ID_BYTES:(start + size) * ID_BYTES], total)
            if size == length:
                pieces.append((*piece, used, 0))
                used += 1
            else:
                rest.append(piece)
    placed = best_fit_decreasing([piece[2] for piece in rest], length)
    pieces += [(*piece, used + sequence, offset) for piece, (sequence, offset) in zip(rest, placed)]
    return pieces, used - first + 1 + max((sequence for sequence, _ in placed), default=-1)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 32 << 20
                   ) -> DataFrame:
    """Encode every document, add ``end_id``, and pack the tokens into sequences of ``length``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  The pieces of a sequence follow each other from offset 0 without gaps.  A null text
    counts as empty, and its document has ``end_id`` alone.  Repeated ids are packed separately.
    """
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() << 36
        block: list[tuple[object, bytes]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal used
            pieces, more = _packed(block, length, used)
            used += more
            columns = list(zip(*pieces))
            return pa.record_batch(
                [pa.array(columns[0], doc_type), *[pa.array(np.array(c, np.int64)) if i != 3
                 else pa.array(c, pa.binary()) for i, c in enumerate(columns[1:], 1)]], names)

        doc_type = pa.int64()
        for ids, tokens in encoded_slices(batches, tokenizer, end_id):
            doc_type = ids.type
            block += zip(ids.to_pylist(), tokens)
            held += sum(map(len, tokens))
            if held >= block_bytes:
                yield packed()
                block, held = [], 0
        if block:
            yield packed()

    return chosen.mapInArrow(
        pack, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
