"""Hashing runs of words into buckets, many at a time.

The distinct runs of a piece of text are grouped by their length in bytes.  Each group is a matrix of
bytes whose CRCs advance together, column by column; the buckets then go back to every place where the
run stands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
PIECE = 1 << 20
LONG_RUN = 512


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def crc32_of_rows(rows: np.ndarray) -> np.ndarray:
    """The CRC-32 of each row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def _crc32_of_runs(line: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``line[start:start + size]`` for each start and size."""
    crcs = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    ends = np.flatnonzero(np.diff(sizes[order], append=-1)) + 1
    for group in np.split(order, ends[:-1]):
        if not len(group):
            continue
        size = sizes[group[0]]
        if size <= LONG_RUN:
            crcs[group] = crc32_of_rows(np.lib.stride_tricks.sliding_window_view(line, size)[starts[group]])
        else:  # runs of such lengths are few and rarely equally long
            crcs[group] = [zlib.crc32(line[at:at + size]) for at in starts[group]]
    return crcs


def _pieces(texts: list[str]) -> Iterator[list[tuple[int, int, bytes]]]:
    """The texts, in lists of about ``PIECE`` bytes: the text's number, how many words at the start
    only repeat the end of its piece before, and the bytes, with a space for each that is in no word."""
    held, size = [], 0
    for number, text in enumerate(texts):
        data, repeated, at = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES), b"", 0
        while at < len(data):
            end = data.find(b" ", at + PIECE)
            part = repeated + data[at:end if end >= 0 else len(data)]
            held.append((number, len(repeated.split()), part))
            at, size = at + len(part) - len(repeated), size + len(part)
            repeated = b" ".join(part.rsplit(None, 2)[-2:]) + b" " if at < len(data) else b""
            if size >= PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def hashed_runs(texts: list[str], buckets: int, longest: int = 3) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The runs of 1 to ``longest`` (3 at most) words of all texts: repeatedly the number of words, the
    number of the text that each run belongs to, and its bucket.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased.  A run's bucket is the CRC-32 of its UTF-8 bytes, joined by one space, modulo
    ``buckets``.
    """
    for held in _pieces(texts):
        raw = np.frombuffer(b" ".join(part for _, _, part in held) + b" ", np.uint8)
        inside = np.concatenate([[False], raw != 32])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        line = raw[inside[1:] | inside[:-1]]  # each word with one space behind it
        places = np.concatenate([[0], np.cumsum(sizes + 1)])
        part_starts = np.cumsum([0, *(len(part) + 1 for _, _, part in held[:-1])])
        parts = np.searchsorted(part_starts, starts, "right") - 1
        ranks = np.arange(len(parts)) - np.searchsorted(parts, parts)
        fresh = ranks >= np.array([repeated for _, repeated, _ in held])[parts]
        texts_of = np.array([number for number, _, _ in held])[parts]

        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(line)]).dictionary_encode()
        ids, known = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
        codes = np.zeros(len(ids), np.int64)
        for n in range(1, longest + 1):
            last = slice(n - 1, None)
            codes = codes[:len(ids) - n + 1] * known + ids[last]
            whole = (parts[last] == parts[:len(codes)]) & fresh[last]
            _, first, again = np.unique(codes[whole], return_index=True, return_inverse=True)
            at = np.flatnonzero(whole)[first]
            crcs = _crc32_of_runs(line, places[at], places[at + n] - 1 - places[at])
            yield n, texts_of[last][whole], (crcs % buckets).astype(np.int64)[again]
