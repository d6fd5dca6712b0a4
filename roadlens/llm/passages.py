"""Removing passages that an earlier document, or an earlier place in the same one, already holds.

1. Recurring phrases: every window of words contains one of its document's *sampled* phrases, chosen
   by hash from the words alone, so equal windows contain the same one.  Counting these few phrases
   over the corpus confirms which recur.
2. Documents are dealt into shards of bounded size.  Each shard compiles an Aho-Corasick automaton of
   the confirmed phrases it needs, over word numbers instead of characters, and streams all its
   documents through it.  That locates every place where a repeated window can lie.
3. The windows at these places are compared over the whole corpus by 96-bit hashes; the first
   document and place of each window keeps it, and all others lose its words.

A phrase or passage in very many documents reaches each shard once, and counts are summed before they
are shuffled.  A shard's words are handled as arrays, all documents together.
"""

from __future__ import annotations

from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow import text_slices

PHRASE = 8
DIGITS = 3
FACTOR = np.array([0x9E3779B97F4A7C15], np.uint64)
NO_ID = np.iinfo(np.int64).min
LEAST = np.iinfo(np.int64).min
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest (``choose``) of each run of ``size`` values, from runs of 1, 2, 4, ..."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values, span = choose(values[:-step], values[step:]), span + step
    return values


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, joined from those of runs of 1, 2, 4, ... words."""
    part, span, factor = hashes, 1, FACTOR
    total, length = np.zeros(len(hashes) + 1, np.uint64), 0
    while True:
        if size & span:
            after = part[length:]
            total, length = total[:len(after)] * factor + after, length + span
        if length == size:
            break
        part, span, factor = part[:-span] * factor + part[span:], 2 * span, factor * factor
    total ^= total >> np.uint64(29)
    return (total * FACTOR).view(np.int64)


class Words:
    """The words of several texts, one after the other.

    ``line`` holds the bytes of all words, each with one space behind it, and ``places`` where each word
    starts in it.  ``texts`` is the number of the text that each word belongs to and ``bounds`` the first
    word of each text.  ``ids`` are equal for equal words.
    """

    def __init__(self, texts: list[str], window: int):
        data = [text.encode("utf-8", "surrogatepass") for text in texts]
        raw = np.frombuffer(b" ".join(data) + b" ", np.uint8)
        inside = np.concatenate([[False], ~IS_SPACE[raw]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        self.n, self.window = len(starts), window
        self.line = raw[inside[1:] | inside[:-1]]
        self.line[IS_SPACE[self.line]] = 32
        self.places = np.concatenate([[0], np.cumsum(sizes + 1)])
        text_starts = np.cumsum([0, *(len(d) + 1 for d in data)])
        self.bounds = np.searchsorted(starts, text_starts)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        words = pa.Array.from_buffers(pa.large_binary(), self.n, [
            None, pa.py_buffer(self.places), pa.py_buffer(self.line)]).dictionary_encode()
        self.ids, self.distinct = words.indices.to_numpy(), words.dictionary
        self.in_one_text = self._in_one_text(window)

    def _in_one_text(self, size: int) -> np.ndarray:
        """Whether each run of ``size`` words lies in a single text."""
        return self.texts[size - 1:] == self.texts[:max(0, self.n - size + 1)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """Two hashes of each word."""
        of_distinct = b"".join(map(xxhash.xxh3_128_digest, self.distinct.to_pylist()))
        return np.frombuffer(of_distinct, np.uint64).reshape(-1, 2)[self.ids].T

    @cached_property
    def phrases(self) -> np.ndarray:
        return _runs(self.hashes[0], PHRASE)

    @cached_property
    def least(self) -> np.ndarray:
        """The least hash of a phrase in each window."""
        return _sliding(np.minimum, self.phrases, self.window - PHRASE + 1)

    def windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the windows at ``starts``: 64 bits and 32 more."""
        a, b = (_runs(hashes, self.window)[starts] for hashes in self.hashes)
        return a, (b >> 32).astype(np.int32)

    def sampled(self) -> np.ndarray:
        """Where the sampled phrases start: in each window of a text those with the least hash."""
        if not self.in_one_text.any():
            return np.zeros(0, np.int64)
        inside = self.window - PHRASE + 1
        least = np.where(self.in_one_text, self.least, LEAST)
        # A phrase is the least of some window if the greatest of its windows' least is its own hash.
        edge = np.full(inside - 1, LEAST)
        return np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), inside)
                              == self.phrases)

    def _digits(self) -> np.ndarray:
        """The word numbers written with ``DIGITS`` digits each, every place having digits of its own.
        An automaton looks through all that can follow, which is fast where these are few."""
        base = int(np.ceil(len(self.distinct) ** (1 / DIGITS))) + 1
        return np.stack([self.ids // base**place % base + place * base for place in range(DIGITS)], 1).ravel()

    def located(self, confirmed: np.ndarray) -> np.ndarray:
        """The starts of all windows whose sampled phrase has a hash among ``confirmed``."""
        at = self.sampled()
        _, first = np.unique(self.phrases[at] if len(at) else at, return_index=True)
        at = at[first]
        at = at[np.isin(self.phrases[at], confirmed)] if len(at) else at
        if not len(at):
            return at
        digits, size = self._digits(), PHRASE * DIGITS
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        for start in (at * DIGITS).tolist():
            automaton.add_word(tuple(digits[start:start + size].tolist()))
        automaton.make_automaton()
        # Scanned in pieces that overlap by a phrase: a tuple of all words would need much memory.
        step, here = DIGITS << 17, np.zeros(len(self.phrases), bool)
        for piece in range(0, len(digits), step):
            line = tuple(digits[piece:piece + step + size - DIGITS].tolist())
            ends = np.fromiter((end for end, _ in automaton.iter(line)), np.int64)
            here[(ends + piece + 1 - size) // DIGITS] = True
        least = _sliding(np.minimum, np.where(here, self.phrases, np.iinfo(np.int64).max), self.window - PHRASE + 1)
        return np.flatnonzero((least == self.least) & self.in_one_text)

    def without(self, gone: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """For each text, how many words the windows at ``gone`` cover, and all others as one text."""
        marks = np.zeros(self.n + 1, np.int64)
        np.add.at(marks, gone, 1)
        np.add.at(marks, gone + self.window, -1)
        left = np.cumsum(marks)[:self.n] == 0
        sizes = np.diff(self.places)
        line = self.line[np.repeat(left, sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes * left)])[self.bounds].tolist()
        removed = np.diff(np.concatenate([[0], np.cumsum(~left)])[self.bounds])
        return removed, [line[a:max(a, b - 1)].decode("utf-8", "surrogatepass") for a, b in zip(ends, ends[1:])]


def _sampled_phrases(docs: DataFrame, window: int) -> DataFrame:
    """The sampled phrases of all documents: ``phrase`` and ``shard``, once for each place."""
    def sample(batches):
        for shards, texts in text_slices(batches):
            words = Words(texts, window)
            at = words.sampled()
            yield pa.record_batch([pa.array(words.phrases[at] if len(at) else at),
                                   pa.array(shards.to_numpy()[words.texts[at]])], ["phrase", "shard"])

    return docs.select(F.col("shard").alias("doc_id"), "text").mapInArrow(sample, "phrase bigint, shard bigint")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20, shard_bytes: int = 4 << 20) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts earlier: in a document
    with a smaller id, or further up in the same one.

    Returns per row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by
    single spaces.  Runs are judged on the input, not on what is left of it.  A null text has no
    words.  A null id counts as smaller than all others, and rows that share an id as one place:
    they do not remove each other's words.  Memory grows with ``shard_bytes`` and the longest text.
    """
    texts = docs.select(F.coalesce(docs[id_col].cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shards = size // shard_bytes + 1
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards))
    texts = texts.withColumn("shard", shard)

    sampled = _sampled_phrases(texts, window)
    recurring = sampled.groupBy("phrase").count().where("count > 1").select("phrase")
    needed = sampled.join(recurring, "phrase", "left_semi").select("shard", "phrase").distinct()

    def windows(texts_: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        words = Words(texts_["text"].tolist(), window)
        starts = words.located(phrases["phrase"].to_numpy(np.int64))
        if not len(starts):
            return pd.DataFrame({"a": starts, "b": starts, "doc_id": starts})
        a, b = words.windows(starts)
        ids = texts_["doc_id"].to_numpy(np.int64)[words.texts[starts]]
        order = np.lexsort((ids, b, a))
        a, b, ids = a[order], b[order], ids[order]
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        return pd.DataFrame({"a": a[new], "b": b[new], "doc_id": ids[new]})

    by_shard = texts.groupBy("shard")
    first = by_shard.cogroup(needed.groupBy("shard")).applyInPandas(
        windows, "a bigint, b int, doc_id bigint").groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"))
    # A column with nulls would reach pandas as floats, which round large ids.
    none = F.lit(0).cast("bigint")
    told = needed.select("shard", F.col("phrase").alias("a"), F.lit(0).alias("b"), none.alias("doc_id"),
                         F.lit(False).alias("first")) \
        .unionByName(first.select(shard.alias("shard"), "a", "b", "doc_id", F.lit(True).alias("first")))

    def kept(texts_: pd.DataFrame, told_: pd.DataFrame) -> pd.DataFrame:
        words, own = Words(texts_["text"].tolist(), window), told_["first"].to_numpy(bool)
        starts = words.located(told_["a"].to_numpy(np.int64)[~own])
        if len(starts):
            a, b = words.windows(starts)
            here = pd.DataFrame({"a": a, "b": b, "doc_id": texts_["doc_id"].to_numpy(np.int64)[words.texts[starts]],
                                 "text": words.texts[starts]})
            is_first = here.merge(told_.loc[own, ["a", "b", "doc_id", "first"]], "left",
                                  ["a", "b", "doc_id"])["first"].notna().to_numpy()
            starts = starts[~is_first | here.duplicated(["a", "b", "text"]).to_numpy()]
        removed, left = words.without(starts)
        return pd.DataFrame({"doc_id": texts_["doc_id"], "n_words": np.diff(words.bounds), "n_removed": removed,
                             "kept": left})

    return by_shard.cogroup(told.groupBy("shard")).applyInPandas(
        kept, "doc_id bigint, n_words bigint, n_removed bigint, kept string") \
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
