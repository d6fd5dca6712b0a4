"""Byte-pair encoding of whole texts by a trie of their distinct words, and decoding.

The encoding of any beginning of a word is fixed by its last token: take that token away, and the
encoding of the shorter beginning remains.  So it is enough to know the last token at each node of a
trie.  The words of a block of text are inserted into one trie, and a depth-first walk finds the last
token of every node from those above it; what words share is encoded once.  A token fits after
another if the merges, applied in their order, never join characters across their border.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from roadlens.llm.arrow import text_slices
from roadlens.llm.tokens import UNITS, RecentWords, little_endian

NEVER = 1 << 60


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself where it prints,
    otherwise the next one from 256 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printing else next(others)) for b in range(256)]


class MergeTable:
    """Vocabulary and merges of a byte-pair encoding whose words end in ``suffix``."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self.vocabulary, self.suffix = vocabulary, suffix
        self.longest = max(map(len, vocabulary))
        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self._rank[pair] = rank
            self._made.setdefault(vocabulary[left + right], (rank, *pair))
        self._fits: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side (1 left, 2 right) of ``token`` while it is built up, each
        with the rank of the merge that ends it."""
        edge, until = [(token, NEVER)], 0
        while token in self._made:
            until, token = self._made[token][0], self._made[token][side]
            edge.append((token, until))
        return edge[::-1]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` side by side stay two tokens."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._fits[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        lefts, rights = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            joined = self._rank.get((a, b), NEVER)
            # Equal merges apply from left to right: one further left comes first.
            if joined < a_ends and joined <= b_ends and joined < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _last(self, word: str, states: list[int | None], suffix: str) -> tuple[int, int]:
        """The last token of ``word`` and its length, given those of its shorter beginnings."""
        end, token_of, known = len(word), self.vocabulary.get, self._fits.get
        for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
            token = token_of(word[start:] + suffix)
            if token is not None:
                left = states[start]
                if left is None:
                    return token, end
                fits = known((left, token))
                if fits or fits is None and self.fits(left, token):
                    return token, end - start
        raise ValueError(f"no token of the vocabulary ends {word!r}")

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """The token ids of each of ``words``, given in byte characters."""
        trie: dict = {}
        for word in words:
            node = trie
            for character in word[:-1]:
                below = node.get(character)
                if below is None:
                    below = node[character] = {}
                node = below
            node.setdefault("", []).append(word)
        encoded: dict[str, list[int]] = {}
        states: list[int | None] = [None]
        sizes = [0]
        path = [("", trie)]
        while path:
            prefix, node = path.pop()
            if prefix:
                del states[len(prefix):], sizes[len(prefix):]
                token, size = self._last(prefix, states, "")
                states.append(token)
                sizes.append(size)
            for character, below in node.items():
                if character:
                    path.append((prefix + character, below))
                    continue
                for word in below:
                    token, size = self._last(word, states, self.suffix)
                    ids, at = [token], len(word) - size
                    while at:
                        ids.append(states[at])
                        at -= sizes[at]
                    encoded[word] = ids[::-1]
        return encoded


class WordBpe:
    """Encoder and decoder for a lower-casing word tokenizer, given as the contents of its file."""

    def __init__(self, tokenizer: str, most_units: int = 400_000):
        file = json.loads(tokenizer)
        model = file["model"]
        self._table = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self._names = {i: token for token, i in model["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._names |= {i: token for token, i in self._special.items()}
        self._split_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._words = regex.compile(
            file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._bytes = byte_characters()
        self._recent = RecentWords(most_units)

    def _split(self, unit: str) -> list[str | int]:
        """The words of ``unit`` in byte characters, and the ids of special tokens in it."""
        if unit.isascii() and unit.isalpha():
            return [unit.lower()]
        parts: list[str | int] = []
        for part in self._split_special.split(unit) if self._special else [unit]:
            if part in self._special:
                parts.append(self._special[part])
            else:
                lowered = "".join(map(str.lower, unicodedata.normalize("NFC", part))) \
                    if not part.isascii() else part.lower()
                parts += ["".join(map(self._bytes.__getitem__, word.encode()))
                          for word in self._words.findall(lowered)]
        return parts

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """The token ids of each text as little-endian 32-bit integers, and the text decoded from
        them."""
        split = [UNITS.findall(text) for text in texts]
        new = {unit: self._split(unit)
               for unit in self._recent.unknown(chain.from_iterable(split))}
        known = self._recent.known
        ids_of = self._table.encode_words(
            list({word for parts in new.values() for word in parts if isinstance(word, str)}))
        ids_of |= {i: [i] for i in self._special.values()}
        words = {word: (little_endian(ids), self.decode(ids)) for word, ids in ids_of.items()}
        for unit, parts in new.items():
            if len(parts) == 1:
                known[unit] = words[parts[0]]
            else:
                ids, decoded = zip(*map(words.__getitem__, parts))
                known[unit] = b"".join(ids), " ".join(decoded)
        coded = []
        for units in split:
            ids, decoded = zip(*map(known.__getitem__, units)) if units else ((), ())
            coded.append((b"".join(ids), " ".join(decoded)))
        return coded

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, special ones included, with a space between them."""
        return " ".join(map(self._names.__getitem__, ids))


@lru_cache(maxsize=2)
def worker_bpe(tokenizer: str) -> WordBpe:
    """An encoder that the tasks of one worker process share, with the units it knows."""
    return WordBpe(tokenizer)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, its token ``ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the contents of a word tokenizer's file.  A null text counts as empty and gives
    no ids and an empty text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(tokenizer)
        for doc_ids, texts in text_slices(batches):
            coded = bpe.encode(texts)
            ends = np.cumsum([0, *[len(ids) // 4 for ids, _ in coded]], dtype=np.int32)
            flat = np.frombuffer(b"".join([ids for ids, _ in coded]), "<i4").astype(np.int32)
            yield pa.record_batch(
                [doc_ids, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 pa.array([text for _, text in coded], pa.string())], ["doc_id", "ids", "decoded"])

    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, "
                                     "ids array<int>, decoded string")
