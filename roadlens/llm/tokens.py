"""Token ids of document texts from a tokenizer file of the ``tokenizers`` library.

Texts repeat most of their words, so each worker encodes a word once and joins the stored ids.  The
pieces that are encoded alone are words of Latin letters and digits with the white space before
them, the punctuation that ends a word, and otherwise whole runs of non-spaces: tokenizers that part
white space, words and punctuation form no token across these borders.  White space is left out for
tokenizers that drop it; if they lower-case too, plain words go straight to their model.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.arrow import text_slices

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z0-9\xC0-\xD6\xD8-\xF6\xF8-\xFF"
MARKS = r"!-/:-@\[-`{-~"
PIECES = re.compile(rf"[{WHITE_SPACE}]*[{LATIN}]++(?=[{WHITE_SPACE}{MARKS}]|\Z)|"
                    rf"[{MARKS}]++(?=[{WHITE_SPACE}]|\Z)|"
                    f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
UNITS = re.compile(rf"[{LATIN}]++(?=[{WHITE_SPACE}{MARKS}]|\Z)|[^{WHITE_SPACE}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


class RecentWords:
    """What is known of words in two generations: the older one goes when the newer holds ``most``
    words, so that frequent words stay known."""

    def __init__(self, most: int):
        self.known: dict = {}
        self._older: dict = {}
        self._most = most

    def unknown(self, words: Iterable[str]) -> list[str]:
        """Those of ``words`` that are to be added to ``known``; all others are in it."""
        if len(self.known) > self._most:
            self._older, self.known = self.known, {}
        missing = set(words).difference(self.known)
        kept = missing & self._older.keys()
        self.known.update((word, self._older[word]) for word in kept)
        return list(missing - kept)


class Encoder:
    """Encodes texts with a tokenizer, given as the contents of its file.  Special tokens that a
    text spells out are recognised, and none are added."""

    def __init__(self, tokenizer: str, most_pieces: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        drops_space = not self._tokenizer.encode(" \t\n", add_special_tokens=False).ids
        self._pieces = UNITS if drops_space else PIECES
        normal = self._tokenizer.normalizer
        self._lowers = drops_space and normal is not None and normal.normalize_str("Aa") == "aa"
        self._recent = RecentWords(most_pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._pieces.findall(text) for text in texts]
        new = self._recent.unknown(chain.from_iterable(split))
        ids = self._recent.known
        if self._lowers:
            plain = [word for word in new if word.isascii() and word.isalpha()]
            new = list(set(new).difference(plain))
            ids_of = {word: little_endian([token.id for token in self._tokenizer.model.tokenize(word)])
                      for word in set(map(str.lower, plain))}
            ids.update((word, ids_of[word.lower()]) for word in plain)
        for piece, encoded in zip(new, self._tokenizer.encode_batch_fast(
                new, add_special_tokens=False)):
            ids[piece] = little_endian(encoded.ids)
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def worker_encoder(tokenizer: str) -> Encoder:
    """An encoder that the tasks of one worker process share, with the pieces it knows."""
    return Encoder(tokenizer)


def little_endian(ids: list[int]) -> bytes:
    """``ids`` as unsigned 32-bit integers, lowest byte first."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def encoded_slices(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int | None
                   ) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The ids of the documents in ``batches`` with their token ids, each followed by ``end_id``."""
    encoder = worker_encoder(tokenizer)
    end = b"" if end_id is None else little_endian([end_id])
    for ids, texts in text_slices(batches):
        yield ids, [tokens + end for tokens in encoder.encode(texts)]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``ids``, its token ids and then ``end_id`` as little-endian
    unsigned 32-bit integers.  A null text counts as empty."""
    def encode(batches):
        for ids, tokens in encoded_slices(batches, tokenizer, end_id):
            yield pa.record_batch([ids, pa.array(tokens, pa.binary())], ["doc_id", "ids"])

    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, "
                                     "ids binary")
