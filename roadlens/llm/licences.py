"""Finding licences and terms of use in documents by ordered signatures.

Every text is reduced to its words.  A signature is searched only where its keyword occurs at all.
Where one finding lies inside another of the same or a higher priority, only the outer one counts: a
grant under a versioned licence hides the bare name in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.arrow import text_slices
from roadlens.llm.feature_hashing import WORD_BYTES
from roadlens.llm.licence_rules import RULES

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
CERTAINTY = {1: 0.4, 2: 0.8, 3: 1.0}
PHRASE_CERTAINTY = 0.6
FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                            ("priority", pa.int64())]))


@cache
def signatures(rules: str) -> dict[str, list[tuple[int, str, re.Pattern]]]:
    """The rules of each keyword: priority, label and expression."""
    by_keyword: dict[str, list[tuple[int, str, re.Pattern]]] = {}
    for rule in rules.strip().splitlines():
        priority, label, keyword, pattern = rule.split("|", 3)
        by_keyword.setdefault(keyword, []).append(
            (int(priority), label, re.compile(f"(?<= )(?:{pattern})(?= )", re.ASCII)))
    return by_keyword


def outermost(found: list[tuple[int, int, str, int]]) -> list[tuple[int, int, str, int]]:
    """``found`` (start, end, label, priority) without those inside another of at least their priority;
    of equal spans and priorities the first stays."""
    reach: dict[int, int] = {}
    left = []
    for span in sorted(found, key=lambda s: (s[0], -s[1], -s[3])):
        if all(end < span[1] for priority, end in reach.items() if priority >= span[3]):
            left.append(span)
        reach[span[3]] = max(span[1], reach.get(span[3], 0))
    return left


def scan_words(words: list[bytes], phrases: dict[str, str], rules: str
               ) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, int]]]:
    """Where the phrases stand in ``words`` (first word, label), and what the signatures find (first
    word, word behind the last, label, priority)."""
    line = f" {b' '.join(words).decode('latin-1')} "
    stated, found = [], []
    for phrase, label in phrases.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            stated.append((at, label))
            at = line.find(f" {phrase} ", at + 1)
    for keyword, of_keyword in signatures(rules).items():
        if keyword in line:
            found += [(hit.start() - 1, hit.end(), label, priority)
                      for priority, label, pattern in of_keyword for hit in pattern.finditer(line)]
    if not stated and not found:
        return [], []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    word = lambda at: int(np.searchsorted(spaces, at))
    return (sorted((word(at), label) for at, label in stated),
            outermost([(word(start), word(end), label, priority) for start, end, label, priority in found]))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, rules: str = RULES) -> DataFrame:
    """The licences and terms that each document names.

    Returns one row per input row: ``doc_id``; ``n_words``; ``phrases``, every place where one of
    ``phrases`` stands (arrays of ``start`` and ``label``); ``signatures``, what ``rules`` find after
    suppression (``start``, ``end``, ``label``, ``priority``); and ``score``, how certain the surest of
    them is, 0 without any.  Places count words from 0, ends are exclusive.  Words are runs of ASCII
    letters and digits and of all characters beyond ASCII, with A-Z lower-cased.  A null text has none.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, slice_ in text_slices(batches):
            counts, stated, found, scores = [], [], [], []
            for text in slice_:
                words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
                in_text, signed = scan_words(words, phrases, rules)
                counts.append(len(words))
                stated.append([{"start": at, "label": label} for at, label in in_text])
                found.append([dict(zip(("start", "end", "label", "priority"), s)) for s in signed])
                scores.append(max([PHRASE_CERTAINTY] * bool(in_text) + [CERTAINTY[s[3]] for s in signed],
                                  default=0.0))
            yield pa.record_batch(
                [ids, pa.array(counts, pa.int64()),
                 pa.array(stated, pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
                 pa.array(found, FOUND), pa.array(scores, pa.float64())],
                ["doc_id", "n_words", "phrases", "signatures", "score"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {id_type}, n_words bigint, "
                            "phrases array<struct<start:bigint,label:string>>, "
                            "signatures array<struct<start:bigint,end:bigint,label:string,priority:bigint>>, "
                            "score double")
