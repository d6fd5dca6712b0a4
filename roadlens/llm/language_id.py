"""Language identification from words, with character n-grams for words never seen.

A known word adds its log frequency in each language.  An unknown one is scored by its longest
character n-grams that are known, from five characters down to one.  Word and n-gram tables come
from a bounded, evenly spread sample of labelled documents of each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow import text_slices
from roadlens.llm.storage import stored

LETTERS = re.compile(r"[^\W\d_]+")
NGRAMS = (5, 4, 3, 2, 1)
UNDETERMINED = "und"
PARTS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in order; for each known word and n-gram (with ``^`` and ``$`` at word borders)
    its log frequency in every language, as rows of the two matrices."""

    languages: tuple[str, ...]
    words: dict[str, int]
    word_scores: np.ndarray
    ngrams: dict[str, int]
    ngram_scores: np.ndarray


def _log_frequencies(counted: DataFrame, languages: tuple[str, ...], smoothing: float
                     ) -> tuple[dict[str, int], np.ndarray]:
    """The row of each item of ``counted`` (language, item, n), and the log frequencies by row."""
    table = counted.groupBy("item").agg(*[
        F.sum(F.when(F.col("language") == language, F.col("n")).otherwise(0)).alias(f"n{i}")
        for i, language in enumerate(languages)]).orderBy("item").toArrow()
    counts = np.column_stack([table[f"n{i}"].to_numpy() for i in range(len(languages))]) + smoothing
    return {item: i for i, item in enumerate(table["item"].to_pylist())}, np.log(counts / counts.sum(axis=0))


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         language_col: str = "lang", documents_per_language: int = 1_000,
                         smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on ``labelled``; rows without a language or text are ignored.

    At most about ``documents_per_language`` documents of each language are read, chosen by a hash
    of their ids.  All of their words and n-grams are kept.
    """
    texts = labelled.select(
        F.xxhash64(labelled[id_col].cast("string")).alias("draw"),
        labelled[language_col].cast("string").alias("language"), labelled[text_col].alias("text")) \
        .where("language is not null and text is not null")
    sizes = {r["language"]: r["count"] for r in texts.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel((), {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    languages = tuple(sorted(sizes))
    shares = F.create_map(*[F.lit(x) for language in languages for x in (
        language, min(PARTS, PARTS * documents_per_language // sizes[language] + 1))])
    sample = texts.where(F.pmod("draw", F.lit(PARTS)) < shares[F.col("language")])
    words = stored(sample.select("language", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("item")) \
        .groupBy("language", "item").agg(F.count("*").alias("n")))
    marked = F.concat(F.lit("^"), "item", F.lit("$"))
    ngrams = words.select("language", "n", marked.alias("item")).select(
        "language", "n", F.explode(F.flatten(F.array(*[F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("item") - size + 1, F.lit(1))),
            lambda i, size=size: F.substring("item", i, F.lit(size))) for size in NGRAMS])))
        .alias("item"))

    return LanguageModel(languages, *_log_frequencies(words, languages, smoothing),
                         *_log_frequencies(ngrams, languages, smoothing))


class WordScores(dict):
    """Row of each word in ``scores``.  Unknown words get theirs when first asked for; texts bring ever new
    ones, so these are forgotten before a text once there are more than ``most_added``."""

    def __init__(self, model: LanguageModel, most_added: int = 50_000):
        super().__init__(model.words)
        self._model, self._most = model, len(model.words) + most_added
        self.scores = model.word_scores

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row >= len(self.scores):
            more = np.zeros((max(1024, len(self.scores) // 8), len(self._model.languages)))
            self.scores = np.concatenate([self.scores, more])
        self.scores[row] = self._backed_off(word)
        self[word] = row
        return row

    def _backed_off(self, word: str) -> np.ndarray | float:
        marked, known = f"^{word}$", self._model.ngrams
        for size in NGRAMS:
            rows = [known[part] for i in range(len(marked) - size + 1)
                    if (part := marked[i:i + size]) in known]
            if rows:
                return self._model.ngram_scores[rows].mean(axis=0)
        return 0.0

    def total(self, words: list[str]) -> np.ndarray:
        """The log frequencies of ``words`` added up for each language."""
        if len(self) > self._most:
            self.clear()
            self.update(self._model.words)
            self.scores = self._model.word_scores
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.scores[rows].sum(axis=0)


def identify_language(model: LanguageModel, scores: WordScores, text: str) -> tuple[str, float]:
    """The likeliest language of ``text`` and its share of the probability."""
    words = LETTERS.findall(text.lower())
    if not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = scores.total(words)
    chances = np.exp(total - total.max())
    return model.languages[int(chances.argmax())], float(chances.max() / chances.sum())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred`` (a language of the model, or ``und`` where the text is
    null or has no letter) and ``score`` from 0 to 1.  Equal scores go to the first language in
    alphabetical order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value)
        for ids, texts in text_slices(batches):
            found = [identify_language(shared.value, scores, text) for text in texts]
            yield pa.record_batch(
                [ids, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(identify, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, "
                                       "lang_pred string, score double")
