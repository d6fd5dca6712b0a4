"""Choosing documents that resemble a target set, by importance resampling.

Two generative models over hashed word unigrams and bigrams, one of the target documents and one of
the whole corpus, give each document the log ratio of its probabilities.  Adding Gumbel noise to it
and taking the largest sums draws documents without replacement in proportion to that ratio.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow import text_slices
from roadlens.llm.storage import stored

BUCKETS = 10_000
BINS = 16


def hashed_ngrams(text: str) -> np.ndarray:
    """The buckets of all words (A-Z lower-cased) and pairs of neighbouring words of ``text``."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    one = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    return np.concatenate([one, one[:-1] * 31 + one[1:] + 1]) % BUCKETS


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs`` (doc_id, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, texts in text_slices(batches):
            for text in texts:
                total += np.bincount(hashed_ngrams(text), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in docs.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket") \
            .agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def importance_scores(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_weight`` (target against all of ``docs``) and ``draw``, which adds the Gumbel
    noise of ``seed``.  Texts without words have weight 0; a null text counts as one."""
    chosen = [d.select(d[id_col].alias("doc_id"), d[text_col].alias("text")) for d in (docs, target)]
    raw, wanted = (np.log((counts + 1) / (counts + 1).sum()) for counts in map(_bucket_counts, chosen))
    ratio = wanted - raw

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.record_batch([ids, pa.array([float(ratio[hashed_ngrams(t)].sum())
                                                  for t in texts], pa.float64())],
                                  ["doc_id", "log_weight"])

    id_type = chosen[0].schema["doc_id"].dataType.simpleString()
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return chosen[0].mapInArrow(score, f"doc_id {id_type}, log_weight double") \
        .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, share: float, **options) -> DataFrame:
    """The scores of :func:`importance_scores` and ``kept``: whether the document is among the
    ``share`` of all with the largest draws, ties going to the smaller id.

    Draws are counted in narrow bins to find the one that holds the last place, so only that bin is
    ever sorted.  Rows that repeat an id and a draw share one verdict.
    """
    scores = stored(importance_scores(docs, target, **options))
    places = round(scores.count() * share)
    by_bin = scores.groupBy(F.floor(F.col("draw") * BINS).alias("bin")).count() \
        .orderBy(F.desc("bin"))
    above, last = 0, None
    for row in by_bin.toLocalIterator():
        last = row["bin"]
        if above + row["count"] >= places:
            break
        above += row["count"]
    edge = scores.where(F.floor(F.col("draw") * BINS) == F.lit(last)) \
        .orderBy(F.desc("draw"), "doc_id").limit(max(0, places - above)).tail(1)
    if not edge:
        return scores.withColumn("kept", F.lit(False))
    kept = (F.col("draw") > edge[0]["draw"]) | (
        (F.col("draw") == edge[0]["draw"]) & (F.col("doc_id") <= edge[0]["doc_id"]))
    return scores.withColumn("kept", F.coalesce(kept, F.lit(False)))
