"""Drawing the documents that are most like a target set, at random but reproducibly.

Runs of one to three words are hashed into buckets.  How much more often a bucket occurs in the target
than in the corpus gives its gain; a document's weight is the sum of its runs' gains.  Gumbel noise,
derived from the document's id, turns the highest sums into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.arrow import text_slices
from roadlens.llm.feature_hashing import hashed_runs
from roadlens.llm.ordering import numbered
from roadlens.llm.storage import stored


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts of ``texts`` (doc_id, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, slice_ in text_slices(batches):
            for _, _, found in hashed_runs(slice_, buckets):
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket") \
            .agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, rounded down;
    every bucket counts once more than it was seen."""
    all_, wanted, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_ + n) / ((s + 1) * (wanted + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id",
                     text_col: str = "text", target_text_col: str = "text", least_words: int = 20,
                     seed: int = 42, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, in favour of those like
    the texts of ``target``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features`` (runs of words), ``weight``,
    ``score`` (weight and noise) and ``rank``, which counts the drawn ones from 1 by falling score,
    ties by rising id (a null id last), and is null for all others.  A null text has no words.  Rows
    that repeat an id get the same noise and a place each.
    """
    corpus = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    wanted = target.select(F.lit(0).alias("doc_id"), target[target_text_col].alias("text"))
    gains = bucket_gains(bucket_counts(corpus, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            words, features, weight = np.zeros((3, len(texts)), np.int64)
            for n, owners, found in hashed_runs(texts, buckets):
                runs = np.bincount(owners, minlength=len(texts))
                words += runs if n == 1 else 0
                features += runs
                weight += np.bincount(owners, gains[found], len(texts)).astype(np.int64)
            yield pa.record_batch([ids, pa.array(words), pa.array(features), pa.array(weight)],
                                  ["doc_id", "n_words", "n_features", "weight"])

    id_type = corpus.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(corpus.mapInArrow(
        weigh, f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint").withColumn(
            "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    eligible = F.col("n_words") >= least_words
    places = scored.where(eligible).count() * percent // 100
    return numbered(scored, eligible, [F.desc("score"), F.asc_nulls_last("doc_id")], "earlier") \
        .withColumn("rank", F.when(eligible & (F.col("earlier") < places), F.col("earlier") + 1)) \
        .drop("earlier")
