"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
stored tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.credentials import redact_secrets
from roadlens.llm.exact_dedup import drop_exact_duplicates
from roadlens.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from roadlens.llm.packing import pack_documents
from roadlens.llm.simhash import drop_near_duplicates
from roadlens.llm.storage import fresh_folder
from roadlens.llm.text import row_key, unused, without
from roadlens.llm.tokens import tokenizer_file
from roadlens.sources.tables import read_table

LEAST_SCORE = 0.5


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and those that no
    language fits clearly go.  Without any labelled document only texts without letters go."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    (key,) = unused(docs, "row_key")
    keyed = docs.withColumn(key, row_key(docs["doc_id"], docs["text"]))
    found = identify_languages(keyed, model, key)
    unclear = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_SCORE)
    return without(keyed, found.where(unclear), key).drop(key)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) \
        if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identified),
    ("exact de-duplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("secret masking", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
