"""Runnable jobs over a folder of stored tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.bpe import encode_and_decode
from roadlens.llm.credentials import KINDS, secret_spans
from roadlens.llm.exact_dedup import exact_duplicates
from roadlens.llm.importance import resample
from roadlens.llm.language_id import identify_languages, train_language_model
from roadlens.llm.licences import find_licences
from roadlens.llm.packing import pack_documents
from roadlens.llm.passages import remove_repeated_passages
from roadlens.llm.quality_rules import quality_verdicts
from roadlens.llm.simhash import near_duplicates
from roadlens.llm.storage import fresh_folder
from roadlens.llm.target_sampling import draw_like_target
from roadlens.llm.token_files import read_token_files, write_token_files
from roadlens.llm.tokens import tokenizer_file
from roadlens.sources.tables import read_table


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each group stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the certified quality rules keep it."""
    return quality_verdicts(read_table(spark, base_dir, "documents"),
                            read_table(spark, base_dir, "labels"), F.col("quality") == 1).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "stratum")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they are."""
    spans = secret_spans(read_table(spark, base_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))

    def listed(chosen) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))) \
            .cast("bigint").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["kind"] < KINDS.index("opaque"))
    return spans.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), "n_live")


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that a quarter of them is held out from."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                  "score")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"),
                            tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, base_dir, "documents"),
                              tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as flat token files and list every document as the files hold it."""
    folder = fresh_folder(spark, "token-files")
    manifest = write_token_files(read_table(spark, base_dir, "documents"), folder,
                                 tokenizer_file("word_bpe_49k.json"))
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of 20 words, and what is left."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def resampled_documents(spark: SparkSession, base_dir: str, most_examples: int = 100_000) -> DataFrame:
    """Every document's likeness to those labelled good and not toxic, and whether it is drawn.

    As large a share of the corpus is drawn as the labelled documents have good ones.  The model of good
    documents is fitted on at most ``most_examples`` of them, chosen by a hash of their ids, so that
    these ids can go to every task and no text has to move.
    """
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    examples = labels.where(good).select("doc_id").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    return resample(docs, docs.join(F.broadcast(examples), "doc_id", "left_semi"), share)


def named_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences and terms of use that every document names, and how certain that is."""
    found = find_licences(read_table(spark, base_dir, "documents"))
    stated = F.col("phrases.label")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed(stated).alias("base_labels"),
        listed(F.concat(stated, F.col("signatures.label"))).alias("labels"), "score")


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A twentieth of the documents with 20 words or more, drawn in favour of those like the benchmark."""
    return draw_like_target(read_table(spark, base_dir, "documents"),
                            read_table(spark, base_dir, "benchmark"), 5) \
        .select("doc_id", "n_features", "weight", "score", "rank")
