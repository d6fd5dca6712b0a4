"""Rules on text statistics whose cutoffs are certified on labelled documents.

Each rule rejects a document when a statistic (share of symbols, of repeated lines, of repeated
phrases) exceeds a cutoff.  A cutoff is used only where labelled documents prove it safe: for each
stratum and rule the job counts how many good documents every possible cutoff would reject and
takes the lowest one for which an exact binomial test excludes a false-rejection rate above the
allowed one.  A stratum with too few labelled documents gets no cutoff and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import broadcast_if_small, stored
from roadlens.llm.text import SPACE_RUN, words

SYMBOLS = r"[#*$%&|<>]+"
RULES = ("symbols", "lines", "phrases")
STEPS = 100


def _repeated_words(tokens: Column) -> Column:
    """How many of ``tokens`` lie in a window of three that occurs twice or more.

    Sorting the 64-bit hashes of the windows, each with its position, brings equal windows together.
    """
    def marked(ws: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.struct(
            F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).alias("hash"), i.alias("at")))
        return F.transform(F.array(F.sort_array(windows)), repeated)

    def repeated(s: Column) -> Column:
        same = F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda a, b: F.when(
            a["hash"] == b["hash"], F.array(a["at"], a["at"] + 1, a["at"] + 2,
                                            b["at"], b["at"] + 1, b["at"] + 2)))
        return F.size(F.array_distinct(F.flatten(F.filter(same, lambda p: p.isNotNull()))))

    return F.flatten(F.transform(F.array(tokens), lambda ws: F.when(
        F.size(ws) > 3, marked(ws)).otherwise(F.array(F.lit(0)))))[0]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    stratum_col: str = "lang") -> DataFrame:
    """Per document: ``doc_id``, ``stratum`` (null as empty), ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to
    an earlier line) and ``n_repeat_words`` (words in three-word windows found twice or more).
    A null text counts as one without words."""
    text = F.coalesce(docs[text_col], F.lit(""))
    read = docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[stratum_col].cast("string"), F.lit("")).alias("stratum"),
                       text.alias("text"), words(text).alias("tokens"),
                       F.filter(F.split(text, "\n"), lambda x: F.btrim(
                           x, F.lit(" \t\n\x0b\x0c\r")) != "").alias("lines"))
    return read.select(
        "doc_id", "stratum", F.size("tokens").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE_RUN, "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint")
        .alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("tokens")).cast("bigint").alias("n_repeat_words"))


def _levels() -> Column:
    """Each rule's share in hundredths, rounded up, as an array of (rule, level)."""
    shares = {"symbols": ("n_symbols", "word_chars"), "lines": ("n_dup_lines", "n_lines"),
              "phrases": ("n_repeat_words", "n_words")}
    return F.array(*[F.struct(F.lit(rule).alias("rule"), F.least(F.lit(STEPS + 1), F.coalesce(
        F.ceil(F.try_divide(F.col(part) * STEPS, F.col(whole))), F.lit(0))).cast("int")
        .alias("level")) for rule, (part, whole) in shares.items()])


def chance_of_so_few(rejected: Column, total: Column, rate: float) -> Column:
    """The chance that at most ``rejected`` of ``total`` documents are rejected when each is with
    probability ``rate``: the exact binomial sum, term by term in logarithms."""
    odds = rate / (1 - rate)
    first = total * F.log(F.lit(1 - rate))

    def following(done: Column, j: Column) -> Column:
        term = done["term"] + F.log((total - j + 1) / j * odds)
        most = F.greatest(done["sum"], term)
        return F.struct(term.alias("term"), (most + F.log1p(F.exp(
            F.least(done["sum"], term) - most))).alias("sum"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)) \
        .otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, F.struct(first.alias("term"), first.alias("sum")), following,
                       lambda done: F.exp(done["sum"]))


def certified_cutoffs(statistics: DataFrame, labels: DataFrame, good: Column,
                      false_rejection: float, confidence: float) -> DataFrame:
    """The lowest safe cutoff of each ``stratum`` and ``rule``, where there is one.

    ``labels`` has ``doc_id``; ``good`` tells its good documents.  In every stratum, all rules
    together reject more than ``false_rejection`` of the good documents with a chance of at most
    ``1 - confidence`` over all strata: the rate is shared between the rules, the error chance
    between all strata and rules (Bonferroni), and cutoffs are tested from the highest down, which
    needs no further correction.
    """
    wanted = labels.where(good).select(F.col("doc_id").alias("good_id")).distinct()
    by_level = statistics.join(wanted, F.col("doc_id") == F.col("good_id")) \
        .select("stratum", F.inline(_levels())) \
        .groupBy("stratum", "rule", "level").agg(F.count("*").alias("n")) \
        .groupBy("stratum", "rule").agg(
            F.sum("n").alias("total"), F.collect_list(F.struct("level", "n")).alias("levels"))
    strata = statistics.select("stratum").distinct().count()
    rate = false_rejection / len(RULES)
    tried = by_level.withColumn("cutoff", F.explode(F.sequence(F.lit(1), F.lit(STEPS)))) \
        .withColumn("rejected", F.aggregate(
            "levels", F.lit(0).cast("bigint"), lambda done, x: done + F.when(
                x["level"] > F.col("cutoff"), x["n"]).otherwise(F.lit(0).cast("bigint"))))
    few = F.when(F.col("rejected") < F.col("total") * rate, chance_of_so_few(
        F.col("rejected"), F.col("total"), rate))
    return tried.where(few <= (1 - confidence) / (len(RULES) * max(1, strata))) \
        .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id",
                     text_col: str = "text", stratum_col: str = "lang", least_words: int = 50,
                     most_repeated: int = 50, false_rejection: float = 0.02,
                     confidence: float = 0.95) -> DataFrame:
    """The statistics of :func:`text_statistics` and two verdicts for each document.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` percent of
    them in repeated phrases.  ``kept``: neither that nor above a certified cutoff of its stratum
    (see :func:`certified_cutoffs`; without usable labels only the base rules reject).
    """
    statistics = stored(text_statistics(docs, id_col, text_col, stratum_col))
    cutoffs = certified_cutoffs(statistics, labels, good, false_rejection, confidence)
    limits = broadcast_if_small(cutoffs.groupBy(F.col("stratum").alias("limit_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")))
    failed = (F.col("n_words") < least_words) \
        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    beyond = F.exists(_levels(), lambda x: x["level"] > F.coalesce(
        F.try_element_at("limits", x["rule"]), F.lit(STEPS + 1)))
    return statistics.join(limits, F.col("stratum") == F.col("limit_stratum"), "left") \
        .withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & ~beyond) \
        .drop("limit_stratum", "limits")
