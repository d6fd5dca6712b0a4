"""Finding credentials in documents, weighed by how many owners publish the same value.

Three kinds are always reported: values assigned to a password-like name (``assign``), cloud
access key ids (``access``) and long runs of hexadecimal digits (``hex``).  Other opaque tokens
(``opaque``: long, with letters and digits, and not made up of UUIDs, words and numbers) are common in
harmless text, such as documentation that thousands of repositories copy.  They are reported only
when few distinct repositories and owners in the whole corpus hold the same value, as a live
credential would.  Many credentials have letters of one case only, so both cases are not required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored
from roadlens.llm.text import running, unused

ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
FILLER = "\uffff"  # no character of any text
OPAQUE = rf"(?<![A-Za-z0-9_{FILLER}-])[A-Za-z0-9_-]{{24,}}+(?!{FILLER})"
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
WORD = r"(?:[A-Z]+|[A-Za-z]?[a-z]*(?:[A-Z]+[a-z]{2,})*+)[0-9]{0,4}"  # also JavaScript and ES6
NUMBER = r"[0-9]+[a-z]{0,2}"
READABLE = rf"(?<![A-Za-z0-9])(?:{UUID}|{WORD}|{NUMBER})(?![A-Za-z0-9])|[_-]"
UNREADABLE_CHARS = 16
KINDS = ("assign", "access", "hex", "opaque")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matched(steps: Column, kind: int) -> Column:
    """The spans of ``steps``, matches with their sizes and those of the gaps before them."""
    ends = running(F.transform(steps, lambda x: x["skip"] + x["size"]), lambda a, b: a + b)
    return F.zip_with(steps, ends, lambda x, end: F.struct(
        (end - x["size"]).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value")))


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Where ``pattern`` matches in ``text``, left to right without overlaps, as an array of
    :data:`SPANS`; ``value`` is what ``group`` holds.  The lengths of the matches and of the texts
    between them give the positions."""
    def placed(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        steps = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), found, lambda gap, hit: F.struct(
            F.length(gap).alias("skip"), F.length(hit).alias("size"),
            F.regexp_extract(hit, pattern, group).alias("value")))
        return F.flatten(F.transform(F.array(steps), lambda s: _matched(s, kind)))

    # Most texts hold no match; they are searched once and not cut up.
    return F.when(text.rlike(pattern), F.flatten(F.transform(
        F.array(F.split(text, pattern, -1)), placed))).otherwise(F.array().cast(SPANS))


def _filled(text: Column, pattern: str, certain=None) -> Column:
    """``text`` with each match of ``pattern`` (that is ``certain``) replaced by as many fillers."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    fill = lambda hit: F.repeat(F.lit(FILLER), F.length(hit))
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.concat(
        gap, F.when(hit.isNull(), "").when(certain(hit) if certain else F.lit(True), fill(hit)).otherwise(hit)))
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def _is_assigned(hit: Column) -> Column:
    return F.length(F.regexp_extract(hit, ASSIGN, 2)) >= ASSIGNED_VALUE


def _certain(text: Column) -> Column:
    assigned = F.filter(_matches(text, ASSIGN, 0, 2),
                        lambda s: F.length(s["value"]) >= ASSIGNED_VALUE)
    return F.concat(assigned, _matches(text, ACCESS, 1), _matches(text, HEX, 2))


def _opaque(text: Column) -> Column:
    """Opaque tokens that overlap no certain span.  Access keys and hexadecimal runs lie within a token;
    assigned values are filled in before, and a token that runs into one is none."""
    def unreadable(value: Column) -> Column:
        return F.length(F.regexp_replace(value, READABLE, "")) >= UNREADABLE_CHARS

    return F.filter(_matches(text, OPAQUE, 3), lambda s: (
        s["value"].rlike("[A-Za-z]") & s["value"].rlike("[0-9]") & ~s["value"].rlike(f"{ACCESS}|{HEX}")
        & unreadable(s["value"])))


def _hashed(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("value")))


def _text_key(text: Column) -> Column:
    """Tells texts apart; spans depend on the text alone, while ids can be null or repeated."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "source", owner_col: str = "source",
                 most_repositories: int = 2, most_owners: int = 2) -> DataFrame:
    """The spans of each document that look like credentials.

    Returns one row per input row: ``doc_id``; ``spans``, an array of structs of ``start``, ``kind``
    (position in :data:`KINDS`) and ``end`` (code points, end exclusive), sorted; and ``n_live``,
    the number of spans whose value at most ``most_repositories`` repositories and ``most_owners``
    owners hold.  Assigned values, access keys and hexadecimal runs are always among the spans,
    opaque tokens only if they overlap none of these and are live.  Values are compared by their
    SHA-256 and are not stored.

    A null text counts as empty and has no spans; a null repository or owner counts as one more
    name.  Ids may be null or repeated.
    """
    texts = docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
        F.coalesce(docs[repository_col].cast("string"), F.lit("")).alias("repository"),
        F.coalesce(docs[owner_col].cast("string"), F.lit("")).alias("owner"))
    certain = texts.withColumn("certain", _certain(F.col("text"))) \
        .withColumn("filled", _filled(F.col("text"), ASSIGN, _is_assigned))
    found = stored(certain.select(
        "doc_id", _text_key(F.col("text")).alias("text_key"), "repository", "owner",
        _hashed(F.col("certain")).alias("certain"), _hashed(_opaque(F.col("filled"))).alias("opaque")))

    candidates = found.select("text_key", "repository", "owner",
                              F.inline(F.concat("certain", "opaque")))
    # The extra key makes both sides of the join shuffle anew, so that adaptive execution can
    # split the occurrences of one value, or the copies of one text, that very many documents hold.
    rare = candidates.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners")) \
        .where((F.col("repositories") <= most_repositories) & (F.col("owners") <= most_owners)) \
        .select(F.xxhash64("value").alias("value_key"), "value")
    live = candidates.withColumn("value_key", F.xxhash64("value")) \
        .join(rare, ["value_key", "value"]).groupBy("text_key") \
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("live")) \
        .select(F.xxhash64("text_key").alias("join_key"), "text_key", "live")

    places = F.transform("certain", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    live_spans = F.coalesce("live", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return found.withColumn("join_key", F.xxhash64("text_key")) \
        .join(live, ["join_key", "text_key"], "left").select(
        "doc_id", F.array_sort(F.concat(places, F.filter(live_spans, lambda s: s["kind"] == 3)))
        .alias("spans"), F.size(live_spans).alias("n_live"))


def _cleaned(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``spans`` (sorted, not empty) replaced by ``mark``, those that overlap together.

    Four bytes hold each character, so that a piece can be cut out without reading what is before it."""
    def gap(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")

    def clean(wide: Column, ends: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), ends)
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
        gaps = F.filter(F.arrays_zip(before.alias("end"), starts.alias("start")),
                        lambda g: (g["start"] >= g["end"]))
        return F.array_join(F.transform(gaps, lambda g: gap(wide, g["end"], g["start"])), mark)

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    held = F.struct(F.encode(text, "UTF-32").alias("wide"), ends.alias("ends"))
    return F.get(F.transform(F.array(held), lambda h: clean(h["wide"], h["ends"])), F.lit(0))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   mark: str = "<secret>", **options) -> DataFrame:
    """``docs`` with each span that :func:`secret_spans` reports replaced by ``mark``; spans that
    overlap are replaced together.  Every row stays, and a null text stays null.  ``id_col`` has no
    influence: spans are matched to rows by their texts."""
    text, (text_key, join_key, found) = docs[text_col], unused(docs, "text_key", "join_key", "spans")
    keyed = docs.withColumn(text_key, _text_key(text))
    spans = secret_spans(keyed, text_key, text_col, **options).where(F.size("spans") > 0) \
        .groupBy("doc_id").agg(F.first("spans").alias(found)) \
        .select(F.xxhash64("doc_id").alias(join_key), F.col("doc_id").alias(text_key), found)
    cleaned = _cleaned(text, F.col(found), mark)
    return keyed.withColumn(join_key, F.xxhash64(text_key)) \
        .join(spans, [join_key, text_key], "left").select(
        *[F.when(F.col(found).isNull(), text).otherwise(cleaned).alias(c) if c == text_col
          else docs[c] for c in docs.columns])
