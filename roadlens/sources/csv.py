"""CSV inputs and outputs, the path manifest, and loading crash tables by name.

Crash extracts arrive as CSV files with a header row, one file per table, listed in a JSON
manifest.  Empty fields read as NULL; the text ``NA`` stays a string.  Reports leave as headerless
CSV folders that replace earlier output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.quality import dedup_stored_rows
from roadlens.session import written

# Manifest keys of the six crash input files, and the stored table each one holds.
TABLE_KEYS = {
    "UNITS": "crash_units",
    "PRIMARY PERSON": "crash_persons",
    "CHARGES": "crash_charges",
    "DAMAGES": "crash_damages",
    "ENDORSE": "crash_endorsements",
    "RESTRICT": "crash_restrictions",
}

# Manifest keys whose tables drop exact copies when loaded for the reports.
DEDUPLICATED_KEYS = frozenset({"UNITS", "CHARGES", "DAMAGES"})

# Columns that hold codes or free text; schema inference would turn an all-digit column into
# integers and lose leading zeros, so these, and all names that end in one of the suffixes, are
# always read as strings.
TEXT_COLUMNS = ("drvr_zip", "citation_nbr", "vin", "charge", "damaged_property")
TEXT_SUFFIXES = ("_id", "_fl")

# Crash numbers exceed the integer range in real extracts; an inferred integer is widened.
WIDE_COLUMNS = ("crash_id",)


def read_csv_inferred(spark: SparkSession, path: str, text_columns=TEXT_COLUMNS,
                      wide_columns=WIDE_COLUMNS, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file or folder with header rows and inferred column types.

    Empty fields are NULL and the text ``NA`` stays a string.  After inference, columns named in
    ``text_columns`` or ending in :data:`TEXT_SUFFIXES` are read as text (codes keep leading zeros)
    and integer columns named in ``wide_columns`` as bigint, whatever the letter case of the header.
    Inference costs one extra pass over the input, which a ``schema`` saves.
    """
    if schema is not None:
        return spark.read.option("header", True).schema(schema).csv(path)
    inferred = spark.read.option("header", True).option("inferSchema", True).csv(path)
    fields, changed = [], False
    for f in inferred.schema.fields:
        kind, name = f.dataType, f.name.lower()
        is_text = name in text_columns or (name.endswith(TEXT_SUFFIXES) and name not in wide_columns)
        if is_text and not isinstance(kind, T.StringType):
            kind, changed = T.StringType(), True
        elif name in wide_columns and isinstance(kind, T.IntegerType):
            kind, changed = T.LongType(), True
        fields.append(T.StructField(f.name, kind, True))
    if not changed:
        return inferred
    return spark.read.option("header", True).schema(T.StructType(fields)).csv(path)


def read_csv_headerless(spark: SparkSession, path: str, schema: T.StructType | None = None
                        ) -> DataFrame:
    """Read a headerless CSV folder; without a schema the columns are strings ``_c0``, ``_c1``..."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv_replace(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing whatever the folder held.

    Values keep their leading and trailing spaces.  Spark's overwrite mode removes the old
    folder's files before the new ones are committed, so a failed write leaves no output (and
    not the old one).
    """
    (df.write.mode("overwrite").option("header", header)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the multi-line JSON path manifest into one row of nested structs."""
    return spark.read.option("multiLine", True).json(path)


def manifest_section(manifest: DataFrame, section: str) -> dict[str, str]:
    """The key-to-path mapping of one manifest section (``Input`` or ``Output``).

    The manifest is one small configuration record, so it is the one thing read to the driver.
    A missing or empty section gives an empty mapping.
    """
    if section not in manifest.columns:
        return {}
    row = manifest.select(f"{section}.*").first()
    return {} if row is None else {k: v for k, v in row.asDict().items() if v is not None}


def resolve_table_key(name: str) -> str:
    """Upper-case ``name`` and check it is one of the six manifest keys (spaces kept as given)."""
    key = name.upper()
    if key not in TABLE_KEYS:
        raise ValueError(f"unknown crash table name {name!r}; expected one of {sorted(TABLE_KEYS)}")
    return key


def scan_named_table(spark: SparkSession, input_paths: dict[str, str], name: str) -> DataFrame:
    """Load one crash input by a case-insensitive name, as read (no de-duplication).

    ``input_paths`` maps manifest keys to CSV paths.  An unknown name raises ``ValueError``.
    """
    key = resolve_table_key(name)
    paths = {k.upper(): v for k, v in input_paths.items()}
    if key not in paths:
        raise ValueError(f"the manifest has no path for {key!r}")
    return read_csv_inferred(spark, paths[key])


def load_named_tables(spark: SparkSession, input_paths: dict[str, str], folder: str | None = None
                      ) -> dict[str, DataFrame]:
    """Load every crash input of the manifest, dropping exact copies where the rules say so.

    Inputs that lose their copies are parsed once and kept as Parquet below ``folder`` (by default under
    the shared folder), where copies are found without moving all rows.  Returns a mapping from manifest
    key to DataFrame.
    """
    tables = {}
    for key in input_paths:
        df = scan_named_table(spark, input_paths, key)
        tables[resolve_table_key(key)] = dedup_stored_rows(written(df, folder)) \
            if key.upper() in DEDUPLICATED_KEYS else df
    return tables


def read_back_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as a headerless CSV folder at ``path`` (replacing earlier contents) and
    read it back without a schema: string columns ``_c0``, ``_c1``, ..."""
    write_csv_replace(report, path)
    return read_csv_headerless(spark, path)


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: ``table_name`` (the manifest key) and ``n_rows``."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(key).alias("table_name"), "n_rows")
             for key, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def typed_units_load(spark: SparkSession, path: str, casts: dict[str, str] | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Read a unit CSV with every column as text, then cast the known columns by header name.

    Columns are bound by name, never by position.  A numeric field that is present but does
    not parse becomes NULL in the result and is recorded in the rejects table
    ``(column_name, value)``; the load never fails on such a value.
    """
    casts = casts or {
        "crash_id": "bigint", "unit_nbr": "int", "death_cnt": "int", "tot_injry_cnt": "int",
        "veh_make_id": "string", "veh_body_styl_id": "string",
    }
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    typed_cols = []
    for name, kind in casts.items():
        typed_cols.append(F.col(name) if kind == "string" else F.col(name).try_cast(kind).alias(name))
    typed = raw.select(*typed_cols)
    numeric = [n for n, k in casts.items() if k != "string"]
    bad = [F.when(F.col(n).isNotNull() & F.col(n).try_cast(casts[n]).isNull(),
                  F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")))
           for n in numeric]
    rejects = (raw.select(F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull())).alias("r"))
               .select("r.column_name", "r.value"))
    return typed, rejects


# Columns of the crash extracts that hold numbers; all others are text, whatever they look like.
NUMBER_COLUMNS = {"crash_id": "bigint", "unit_nbr": "int", "prsn_nbr": "int", "veh_mod_year": "int",
                  "prsn_age": "int", "death_cnt": "int", "tot_injry_cnt": "int"}


def read_csv_exact(spark: SparkSession, path: str, numbers: dict[str, str] = NUMBER_COLUMNS,
                   line_end: str = "\n") -> DataFrame:
    """Read CSV files with a header line, keeping text exactly as written.

    Values in quotes may hold commas, line breaks and quotes (doubled).  Columns are named by the header
    in lower case; those in ``numbers`` get its types and all others stay text.  Empty fields are NULL.
    A file is read by one task, as a line break may lie inside a value, so deliver large extracts in
    several files.  A number that cannot be read as one fails the import.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', lineSep=line_end,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="")
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(numbers.get(c.lower(), "string"))
                        .alias(c.lower()) for c in raw.columns])


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: ``n_rows``, ``n_null`` and ``n_chars``, the characters of all its values
    written as text; equal totals on both sides of an import show that nothing was lost."""
    def of_table(name: str, df: DataFrame) -> DataFrame:
        measured = df.agg(F.count("*").alias("n_rows"), *[F.struct(
            F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_null"),
            F.coalesce(F.sum(F.length(F.col(c).cast("string"))), F.lit(0)).cast("bigint").alias("n_chars"))
            .alias(f"of_{c}") for c in df.columns])
        return measured.select("n_rows", F.inline(F.array(*[f"of_{c}" for c in df.columns]))) \
            .select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null", "n_chars")

    return reduce(DataFrame.unionByName, [of_table(name, df) for name, df in tables.items()])


def import_crash_extract(spark: SparkSession, input_paths: dict[str, str], save) -> dict[str, DataFrame]:
    """Import the crash files of ``input_paths`` (by the keys of :data:`TABLE_KEYS`) and return the stored
    tables.  ``save(name, df)`` stores one and returns its rows.  Units, charges and damages keep each
    distinct row once, the others all rows."""
    tables = {}
    for key, path in input_paths.items():
        key = resolve_table_key(key)
        df = read_csv_exact(spark, path)
        tables[TABLE_KEYS[key]] = save(TABLE_KEYS[key], dedup_stored_rows(written(df))
                                       if key in DEDUPLICATED_KEYS else df)
    return tables
