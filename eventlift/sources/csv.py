"""CSV exports of the canonical sales table and their reloads.

Writing quotes fields that hold commas or quotes (a quote is escaped by
doubling it), keeps leading and trailing spaces, writes NULL as an empty
field and the empty string as ``""``.  Reading uses a control character as
the NULL marker, so an empty unquoted field reads as NULL while ``""`` reads
back as the empty string.  Records may span lines (text with line breaks),
so reads are multi-line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlift.sources.schemas import CANONICAL_SALES

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
# Marker that no field holds: an unquoted empty field is then the only NULL.
NULL_MARKER = "\u0001\u0002no value in this field\u0002\u0001"
# Fields of a line that has too few or too many of them.
CORRUPT_LINE = "_corrupt_line"
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "dateFormat": "yyyy-MM-dd",
    "columnPruning": "false",
}


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Write part files with a header line to ``path``, replacing an earlier run."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def append_sales_csv(df: DataFrame, path: str) -> None:
    """Add part files to an existing export folder."""
    df.write.mode("append").options(**WRITE_OPTIONS).csv(path)


def read_sales_csv(spark: SparkSession, path: str, schema: T.StructType = CANONICAL_SALES) -> DataFrame:
    """Read an export under a declared schema; the header must name the schema's columns; any bad field fails."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType = CANONICAL_SALES) -> DataFrame:
    """Read an export with the declared column names, every field as text, so that bad fields can be counted.

    A line with too few or too many fields has its text in ``CORRUPT_LINE``.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*schema.names, CORRUPT_LINE]])
    options = {**READ_OPTIONS, "enforceSchema": "false", "columnNameOfCorruptRecord": CORRUPT_LINE}
    return spark.read.schema(text).options(**options).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read CSV files with a header and take the named columns, in any file order, converted to the given types.

    ``columns`` maps header names to Spark type names; ``date`` columns are
    parsed as ISO dates.  Each conversion is a column expression, so no
    separate pass over the files is needed to infer types.  All files must
    name the same columns in the same order; a file that differs fails the read.
    """
    names = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path).columns
    header = T.StructType([T.StructField(name, T.StringType()) for name in names])
    raw = spark.read.schema(header).options(**READ_OPTIONS).option("enforceSchema", "false").csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}; found {raw.columns}")
    out = []
    for name, type_name in columns.items():
        text = F.nullif(F.col(f"`{name}`"), F.lit(""))
        if type_name == "date":
            out.append(F.to_date(text, "yyyy-MM-dd").alias(name))
        else:
            out.append(text.cast(type_name).alias(name))
    return raw.select(*out)


def read_raw_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the till's raw CSV export by position (header skipped); a malformed value fails the load.

    Every column is read, so a bad value anywhere fails even when a query
    later uses only some columns.
    """
    from eventlift.sources.schemas import RAW_EXPORT_CSV

    raw = spark.read.schema(RAW_EXPORT_CSV).options(**READ_OPTIONS).option("mode", "FAILFAST").option("enforceSchema", "true").csv(path)
    # Holds for every line, and has each field converted whichever columns are used later.
    every_field = F.concat_ws("", *[F.col(f"`{name}`").cast("string") for name in raw.columns])
    return raw.where(every_field != NULL_MARKER)


def read_till_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw till files in folders named ``store_id=<shop>``, every field as text, so that bad ones can be listed.

    Columns go by their position; header texts don't matter.  A line with too few or too many fields has its
    text in ``CORRUPT_LINE``.
    """
    from eventlift.sources.schemas import RAW_EXPORT_CSV

    text = T.StructType([T.StructField(name, T.StringType()) for name in [*RAW_EXPORT_CSV.names, CORRUPT_LINE]])
    raw = spark.read.schema(text).options(**READ_OPTIONS, columnNameOfCorruptRecord=CORRUPT_LINE).csv(path)
    if "store_id" not in raw.columns:
        raise ValueError(f"no folders named store_id=<shop> in {path}")
    return raw.withColumn("store_id", F.col("store_id").cast("bigint"))
