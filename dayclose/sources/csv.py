"""Bulk-loading the input tables from comma-separated files.

The dialect: one header row whose names are ignored (columns bind by
position), comma separators, fields optionally in double quotes with quotes
doubled inside, times as ``yyyy-MM-dd HH:mm:ss[.ffffff]``, and NULL as an
empty field or, in time columns, the bare text ``null`` in any case.

Every column is read as text with a fixed schema (no inference), NULL tokens
are normalised, and then each column is cast to its declared type. Under ANSI
mode a value that does not parse fails the load, and ``FAILFAST`` fails it on
a row with the wrong number of fields: a malformed row is never skipped.

Fields may hold line breaks. Files that have such fields are read with
``multiLine``, each in one task; others are split among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayclose.schemas import INPUT_SCHEMAS
from dayclose.sources.tables import conform

# Time columns the seed files write as the text null.
NULL_TOKEN_COLUMNS = ("purchase_confirmed_at", "delivery_completed_at", "completed_at")

# Reading: an empty unquoted field is NULL and a quoted empty field ("") is
# the empty string. The NUL character never occurs as a whole field, so
# using it as nullValue keeps Spark from also turning "" into NULL.
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}

# Writing the same dialect: NULL as an empty field, the empty string as "",
# quotes only where a field needs them.
WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def text_schema(table: str) -> T.StructType:
    """The table's columns, all as strings, in declared order."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in INPUT_SCHEMAS[table].fields])


def null_token(column: Column) -> Column:
    """NULL where the text is ``null`` in any case (surrounding spaces ignored), else the text."""
    return F.when(F.lower(F.trim(column)) == "null", F.lit(None).cast("string")).otherwise(column)


def normalize_null_tokens(df: DataFrame, cols: tuple[str, ...] | list[str] = NULL_TOKEN_COLUMNS) -> DataFrame:
    """Turn the text null into NULL in those of ``cols`` that ``df`` holds as text."""
    types = dict(df.dtypes)
    present = [c for c in cols if types.get(c) == "string"]
    return df.withColumns({c: null_token(F.col(c)) for c in present})


def fields_cross_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may hold a line break: only then has some line an odd number of quotes.

    The files are read as plain lines by as many tasks as their size asks for, up to the first such line.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str, table: str, multi_line: bool | None = None) -> DataFrame:
    """Read the files of one table as text columns bound by position.

    With ``multi_line`` each file is read by one task, as fields may cross lines; without, large files are
    split. By default the files are looked through first to find out which they need.
    """
    if multi_line is None:
        multi_line = fields_cross_lines(spark, path)
    return spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).schema(text_schema(table)).csv(path)


def load_csv(spark: SparkSession, path: str, table: str, multi_line: bool | None = None) -> DataFrame:
    """Load one input table from CSV with its declared types."""
    return conform(normalize_null_tokens(read_csv_text(spark, path, table, multi_line)), table)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table in the same dialect."""
    df.write.options(**WRITE_OPTIONS).mode("overwrite").csv(path)
