"""Ingesting the eight input tables: typed load, defaults, validation, storage.

Every row read is stored; nothing is dropped or repaired apart from NULL
tokens and defaults for absent columns. Violations of the declared keys,
references, required columns, string limits and enums are reported as
(table, rule, column, row id) next to the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.operators import quality
from dayclose.schemas import INPUT_SCHEMAS
from dayclose.sources.csv import normalize_null_tokens
from dayclose.sources.tables import write_table

INPUT_TABLES = list(INPUT_SCHEMAS)


def read_parquet_input(spark: SparkSession, root: str, table: str) -> DataFrame:
    """An input table from ``<root>/<table>.parquet`` as stored.

    The files' own columns are kept so that absent ones can be told apart
    from NULL ones; :func:`dayclose.operators.quality.apply_defaults` then
    casts every column to its declared type and fills the absent ones.
    """
    return spark.read.parquet(f"{root}/{table}.parquet")


def validate(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations of the input tables as (table_name, rule, column_name, row_id)."""
    found = []
    for name, df in tables.items():
        found += [quality.check_unique(df, name), quality.check_required(df, name),
                  quality.check_enums(df, name)]
    for child, fk, parent, pk in quality.FOREIGN_KEYS:
        if child in tables and parent in tables:
            found.append(quality.check_references(tables[child], tables[parent], child, fk, pk))
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out


def ingest(spark: SparkSession, source: str, out_dir: str,
           reader: Callable[[SparkSession, str, str], DataFrame] = read_parquet_input) -> DataFrame:
    """Load, fill, validate and store the eight inputs; return one summary row per table.

    ``reader(spark, source, table)`` returns a table as read (Parquet by
    default; :func:`dayclose.sources.csv.load_csv` for text files). The
    typed tables go to ``<out_dir>/<table>`` and the violations to
    ``<out_dir>/_violations``; a rerun replaces both.
    """
    loaded = {name: quality.apply_defaults(normalize_null_tokens(reader(spark, source, name)), name)
              for name in INPUT_TABLES}
    for name, df in loaded.items():
        write_table(df, f"{out_dir}/{name}", partition_by=None)
    stored = {name: spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{out_dir}/{name}") for name in INPUT_TABLES}
    write_table(validate(stored), f"{out_dir}/_violations", partition_by=None)
    violations = spark.read.parquet(f"{out_dir}/_violations").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("violations"))
    read = written = None
    for name in INPUT_TABLES:
        r = loaded[name].agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
        w = stored[name].agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name))
        read = r if read is None else read.unionByName(r)
        written = w if written is None else written.unionByName(w)
    counts = read.join(written, "table_name", "inner")
    return (counts.join(violations, "table_name", "left")
                  .select("table_name", "rows_read", "rows_written",
                          F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
