"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.session import freeze

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

# Ids are ordered as stored; a null id sorts before every other one.
NULL_ID = -(2**63)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of ``text`` (runs of anything but the six white-space characters) as an array."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are. ``translate`` is slow, and only needed where there are others."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut record batches into small ones, so that a task holds few texts as Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts_of(column: pa.Array) -> list[str]:
    """Texts of an Arrow column; null is the empty text."""
    return ["" if text is None else text for text in column.to_pylist()]


def with_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_id`` and ``_text_hash``, which find a row again in a later join. Rows with both alike are repeats."""
    return docs.withColumns({"_id": F.coalesce(F.col(id_col), F.lit(NULL_ID)), "_text_hash": F.xxhash64(F.col(text_col))})


def join_spread(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Join stored ``rows`` to ``per_key``, which has one row for each value of ``key``, so that no task gets all rows of a frequent key.

    Keys with over a thousandth of all rows, so at most a thousand of them, are looked up in a broadcast table.
    """
    frequent = freeze(rows.groupBy(key).count().where(F.col("count") > rows.count() / 1000).select(key), "frequent")
    found = rows.join(F.broadcast(per_key.join(F.broadcast(frequent), key)), key)
    return found.unionByName(rows.join(F.broadcast(frequent), key, "left_anti").join(per_key, key))
