"""Relational databases: parallel range scans in, batched inserts out.

Reads split the key range into ``partitions`` ranges, each scanned by its own
task with its own connection; filters and the column list are pushed into the
SQL the database runs, and ``fetchsize`` bounds memory per task. Writes insert
in batches of ``batch_size`` rows, one transaction per partition.

Timestamps without zone stay ``timestamp_ntz`` (``preferTimestampNTZ``) and
money stays decimal. No JDBC driver for a particular database ships with this
library; put the driver's jar on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.schemas import INPUT_SCHEMAS
from dayclose.sources.tables import conform


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """The smallest and largest key, read with one aggregate query on the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int,
              properties: dict[str, str] | None = None, bounds: tuple[int, int] | None = None,
              fetch_size: int = 1000) -> DataFrame:
    """Scan ``table`` in ``partitions`` parallel key ranges.

    Filters and projections applied to the result are pushed into each
    range's query. Known input tables come back with their declared types.
    """
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, key, properties)
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(int(partitions), 1), properties=props)
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, table) if table in INPUT_SCHEMAS else df


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
               properties: dict[str, str] | None = None, mode: str = "append",
               max_connections: int | None = None) -> None:
    """Insert the rows of ``df`` into ``table`` in batches.

    ``max_connections`` caps how many tasks write at once (the database's
    connection limit); the tasks that compute the rows stay as many as they are.
    """
    out = df.repartition(max_connections) if max_connections else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
