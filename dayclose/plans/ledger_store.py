"""Merging new details into a ledger stored by settlement day, without touching its other days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dayclose.operators import ledger as L
from dayclose.schemas import DETAIL_SCHEMA
from dayclose.session import freeze
from dayclose.sources.tables import write_partitioned


def upsert_stored_details(path: str, incoming: DataFrame, run_ts: dt.datetime, keep_tax_type: bool | str = False) -> None:
    """Merge ``incoming`` into the details stored at ``path`` by ``settlement_date`` (see :func:`dayclose.operators.ledger.upsert_details`).

    The days of ``incoming`` are collected, at most one value for each day of the ledger's history, so that
    Spark reads and replaces only their folders. Of other days just the ids near those of new rows are read.
    """
    spark = incoming.sparkSession
    incoming = freeze(incoming, "incoming")
    days = [row[0] for row in incoming.select("settlement_date").distinct().collect()]
    if not days:
        return
    stored = spark.read.schema(StructType([*DETAIL_SCHEMA.fields, StructField("settlement_date", DateType())])).parquet(path)
    touched = stored.where(F.col("settlement_date").isin(days))
    changes = freeze(L.upsert_details(touched, incoming, run_ts, keep_tax_type), "merged")
    dates = touched.select("daily_settlement_id", "settlement_date").union(incoming.select("settlement_id", "settlement_date")).distinct()
    merged = L.settle_new_ids(changes, stored.select("daily_settlement_detail_id")).join(dates, "daily_settlement_id")
    write_partitioned(freeze(merged.select(*L.DETAIL_COLUMNS, "settlement_date"), "staged"), path)
