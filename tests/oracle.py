"""Compare a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["seller", "buyer", "products", "shop_orders", "order_product", "order_product_snapshot",
          "claim", "claim_refund_history", "lifecycle_event", "daily_settlement",
          "daily_settlement_detail"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return format(decimal.Decimal(value).normalize(), "f")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (column order by position), else a report."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    duck_rows = rows_of(rel.fetchall())
    spark_rows = rows_of(spark_df.collect())
    if len(rel.columns) != len(spark_df.columns):
        return f"columns differ: {spark_df.columns} vs {rel.columns}"
    if spark_rows == duck_rows:
        return None
    s, d = set(spark_rows), set(duck_rows)
    only_s = sorted(s - d, key=str)[:limit]
    only_d = sorted(d - s, key=str)[:limit]
    return (f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows\n"
            f"  only spark: {only_s}\n  only sql: {only_d}")
