"""Details merged into a ledger stored by day, on a few made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import line, snapshot, tables
from dayclose.plans.ledger_store import upsert_stored_details
from dayclose.plans.settle import settle_days

FIRST, LAST = dt.date(2025, 1, 10), dt.date(2025, 1, 11)
BASE = {"seller": [{"seller_id": 1, "commission_rate": 10.0}], "shop_orders": [{"order_id": 1}],
        "products": [{"product_id": 10, "seller_id": 1}]}


def test_only_days_with_new_details_are_rewritten(spark, scratch):
    lines = [line(i, 10, delivered=f"2025-01-1{i % 2} 08:00:00") for i in range(4)]
    settle_days(tables(spark, **BASE, order_product=lines[:3], order_product_snapshot=[snapshot(i, 1) for i in range(4)]),
                FIRST, LAST, out_dir=f"{scratch}/store")
    path = f"{scratch}/store/daily_settlement_detail"
    untouched = sorted(os.listdir(f"{path}/settlement_date={FIRST}"))
    before = {r["order_product_id"]: r for r in spark.read.parquet(path).collect()}

    # Prices of the second day are corrected, and one more line is sold on it.
    again = settle_days(tables(spark, **BASE, order_product=lines, order_product_snapshot=[snapshot(i, 1, sell="20.00") for i in range(4)]), LAST, LAST)
    upsert_stored_details(path, again.details.withColumnRenamed("daily_settlement_id", "settlement_id"), dt.datetime(2025, 1, 20))

    after = {r["order_product_id"]: r for r in spark.read.parquet(path).collect()}
    assert sorted(os.listdir(f"{path}/settlement_date={FIRST}")) == untouched
    assert {i: (r["sales_amount"], r["settlement_date"]) for i, r in after.items()} == \
        {0: (10, FIRST), 1: (20, LAST), 2: (10, FIRST), 3: (20, LAST)}
    assert all(after[i]["daily_settlement_detail_id"] == r["daily_settlement_detail_id"] for i, r in before.items())
    upsert_stored_details(path, again.details.withColumnRenamed("daily_settlement_id", "settlement_id").where(F.lit(False)), dt.datetime(2025, 1, 21))
    assert spark.read.parquet(path).count() == 4
