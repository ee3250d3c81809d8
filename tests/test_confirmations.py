"""Confirmations kept as changes: later runs see them, and a fold puts them into the line table."""

import datetime as dt
import os

import pytest

from builders import frame, line, snapshot, tables, ts
from dayclose.plans.settle import fold_confirmations, resettle_days, settle_days
from dayclose.sources.tables import Tables

FIRST, NEXT = dt.date(2025, 1, 10), dt.date(2025, 1, 11)
BASE = {"seller": [{"seller_id": 1, "commission_rate": 10.0}], "shop_orders": [{"order_id": 1}],
        "products": [{"product_id": 10, "seller_id": 1}], "order_product_snapshot": [snapshot(i, 1) for i in range(1, 6)]}
LINES = [dict(line(1, 10, delivered="2025-01-10 08:00:00"), created_at=ts("2024-12-20 10:00:00")),
         dict(line(2, 10, delivered="2025-01-11 08:00:00"), created_at=ts("2025-01-05 10:00:00")),
         line(3, 10, delivered="2025-01-10 09:00:00", confirmed="2025-01-11 09:00:00"),
         line(4, 10, delivered="2025-01-10 10:00:00", status="IN_TRANSIT")]
LATE = line(5, 10, delivered="2025-01-10 11:00:00")
# The claim opens after line 1 was confirmed, which it can't undo.
CLAIM = [{"claim_id": 1, "order_product_id": 1, "claim_type": "RETURN", "claim_status": "RECEIVED"}]


def outcome(run):
    return (sorted((r["order_product_id"], r["purchase_confirmed_at"]) for r in run.lines.collect() if r["purchase_confirmed_at"]),
            sorted((r["settlement_date"], r["order_product_id"], r["settlement_amount"]) for r in run.details.collect()),
            sorted((r["settlement_date"], r["total_order_count"]) for r in run.headers.collect()))


def test_later_runs_see_confirmations_kept_as_changes(spark, scratch):
    full, changes = f"{scratch}/full", f"{scratch}/changes"
    loaded = tables(spark, **BASE, order_product=LINES)
    assert outcome(settle_days(loaded, FIRST, FIRST, out_dir=full)) == \
        outcome(settle_days(loaded, FIRST, FIRST, out_dir=changes, line_writes="changes"))

    # The lines are loaded again, as they were, with a late one; the full table gets the late one too.
    after = tables(spark, **BASE, claim=CLAIM, order_product=[*LINES, LATE])
    stored = Tables(spark, full, suffix="")["order_product"]
    whole = after.override("order_product", stored.unionByName(frame(spark, "order_product", [LATE])))
    for job, days in ((settle_days, (FIRST, NEXT)), (resettle_days, (FIRST, NEXT)), (settle_days, (NEXT, NEXT))):
        expected = outcome(job(whole, *days))
        got = outcome(job(after, *days, out_dir=changes, line_writes="changes"))
        assert got[1:] == expected[1:]
        assert dict(got[0])[1] == ts("2025-01-10 23:59:59")
    kept = spark.read.parquet(f"{changes}/order_product_confirmations").collect()
    assert sorted((r["order_product_id"], r["settlement_date"]) for r in kept) == [(1, FIRST), (2, NEXT), (5, FIRST)]


def test_a_fold_moves_confirmations_into_the_line_table(spark, scratch):
    store = f"{scratch}/store"
    loaded = tables(spark, **BASE, order_product=LINES)
    settle_days(loaded, FIRST, FIRST, out_dir=store, line_writes="changes")
    fold_confirmations(loaded, store)
    assert spark.read.schema("order_product_id bigint").parquet(f"{store}/order_product_confirmations").count() == 0
    with pytest.raises(ValueError):
        settle_days(loaded, NEXT, NEXT, out_dir=store, line_writes="changes")

    over_store = lambda: loaded.take(Tables(spark, store, suffix=""), "order_product")
    december = f"{store}/order_product/order_month=2024-12-01"
    files = sorted(os.listdir(december))
    settle_days(over_store(), NEXT, NEXT, out_dir=store, line_writes="changes")
    fold_confirmations(over_store(), store)
    assert sorted(os.listdir(december)) == files
    times = {r["order_product_id"]: r["purchase_confirmed_at"] for r in over_store()["order_product"].collect()}
    assert times == {1: ts("2025-01-10 23:59:59"), 2: ts("2025-01-11 23:59:59"), 3: ts("2025-01-11 09:00:00"), 4: None}
