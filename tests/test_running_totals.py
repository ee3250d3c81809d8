"""Running totals of long streams and of headers that arrive late, on a few made-up rows."""

import datetime as dt
import os
from decimal import Decimal

from builders import frame, ts
from dayclose.streaming import running_totals

DAY = dt.date(2025, 1, 10)


def detail(id_, header, amount, created="2025-01-11 01:00:00"):
    return {"daily_settlement_detail_id": id_, "daily_settlement_id": header, "order_product_id": id_, "quantity": 1,
            "settlement_status": "COMPLETED", "settlement_amount": Decimal(amount), "created_at": ts(created)}


def header(id_, seller, created="2025-01-11 01:00:00"):
    return {"settlement_id": id_, "seller_id": seller, "settlement_date": DAY, "created_at": ts(created)}


def add(spark, table, rows, path):
    frame(spark, table, rows).coalesce(1).write.mode("append").parquet(path)


def paid(df):
    return {r["seller_id"]: (r["total_order_count"], r["total_settlement_amount"]) for r in df.collect()}


def test_readers_of_a_long_stream_read_few_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(running_totals, "COMPACT_EVERY", 2)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i in range(5):
        add(spark, "daily_settlement_detail", [detail(i, 1 + i % 2, i + 1)], landing)
    headers = frame(spark, "daily_settlement", [header(1, 7), header(2, 8)])
    got = running_totals.run_to_end(spark, landing, headers, out, max_files_per_trigger=1)
    assert sum(n for n, _ in paid(got).values()) == 5 and sum(a for _, a in paid(got).values()) == 15
    batches = len(os.listdir(f"{out}/totals"))
    parts = running_totals.current_parts(spark, out)
    assert batches >= 5 and len(parts) <= 2
    assert parts[0].endswith(f"compacted/batch_id={batches // 2 * 2 - 1}")
    # A repeated compaction makes the same table; while one is incomplete the one before is used.
    last = batches // 2 * 2 - 1
    running_totals.compact(spark, out, last)
    assert paid(running_totals.current_totals(spark, out)) == paid(got)
    os.rename(f"{out}/compacted/batch_id={last}/_SUCCESS", f"{scratch}/moved")
    assert len(running_totals.current_parts(spark, out)) > len(parts)
    assert paid(running_totals.current_totals(spark, out)) == paid(got)


def test_a_header_that_arrives_after_its_details_still_counts_them(spark, scratch):
    details, headers, out = f"{scratch}/details", f"{scratch}/headers", f"{scratch}/out"

    def totals_now():
        running_totals.start_matching(spark, details, headers, out).awaitTermination()
        return paid(running_totals.run_to_end(spark, f"{out}/details", None, f"{out}/totals"))

    add(spark, "daily_settlement_detail", [detail(1, 1, 10), detail(2, 2, 20)], details)
    add(spark, "daily_settlement", [header(1, 7)], headers)
    assert totals_now() == {7: (1, 10)}
    add(spark, "daily_settlement", [header(2, 8, "2025-01-12 01:00:00")], headers)
    assert totals_now() == {7: (1, 10), 8: (1, 20)}
    # A rerun three weeks later adds to the first header.
    add(spark, "daily_settlement_detail", [detail(3, 1, 5, "2025-02-01 01:00:00")], details)
    assert totals_now() == {7: (2, 15), 8: (1, 20)}
