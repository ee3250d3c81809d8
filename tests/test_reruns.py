"""Reruns over stored outputs, on a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import frame, line, snapshot, tables
from dayclose.plans import settle
from dayclose.plans.reports import seller_payout_schedule
from dayclose.plans.settle import settle_days
from dayclose.sources.tables import read_table
from dayclose.streaming import running_totals

FIRST, LAST = dt.date(2025, 1, 10), dt.date(2025, 1, 11)
BASE = {"seller": [{"seller_id": 1, "commission_rate": 10.0}], "shop_orders": [{"order_id": 1}],
        "products": [{"product_id": 10, "seller_id": 1}], "order_product_snapshot": [snapshot(1, 1), snapshot(2, 1)]}


def lines(*days):
    return [line(i, 10, delivered=f"2025-01-{day} 08:00:00", confirmed=f"2025-01-{day} 09:00:00") for i, day in enumerate(days, 1)]


def settled(run):
    return (sorted((r["settlement_date"], r["order_product_id"]) for r in run.details.collect()),
            sorted((r["settlement_date"], r["total_order_count"], r["total_settlement_amount"]) for r in run.headers.collect()))


@pytest.mark.parametrize("corrected", [(11, 11), (10, 10), (12, 12)])
def test_a_rerun_leaves_nothing_of_the_settled_days_behind(spark, scratch, corrected):
    settle_days(tables(spark, **BASE, order_product=lines(10, 11)), FIRST, LAST, out_dir=f"{scratch}/store")
    rerun = settle_days(tables(spark, **BASE, order_product=lines(*corrected)), FIRST, LAST, out_dir=f"{scratch}/store")
    fresh = settle_days(tables(spark, **BASE, order_product=lines(*corrected)), FIRST, LAST, out_dir=f"{scratch}/fresh")
    assert settled(rerun) == settled(fresh)


def test_a_rerun_finishes_a_line_table_whose_replacement_stopped(spark, scratch, monkeypatch):
    store, path = f"{scratch}/store", f"{scratch}/store/order_product"
    rows = [line(1, 10, delivered="2025-01-10 08:00:00"), line(2, 10, delivered="2025-01-11 08:00:00")]
    frame(spark, "order_product", rows).write.parquet(path)
    over_store = lambda: tables(spark, **BASE).override("order_product", read_table(spark, path, "order_product"), path)
    clean = settle_days(tables(spark, **BASE, order_product=rows), FIRST, LAST, out_dir=f"{scratch}/clean")

    write = settle.write_table

    def stops(df, to, *args, **kwargs):
        if to == path:  # made up for the test: the old files are gone and no new one is complete
            df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(to)
            raise OSError("stopped")
        write(df, to, *args, **kwargs)

    monkeypatch.setattr(settle, "write_table", stops)
    with pytest.raises(OSError):
        settle_days(over_store(), FIRST, LAST, out_dir=store)
    monkeypatch.undo()
    again = settle_days(over_store(), FIRST, LAST, out_dir=store)
    assert settled(again) == settled(clean)
    state = lambda run: sorted((r["order_product_id"], r["purchase_confirmed_at"]) for r in run.lines.collect())
    assert state(again) == state(clean)
    assert again.stage_counts().count() == 10
    # A loader replaces the table and leaves no marker of success: the old copy must not come back.
    newer = [*rows, line(3, 10, delivered="2025-01-11 09:00:00")]
    frame(spark, "order_product", newer).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert sorted(r["order_product_id"] for r in settle_days(over_store(), FIRST, LAST, out_dir=store).lines.collect()) == [1, 2, 3]


def test_one_confirmation_time_is_for_one_day(spark):
    with pytest.raises(ValueError):
        settle_days(tables(spark, **BASE), FIRST, LAST, confirmed_at=dt.datetime(2025, 1, 10, 12))


def test_totals_of_a_new_day_reach_a_running_stream(spark, scratch):
    store, out = f"{scratch}/store", f"{scratch}/totals"
    t = tables(spark, **BASE, order_product=lines(10, 11))
    query = None
    try:
        settle_days(t, FIRST, FIRST, out_dir=store)
        query = running_totals.start(spark, f"{store}/daily_settlement_detail", None, out, available_now=False)
        query.processAllAvailable()
        run = settle_days(t, LAST, LAST, out_dir=store)
        query.processAllAvailable()
    finally:
        if query:
            query.stop()
    got = {r["settlement_date"]: r["total_settlement_amount"] for r in running_totals.current_totals(spark, out).collect()}
    assert set(got) == {FIRST, LAST}
    assert got[LAST] == run.headers.first()["total_settlement_amount"]


def test_payouts_roll_negative_balances_forward(spark):
    nets = [100, -150, 30, 200]
    headers = frame(spark, "daily_settlement", [
        {"settlement_id": i, "seller_id": 1, "settlement_date": dt.date(2025, 1, 10 + 2 * i), "total_settlement_amount": Decimal(n)}
        for i, n in enumerate(nets)])
    rows = sorted(seller_payout_schedule(headers).collect(), key=lambda r: r["settlement_date"])
    assert [r["payout_amount"] for r in rows] == [100, 0, 0, 80]
    assert [r["carried_forward"] for r in rows] == [0, -150, -120, 0]
    assert [r["brought_forward"] for r in rows] == [0, 0, -150, -120]
    assert rows[0]["payout_date"] == dt.date(2025, 1, 11)
    late = seller_payout_schedule(headers, first=dt.date(2025, 1, 16)).collect()
    assert [(r["brought_forward"], r["payout_amount"]) for r in late] == [(-120, 80)]
