"""Business rules of a settlement run, each on a few made-up rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import line, refund_record, snapshot, tables, ts
from dayclose.functions.days import assign_days
from dayclose.operators import totals
from dayclose.operators.sales import confirmed_for_sale
from dayclose.plans.settle import resettle_days, settle_days

D = dt.date(2025, 1, 10)

SELLERS = [{"seller_id": 1, "commission_rate": 10.0}, {"seller_id": 2, "commission_rate": 10.0}]
ORDERS = [{"order_id": 1}]


def headers_by_seller(run):
    return {(r["seller_id"], r["settlement_date"]): r for r in run.headers.collect()}


def test_next_midnight_belongs_to_the_next_day_unless_asked(spark):
    t = tables(spark, order_product=[line(1, 1, confirmed="2025-01-11 00:00:00")])
    lines = t["order_product"]
    assert confirmed_for_sale(lines, D, D).count() == 0
    assert confirmed_for_sale(lines, D, D, include_next_midnight=True).count() == 1
    assert assign_days(lines, "purchase_confirmed_at", D, D + dt.timedelta(days=1)) \
        .select("settlement_date").first()[0] == D + dt.timedelta(days=1)
    with pytest.raises(ValueError):
        assign_days(lines, "purchase_confirmed_at", D, D + dt.timedelta(days=1), include_next_midnight=True)


def test_one_completed_claim_releases_a_line_and_a_withdrawn_one_holds(spark):
    t = tables(
        spark,
        order_product=[line(1, 10, delivered="2025-01-10 09:00:00"), line(2, 10, delivered="2025-01-10 10:00:00"),
                       line(3, 10, delivered="2025-01-10 11:00:00")],
        order_product_snapshot=[snapshot(i, 1) for i in (1, 2, 3)],
        products=[{"product_id": 10, "seller_id": 1}], seller=SELLERS, shop_orders=ORDERS,
        claim=[{"claim_id": 1, "order_product_id": 1, "claim_status": "RECEIVED"},
               {"claim_id": 2, "order_product_id": 1, "claim_status": "COMPLETED",
                "completed_at": ts("2025-01-09 10:00:00")},
               {"claim_id": 3, "order_product_id": 2, "claim_status": "WITHDRAW"}])
    run = settle_days(t, D, D)
    confirmed = {r["order_product_id"]: r["purchase_confirmed_at"] for r in run.lines.collect()}
    assert confirmed == {1: ts("2025-01-10 23:59:59"), 2: None, 3: ts("2025-01-10 23:59:59")}
    header = headers_by_seller(run)[(1, D)]
    assert header["total_order_count"] == 2


def test_explicit_confirmation_time_moves_the_sale_to_that_day(spark):
    t = tables(spark, order_product=[line(1, 10, delivered="2025-01-10 09:00:00")],
               order_product_snapshot=[snapshot(1, 1)], products=[{"product_id": 10, "seller_id": 1}],
               seller=SELLERS, shop_orders=ORDERS)
    run = settle_days(t, D, D, confirmed_at=dt.datetime(2025, 1, 15, 12, 0, 0))
    assert run.lines.first()["purchase_confirmed_at"] == ts("2025-01-15 12:00:00")
    assert run.details.count() == 0


def test_refund_records_overwrite_and_go_to_the_snapshot_seller(spark):
    # Product 10 moved from seller 1 (at order time) to seller 2; both sell on D.
    t = tables(
        spark,
        order_product=[line(1, 10, delivered="2025-01-05 09:00:00", confirmed="2025-01-10 08:00:00"),
                       line(2, 20, delivered="2025-01-09 09:00:00", confirmed="2025-01-10 09:00:00")],
        order_product_snapshot=[snapshot(1, 1), snapshot(2, 1)],
        products=[{"product_id": 10, "seller_id": 2}, {"product_id": 20, "seller_id": 1}],
        seller=SELLERS, shop_orders=ORDERS,
        claim=[{"claim_id": 5, "order_product_id": 1, "claim_type": "REFUND", "claim_status": "COMPLETED",
                "completed_at": ts("2025-01-10 12:00:00")},
               {"claim_id": 6, "order_product_id": 1, "claim_type": "RETURN", "claim_status": "COMPLETED",
                "completed_at": ts("2025-01-10 12:00:00")}],
        claim_refund_history=[refund_record(7, 5, "30.00", seller=2), refund_record(9, 5, "20.00", seller=2),
                              refund_record(11, 6, "99.00")])
    run = settle_days(t, D, D)
    details = run.details.collect()
    refunds = [r for r in details if r["settlement_status"] == "REFUNDED"]
    assert len(refunds) == 1
    assert refunds[0]["settlement_amount"] == Decimal("20.00") and refunds[0]["seller_id"] == 1
    sale_sellers = {r["order_product_id"]: r["seller_id"] for r in details if r["settlement_status"] == "COMPLETED"}
    assert sale_sellers == {1: 2, 2: 1}


def test_refund_without_a_header_that_day_is_dropped(spark):
    t = tables(
        spark,
        order_product=[line(1, 10, delivered="2025-01-01 09:00:00", confirmed="2025-01-02 08:00:00")],
        order_product_snapshot=[snapshot(1, 1)], products=[{"product_id": 10, "seller_id": 1}],
        seller=SELLERS, shop_orders=ORDERS,
        claim=[{"claim_id": 5, "order_product_id": 1, "claim_type": "REFUND", "claim_status": "COMPLETED",
                "completed_at": ts("2025-01-10 12:00:00")}],
        claim_refund_history=[refund_record(7, 5, "30.00")])
    run = settle_days(t, D, D)
    assert run.headers.count() == 0 and run.details.count() == 0
    counts = {r["stage"]: (r["rows_in"], r["rows_out"]) for r in run.stage_counts().collect()}
    assert counts["refunds"] == (1, 0)


def test_in_transit_line_with_a_delivery_time_opens_an_all_zero_header(spark):
    t = tables(spark,
               order_product=[line(1, 10, status="IN_TRANSIT", delivered="2025-01-09 09:00:00",
                                   confirmed="2025-01-10 08:00:00")],
               order_product_snapshot=[snapshot(1, 1)], products=[{"product_id": 10, "seller_id": 1}],
               seller=SELLERS, shop_orders=ORDERS)
    header = headers_by_seller(settle_days(t, D, D))[(1, D)]
    assert header["total_order_count"] == 0 and header["total_settlement_amount"] == Decimal("0.00")


def test_line_without_its_order_opens_a_header_but_sells_nothing(spark):
    t = tables(spark,
               order_product=[line(1, 10, order=99, delivered="2025-01-09 09:00:00",
                                   confirmed="2025-01-10 08:00:00")],
               order_product_snapshot=[snapshot(1, 1)], products=[{"product_id": 10, "seller_id": 1}],
               seller=SELLERS, shop_orders=ORDERS)
    run = settle_days(t, D, D)
    assert run.headers.count() == 1 and run.details.count() == 0


def test_sale_and_refund_of_one_line_net_out(spark):
    ledger = spark.createDataFrame(
        [(1, 1, D, "COMPLETED", 2, Decimal("90.00"), Decimal("0.00"), Decimal("100.00")),
         (1, 1, D, "REFUNDED", 2, Decimal("40.00"), Decimal("5.00"), Decimal("45.00")),
         (2, 1, D, "PENDING", 1, Decimal("10.00"), Decimal("0.00"), Decimal("10.00"))],
        "settlement_id long, seller_id long, settlement_date date, settlement_status string, quantity int, "
        "settlement_amount decimal(15,2), claim_shipping_fee decimal(15,2), sales_amount decimal(15,2)")
    for c in ("tax_amount", "promotion_discount_amount", "coupon_discount_amount", "point_used_amount",
              "shipping_fee", "commission_amount"):
        ledger = ledger.withColumn(c, F.lit(Decimal("0.00")).cast("decimal(15,2)"))
    out = {r["settlement_id"]: r for r in totals.settlement_totals(ledger).collect()}
    one = out[1]
    assert (one["total_order_count"], one["total_claim_count"], one["total_quantity"]) == (1, 1, 0)
    assert one["total_settlement_amount"] == Decimal("50.00") and one["claim_shipping_fee"] == Decimal("5.00")
    two = out[2]
    assert (two["total_claim_count"], two["total_quantity"], two["sales_amount"]) == (1, -1, Decimal("10.00"))


def test_null_sell_price_on_a_line_to_sell_fails_the_run(spark):
    t = tables(spark,
               order_product=[line(1, 10, delivered="2025-01-09 09:00:00", confirmed="2025-01-10 08:00:00")],
               order_product_snapshot=[snapshot(1, 1, sell=None)], products=[{"product_id": 10, "seller_id": 1}],
               seller=SELLERS, shop_orders=ORDERS)
    with pytest.raises(Exception):
        settle_days(t, D, D).headers.collect()


def _rerun_tables(spark, tax="TAXABLE"):
    return dict(
        order_product=[line(1, 10, delivered="2025-01-09 09:00:00", confirmed="2025-01-10 08:00:00"),
                       line(2, 10, delivered="2025-01-09 09:00:00", confirmed="2025-01-10 08:30:00")],
        order_product_snapshot=[snapshot(1, 1, tax=tax), snapshot(2, 1, tax=tax)],
        products=[{"product_id": 10, "seller_id": 1}], seller=SELLERS, shop_orders=ORDERS,
        claim=[{"claim_id": 5, "order_product_id": 2, "claim_type": "REFUND", "claim_status": "COMPLETED",
                "completed_at": ts("2025-01-10 12:00:00")}],
        claim_refund_history=[refund_record(7, 5, "8.00")])


def _as_earlier_outputs(spark, run, rows):
    headers = run.headers.withColumn("created_at", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    details = run.details.drop("seller_id", "settlement_date")
    t = tables(spark, **rows)
    t._cache["daily_settlement"] = headers
    t._cache["daily_settlement_detail"] = details
    return t


MEASURES = ["settlement_id", "total_order_count", "total_claim_count", "total_quantity", "sales_amount",
            "tax_amount", "commission_amount", "total_settlement_amount", "claim_shipping_fee"]


def test_rerun_changes_no_measure_and_keeps_ids(spark, scratch):
    rows = _rerun_tables(spark)
    first = settle_days(tables(spark, **rows), D, D, out_dir=f"{scratch}/a")
    again = resettle_days(_as_earlier_outputs(spark, first, rows), D, D, out_dir=f"{scratch}/b")
    assert _measures(first.headers) == _measures(again.headers)
    assert _detail_ids(first) == _detail_ids(again)


def _measures(df):
    return sorted(tuple(r[c] for c in MEASURES) for r in df.collect())


def _detail_ids(run):
    return sorted(r["daily_settlement_detail_id"] for r in run.details.collect())


def test_tax_type_change_updates_sales_but_not_refunds(spark):
    first = settle_days(tables(spark, **_rerun_tables(spark, tax="TAXABLE")), D, D)
    changed = _rerun_tables(spark, tax="TAX_FREE")
    again = resettle_days(_as_earlier_outputs(spark, first, changed), D, D)
    taxes = {(r["order_product_id"], r["settlement_status"]): r["tax_type"] for r in again.details.collect()}
    assert taxes[(1, "COMPLETED")] == "TAX_FREE"
    assert taxes[(2, "REFUNDED")] == "TAXABLE"


def test_line_no_longer_eligible_keeps_its_old_detail(spark):
    rows = _rerun_tables(spark)
    first = settle_days(tables(spark, **rows), D, D)
    later = dict(rows, order_product=[line(1, 10, delivered="2025-01-09 09:00:00", confirmed="2025-01-11 08:00:00"),
                                      rows["order_product"][1]])
    again = resettle_days(_as_earlier_outputs(spark, first, later), D, D)
    assert 1 in {r["order_product_id"] for r in again.details.collect() if r["settlement_status"] == "COMPLETED"}
    assert headers_by_seller(again)[(1, D)]["total_order_count"] == 2


def test_a_range_equals_its_days_run_one_by_one(spark, sf001):
    from dayclose.sources.tables import Tables

    t = Tables(spark, sf001)
    first, last = dt.date(2025, 2, 10), dt.date(2025, 2, 13)
    whole = settle_days(t, first, last).headers
    key = ["seller_id", "settlement_date", "total_order_count", "total_claim_count", "total_quantity",
           "sales_amount", "total_settlement_amount"]
    parts = []
    day = first
    while day <= last:
        parts += settle_days(t, day, day).headers.select(*key).collect()
        day += dt.timedelta(days=1)
    assert sorted(map(tuple, whole.select(*key).collect())) == sorted(map(tuple, parts))
    assert len(parts) > 0


def test_rerun_over_its_own_stored_outputs_is_idempotent(spark, scratch):
    rows = _rerun_tables(spark)
    store = f"{scratch}/store"
    first = settle_days(tables(spark, **rows), D, D, out_dir=store)
    expected = _measures(first.headers)
    for _ in range(2):
        t = tables(spark, **rows)
        t = t.override("daily_settlement", spark.read.parquet(f"{store}/daily_settlement"))
        t = t.override("daily_settlement_detail", spark.read.parquet(f"{store}/daily_settlement_detail"))
        again = resettle_days(t, D, D, out_dir=store)
        assert _measures(again.headers) == expected
    stored = spark.read.parquet(f"{store}/daily_settlement")
    assert _measures(stored) == expected
    counts = spark.read.parquet(f"{store}/_stage_counts").collect()
    assert {r["stage"] for r in counts} == {"confirm", "headers", "sales", "refunds", "totals"}


def test_rerun_repairs_a_run_that_stopped_after_storing_its_details(spark, scratch):
    rows = _rerun_tables(spark)
    clean = settle_days(tables(spark, **rows), D, D, out_dir=f"{scratch}/clean")
    # The stopped run left its details but no headers and no written-back lines.
    stopped = f"{scratch}/stopped"
    spark.read.parquet(f"{scratch}/clean/daily_settlement_detail").write.partitionBy(
        "settlement_date").parquet(f"{stopped}/daily_settlement_detail")
    t = tables(spark, **rows)
    t = t.override("daily_settlement", spark.read.parquet(f"{scratch}/clean/daily_settlement").limit(0))
    t = t.override("daily_settlement_detail", spark.read.parquet(f"{stopped}/daily_settlement_detail"))
    repaired = resettle_days(t, D, D, out_dir=stopped)
    assert _measures(repaired.headers) == _measures(clean.headers)
    assert _detail_ids(repaired) == _detail_ids(clean)
    assert _measures(spark.read.parquet(f"{stopped}/daily_settlement")) == _measures(clean.headers)


def test_changes_mode_stores_only_new_confirmations(spark, scratch):
    rows = _rerun_tables(spark)
    rows["order_product"] = rows["order_product"] + [line(3, 10, delivered="2025-01-10 07:00:00")]
    rows["order_product_snapshot"] = rows["order_product_snapshot"] + [snapshot(3, 1)]
    store = f"{scratch}/changes"
    settle_days(tables(spark, **rows), D, D, out_dir=store, line_writes="changes")
    changes = spark.read.parquet(f"{store}/order_product_confirmations").collect()
    assert [(r["order_product_id"], r["purchase_confirmed_at"]) for r in changes] == [(3, ts("2025-01-10 23:59:59"))]


def test_month_store_rewrites_only_months_with_new_confirmations(spark, scratch):
    from dayclose.sources.tables import Tables

    rows = _rerun_tables(spark)
    december, january = ts("2024-12-20 10:00:00"), ts("2025-01-05 10:00:00")
    # Line 4 has no creation time, so it is stored in the NULL month.
    rows["order_product"] = [dict(r, created_at=december) for r in rows["order_product"]] + [
        dict(line(3, 10, delivered="2025-01-11 07:00:00"), created_at=january),
        line(4, 10, delivered="2025-01-11 09:00:00")]
    rows["order_product_snapshot"] = rows["order_product_snapshot"] + [snapshot(3, 1), snapshot(4, 1)]
    store = f"{scratch}/months"
    settle_days(tables(spark, **rows), D, D, out_dir=store, line_writes="months")
    folder = f"{store}/order_product"
    assert sorted(n for n in os.listdir(folder) if n.startswith("order_month=")) == [
        "order_month=2024-12-01", "order_month=2025-01-01", "order_month=__HIVE_DEFAULT_PARTITION__"]
    december_files = sorted(os.listdir(f"{folder}/order_month=2024-12-01"))
    t = tables(spark, **rows).take(Tables(spark, store, suffix=""), "order_product")
    next_day = D + dt.timedelta(days=1)
    settle_days(t, next_day, next_day, out_dir=store, line_writes="months")
    assert sorted(os.listdir(f"{folder}/order_month=2024-12-01")) == december_files
    stored = {r["order_product_id"]: r["purchase_confirmed_at"] for r in spark.read.parquet(folder).collect()}
    assert stored == {1: ts("2025-01-10 08:00:00"), 2: ts("2025-01-10 08:30:00"),
                      3: ts("2025-01-11 23:59:59"), 4: ts("2025-01-11 23:59:59")}


def test_rerun_after_a_product_moves_books_the_sale_again_with_a_fresh_id(spark):
    rows = _rerun_tables(spark)
    first = settle_days(tables(spark, **rows), D, D)
    moved = dict(rows, products=[{"product_id": 10, "seller_id": 2}])
    again = resettle_days(_as_earlier_outputs(spark, first, moved), D, D)
    details = again.details.collect()
    ids = [r["daily_settlement_detail_id"] for r in details]
    assert len(ids) == len(set(ids))
    sales_by_seller = sorted((r["seller_id"], r["order_product_id"]) for r in details
                             if r["settlement_status"] == "COMPLETED")
    assert sales_by_seller == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert any(i < 0 for i in ids)


def test_store_tables_read_back_through_folders(spark, scratch):
    from dayclose.sources.tables import Tables

    rows = _rerun_tables(spark)
    store = f"{scratch}/folders"
    first = settle_days(tables(spark, **rows), D, D, out_dir=store)
    stored = Tables(spark, store, suffix="")
    assert _measures(stored["daily_settlement"]) == _measures(first.headers)
    assert stored["daily_settlement_detail"].count() == first.details.count()
