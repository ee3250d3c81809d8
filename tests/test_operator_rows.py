"""Single operators on a few made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import frame, line, money, refund_record, snapshot, tables, ts
from dayclose.operators import headers as H
from dayclose.operators import ledger as L
from dayclose.operators import lifecycle, quality
from dayclose.plans import reports
from dayclose.plans.settle import settle_days

DAY = dt.date(2025, 1, 10)
RUN = dt.datetime(2025, 2, 1)


def event(id_, kind, target, occurred, received):
    return {"event_id": id_, "kind": kind, "target_id": target, "occurred_at": ts(occurred), "received_at": ts(received) if received else None}


EVENTS = [
    event(1, "DELIVERY_COMPLETED", 1, "2025-01-10 08:00:00", "2025-01-10 09:00:00"),
    event(2, " delivery_completed", 1, "2025-01-09 08:00:00", "2025-01-12 09:00:00"),  # received last, so it wins
    event(2, " delivery_completed", 1, "2025-01-09 08:00:00", "2025-01-12 09:00:00"),  # a repeat changes nothing
    event(3, "DELIVERY_COMPLETED", 2, "2025-01-10 01:00:00", "2025-01-11 00:00:00"),
    event(4, "DELIVERY_COMPLETED", 2, "2025-01-10 02:00:00", "2025-01-11 00:00:00"),  # a tie goes to the larger id
    event(9, "DELIVERY_COMPLETED", 2, "2025-01-10 03:00:00", None),  # loses to any with a received time
    event(5, "CLAIM_COMPLETED", 7, "2025-01-10 05:00:00", "2025-01-10 06:00:00"),
    event(6, "REFUND_PAID", 8, "2025-01-10 07:00:00", "2025-01-10 08:00:00"),
    event(7, "CLAIM_COMPLETED", 99, "2025-01-10 05:00:00", "2025-01-10 06:00:00"),  # no such claim
    event(8, "PARCEL_LOST", 1, "2025-01-10 05:00:00", "2025-01-10 06:00:00"),
]


def targets(spark):
    t = tables(spark, order_product=[line(1, 10, status="IN_TRANSIT"), line(2, 10), line(3, 10, delivered="2025-01-01 00:00:00")],
               claim=[{"claim_id": 7, "claim_status": "RECEIVED"}, {"claim_id": 6, "claim_status": "RECEIVED"}],
               claim_refund_history=[{"claim_refund_history_id": 8}, {"claim_refund_history_id": 5}])
    return {name: t[name] for name in ("order_product", "claim", "claim_refund_history")}


def test_the_event_received_last_sets_the_state(spark):
    t, events = targets(spark), frame(spark, "lifecycle_event", EVENTS)
    lines = {r[0]: tuple(r[1:]) for r in lifecycle.complete_deliveries(t["order_product"], events).select(
        "order_product_id", "delivery_completed_at", "delivery_status").collect()}
    assert lines == {1: (ts("2025-01-09 08:00:00"), "IN_TRANSIT"), 2: (ts("2025-01-10 02:00:00"), "DELIVERED"),
                     3: (ts("2025-01-01 00:00:00"), "DELIVERED")}
    claims = {r[0]: tuple(r[1:]) for r in lifecycle.complete_claims(t["claim"], events).select("claim_id", "completed_at", "claim_status").collect()}
    assert claims == {7: (ts("2025-01-10 05:00:00"), "COMPLETED"), 6: (None, "RECEIVED")}
    refunds = {r[0]: r[1] for r in lifecycle.mark_refunded(t["claim_refund_history"], events).select("claim_refund_history_id", "refund_at").collect()}
    assert refunds == {8: ts("2025-01-10 07:00:00"), 5: None}


def test_repeated_keys_are_reported_once_for_each_copy(spark):
    sellers = frame(spark, "seller", [{"seller_id": i} for i in (1, 2, 2, 3)])
    assert [(r["column_name"], r["row_id"]) for r in quality.check_unique(sellers, "seller").collect()] == [("seller_id", 2)] * 2
    headers = frame(spark, "daily_settlement", [{"settlement_id": i, "seller_id": s, "settlement_date": DAY} for i, s in ((1, 5), (2, 5), (3, 6))])
    assert {(r["rule"], r["row_id"]) for r in quality.check_unique(headers, "daily_settlement").collect()} == {("unique_seller_date", 1), ("unique_seller_date", 2)}


def test_references_enums_and_required_columns(spark):
    history = frame(spark, "claim_refund_history", [{"claim_refund_history_id": i, "claim_id": c} for i, c in ((1, 7), (2, 8), (3, None))])
    claims = frame(spark, "claim", [{"claim_id": 7, "claim_type": "REFUND"}, {"claim_id": 9, "claim_type": "refund"}, {"claim_id": 10}])
    assert [r["row_id"] for r in quality.check_references(history, claims, "claim_refund_history", "claim_id", "claim_id").collect()] == [2]
    assert [(r["column_name"], r["row_id"]) for r in quality.check_enums(claims, "claim").collect()] == [("claim_type", 9)]
    unnamed = frame(spark, "claim", [{"claim_id": None}])
    assert ("required", "claim_id", None) in {(r["rule"], r["column_name"], r["row_id"]) for r in quality.check_required(unnamed, "claim").collect()}


def test_defaults_fill_absent_columns_only(spark):
    table, values = next((name, v) for name, v in quality.DEFAULTS.items() if v)
    column, value = next(iter(values.items()))
    full = frame(spark, table, [{}])
    assert quality.apply_defaults(full, table).first()[column] is None
    filled = quality.apply_defaults(full.drop(column), table)
    assert filled.columns == full.columns
    assert str(filled.first()[column]) in (str(value), str(Decimal(str(value)).quantize(Decimal("0.01"))))


def test_deleting_headers_takes_their_details(spark):
    details = frame(spark, "daily_settlement_detail", [{"daily_settlement_detail_id": i, "daily_settlement_id": h} for i, h in ((1, 1), (2, 1), (3, 2), (4, None))])
    doomed = frame(spark, "daily_settlement", [{"settlement_id": 1}, {"settlement_id": 1}]).select("settlement_id")
    assert {r[0] for r in L.cascade_delete(details, doomed, "daily_settlement_id").select("daily_settlement_detail_id").collect()} == {3, 4}


def test_headers_are_found_by_day_and_seller(spark):
    headers = frame(spark, "daily_settlement", [{"settlement_id": i, "seller_id": s, "settlement_date": dt.date(2025, 1, d)}
                                                for i, s, d in ((1, 5, 9), (2, 5, 10), (3, 6, 10), (4, 5, 11))])
    ids = lambda df: {r["settlement_id"] for r in df.collect()}
    assert ids(H.find_settlements(headers, DAY, DAY)) == {2, 3}
    assert ids(H.find_settlements(headers, "2025-01-10", "20250111", seller_id=5)) == {2, 4}


def test_totals_reach_only_headers_of_the_range_that_have_details(spark):
    headers = frame(spark, "daily_settlement", [
        {"settlement_id": i, "seller_id": i, "settlement_date": dt.date(2025, 1, d), "total_product_count": 4, "total_quantity": 9} for i, d in ((1, 10), (2, 10), (3, 11))])
    amounts = [F.lit(2).alias(c) for c in headers.columns if c.startswith("total_") or c.endswith(("_amount", "_fee"))]
    summed = headers.where("settlement_id != 2").select("settlement_id", *amounts)
    got = {r["settlement_id"]: (r["total_quantity"], r["total_product_count"]) for r in H.apply_totals(headers, summed, DAY, DAY).collect()}
    assert got == {1: (2, 4), 2: (9, 4), 3: (9, 4)}


def test_ledger_rows_are_looked_up_and_stamped(spark):
    rows = [{"daily_settlement_detail_id": i, "daily_settlement_id": 1, "order_product_id": o, "settlement_status": s}
            for i, o, s in ((1, 5, "COMPLETED"), (2, 5, "REFUNDED"), (3, 6, "COMPLETED"))]
    details = frame(spark, "daily_settlement_detail", rows)
    assert [r[0] for r in L.find_details(details, 1, 5, "REFUNDED").select("daily_settlement_detail_id").collect()] == [2]
    flags = details.withColumns({"_was_stored": F.col("order_product_id") == 5, "_was_incoming": F.col("settlement_status") == "COMPLETED"})
    times = {r["daily_settlement_detail_id"]: (r["created_at"], r["updated_at"]) for r in L.stamp_audit(flags, RUN).collect()}
    assert times == {1: (None, RUN), 2: (None, None), 3: (RUN, RUN)}


def forecast(spark, **changed):
    claims = [{"claim_id": i, "order_product_id": o, "completed_at": ts(c) if c else None}
              for i, o, c in ((1, 1, None), (2, 1, None), (3, 2, None), (4, 2, "2025-01-11 00:00:00"), (5, 3, None))]
    t = tables(spark, **{"claim": claims, "seller": [{"seller_id": 1, "commission_rate": 10.0}], "shop_orders": [{"order_id": 1}],
                         "products": [{"product_id": 10, "seller_id": 1}],
                         "order_product": [line(i, 10, delivered="2025-01-10 08:00:00") for i in (1, 2, 3, 4)],
                         "order_product_snapshot": [snapshot(1, 2, qty=2, points="1.00"), snapshot(3, 1, tax="VAT")], **changed})
    rows = reports.claim_release_forecast(lifecycle.delivered_unconfirmed(t["order_product"], DAY, DAY), t["claim"],
                                          t["order_product_snapshot"], t["shop_orders"], t["products"], t["seller"]).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_held_lines_show_what_they_would_settle(spark):
    # 2 x 10.00 less 1.00 points, 10% of the margin of 10.00 and 3% tax.
    assert forecast(spark) == {1: (DAY, 2, 1, money("20.00"), money("17.40")), 3: (DAY, 1, None, None, None)}


@pytest.mark.parametrize("missing", ["seller", "shop_orders", "products", "order_product_snapshot"])
def test_held_lines_that_cannot_be_priced_stay(spark, missing):
    assert forecast(spark, **{missing: []})[1] == (DAY, 2, None, None, None)


def test_a_run_can_take_in_the_midnight_after_its_day(spark):
    t = tables(spark, seller=[{"seller_id": 1, "commission_rate": 0.0}], shop_orders=[{"order_id": 1}], products=[{"product_id": 10, "seller_id": 1}],
               order_product=[line(1, 10, delivered="2025-01-11 00:00:00"), line(2, 10, delivered="2025-01-09 00:00:00", confirmed="2025-01-11 00:00:00")],
               order_product_snapshot=[snapshot(1, 1), snapshot(2, 1)])
    assert settle_days(t, DAY, DAY).details.count() == 0
    run = settle_days(t, DAY, DAY, include_next_midnight=True)
    assert {(r["order_product_id"], r["settlement_date"]) for r in run.details.collect()} == {(1, DAY), (2, DAY)}
    with pytest.raises(ValueError):
        settle_days(t, DAY, "2025-01-11", include_next_midnight=True)


NEXT = DAY + dt.timedelta(days=1)
LEDGER = "order_product_id long, settlement_status string, seller_id long, settlement_date date, settlement_amount decimal(15,2)"


def test_dropped_refunds_wait_for_the_sellers_next_settled_day(spark):
    later = DAY + dt.timedelta(days=4)
    active = spark.createDataFrame([(1, NEXT), (1, later), (2, DAY)], "seller_id long, settlement_date date")
    rows = [(1, 5, 1, DAY, "3.00"), (2, 5, 1, DAY, "4.00"), (3, 5, 1, NEXT, "5.00"), (4, 6, 1, NEXT + dt.timedelta(days=1), None),
            (5, 7, 2, NEXT, "6.00"), (6, 8, None, DAY, "7.00")]
    inputs = spark.createDataFrame([(*r[:4], money(r[4]), money("0.00")) for r in rows],
                                   "claim_refund_history_id long, order_product_id long, seller_id long, settlement_date date, "
                                   "refund_settlement_amount decimal(15,2), extra_delivery_amount decimal(15,2)")
    got = {r["claim_refund_history_id"]: (r["charge_date"], r["refund_settlement_amount"]) for r in reports.refund_carryover(inputs, active).collect()}
    assert got == {2: (NEXT, money("4.00")), 4: (later, None), 5: (None, money("6.00"))}


def test_refunds_are_compared_with_the_sale_of_the_same_seller(spark):
    rows = [(1, "COMPLETED", 1, DAY, "10.00"), (1, "REFUNDED", 1, DAY, "6.00"), (1, "REFUNDED", 1, NEXT, "5.00"),
            (2, "COMPLETED", 2, DAY, "10.00"), (2, "REFUNDED", 1, DAY, "3.00"), (3, "REFUNDED", 1, DAY, "2.00"),
            (4, "COMPLETED", 1, DAY, "9.00"), (4, "REFUNDED", 1, NEXT, "9.00"), (5, "COMPLETED", 1, DAY, "-1.00"), (6, "REFUNDED", 1, DAY, None)]
    ledger = spark.createDataFrame([(*r[:4], money(r[4])) for r in rows], LEDGER)
    got = {r["order_product_id"]: (r["sale_seller_id"], r["refunds"], r["sale_amount"], r["excess"]) for r in reports.refunds_beyond_sale(ledger).collect()}
    assert got == {1: (1, 2, money("10.00"), money("1.00")), 2: (2, 1, money("0.00"), money("3.00")), 3: (None, 1, money("0.00"), money("2.00"))}


def test_the_stored_ledger_is_reconciled_line_by_line(spark):
    frame_of = lambda *rows: spark.createDataFrame([(*r[:4], money(r[4])) for r in rows], LEDGER)
    due = frame_of((1, "COMPLETED", 1, DAY, "10.00"), (2, "REFUNDED", 1, DAY, "4.00"), (3, "COMPLETED", 1, NEXT, "0.00"), (4, "COMPLETED", 1, DAY, "7.00"))
    booked = frame_of((1, "COMPLETED", 1, DAY, "6.00"), (1, "COMPLETED", 1, DAY, "4.00"), (2, "REFUNDED", 1, DAY, "5.00"),
                      (3, "COMPLETED", 1, DAY, None), (None, "COMPLETED", 1, DAY, "2.00"))
    got = {(r["order_product_id"], r["settlement_date"]): (r["finding"], r["correction"]) for r in reports.ledger_reconciliation(due, booked).collect()}
    assert got == {(2, DAY): ("AMOUNT", money("1.00")), (3, NEXT): ("MISSING", money("0.00")), (3, DAY): ("UNDUE", money("0.00")),
                   (4, DAY): ("MISSING", money("7.00")), (None, DAY): ("UNDUE", money("-2.00"))}


def test_midnight_rows_are_booked_twice_only_where_both_days_have_a_header(spark):
    midnight = "2025-01-11 00:00:00"
    # Line 2 is delivered at midnight, so the run of the day before confirms it and opens that day's header.
    # Lines 1 and 3 are confirmed at midnight already; only line 1's seller has a header on both days.
    claims = [{"claim_id": i, "order_product_id": 4, "claim_type": "REFUND", "claim_status": "COMPLETED", "completed_at": ts(at)}
              for i, at in ((1, midnight), (2, "2025-01-10 09:00:00"))]
    t = tables(spark, seller=[{"seller_id": i, "commission_rate": 0.0} for i in (1, 2)], shop_orders=[{"order_id": 1}],
               products=[{"product_id": 10, "seller_id": 1}, {"product_id": 20, "seller_id": 2}], claim=claims,
               order_product=[line(1, 10, delivered="2025-01-09 08:00:00", confirmed=midnight), line(2, 10, delivered=midnight),
                              line(3, 20, delivered="2025-01-09 08:00:00", confirmed=midnight),
                              line(4, 10, delivered="2025-01-08 08:00:00", confirmed="2025-01-09 08:00:00")],
               order_product_snapshot=[snapshot(i, 1, tax="TAX_FREE") for i in (1, 2, 3, 4)],
               claim_refund_history=[refund_record(7, 1, "3.00"), refund_record(6, 2, "2.00")])
    names = ("order_product", "claim", "claim_refund_history", "order_product_snapshot", "shop_orders", "products", "seller")
    found = lambda: {tuple(r) for r in reports.midnight_double_bookings(*[t[n] for n in names], "2025-01-09", NEXT).collect()}
    assert found() == {(1, "COMPLETED", NEXT, DAY, None, 1, money("10.00")), (4, "REFUNDED", NEXT, DAY, 7, 1, money("-3.00"))}
    # A later record of the day before takes the place of the midnight one there.
    t._cache["claim_refund_history"] = frame(spark, "claim_refund_history", [refund_record(7, 1, "3.00"), refund_record(8, 2, "2.00")])
    assert {r[0] for r in found()} == {1}
