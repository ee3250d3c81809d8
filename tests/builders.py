"""Small in-memory tables for tests, typed with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dayclose.schemas import ALL_SCHEMAS, EVENT_SCHEMA
from dayclose.sources.tables import Tables

SCHEMAS = {**ALL_SCHEMAS, "lifecycle_event": EVENT_SCHEMA}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[table]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows_by_table) -> Tables:
    """A Tables view over in-memory rows; tables not given are empty."""
    t = Tables(spark, "/nonexistent")
    for name in SCHEMAS:
        t._cache[name] = frame(spark, name, rows_by_table.get(name, []))
    return t


def line(id_, product, snapshot=None, order=1, status="DELIVERED", delivered=None, confirmed=None):
    return {"order_product_id": id_, "order_id": order, "product_id": product,
            "order_product_snapshot_id": snapshot if snapshot is not None else id_,
            "delivery_status": status,
            "delivery_completed_at": ts(delivered) if delivered else None,
            "purchase_confirmed_at": ts(confirmed) if confirmed else None}


def snapshot(id_, seller, sell="10.00", supply="5.00", qty=1, tax="TAXABLE", promo="0.00", points="0.00",
             coupon="0.00", delivery="0.00", product=None):
    return {"order_product_snapshot_id": id_, "product_id": product, "seller_id": seller, "quantity": qty,
            "sell_price": money(sell), "supply_price": money(supply),
            "promotion_discount_amount": money(promo), "point_used_amount": money(points),
            "coupon_discount_amount": money(coupon), "default_delivery_amount": money(delivery),
            "tax_type": tax}


def refund_record(id_, claim, settlement="10.00", extra="0.00", seller=None, **amounts):
    row = {"claim_refund_history_id": id_, "claim_id": claim, "seller_id": seller,
           "refund_settlement_amount": money(settlement), "extra_delivery_amount": money(extra)}
    for name in ("refund_sales_amount", "refund_promotion_amount", "refund_coupon_amount", "refund_point_amount",
                 "refund_delivery_amount", "refund_commission_amount", "refund_tax_amount"):
        row[name] = money(amounts.get(name, "0.00"))
    return row
