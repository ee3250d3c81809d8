"""Refund details: book completed refunds as REFUNDED ledger rows.

A refund settles on day d when its claim has type exactly REFUND, status
exactly COMPLETED and a completion time on d; returns, exchanges and
cancellations never settle. Its amounts are copied from the refund record,
never recomputed or negated. It is charged to the seller named by the line's
snapshot (the record's own seller is ignored) and needs that seller's header
on the day, or it is dropped. Several records for one header and line collapse
to the highest record id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayclose.functions.days import DateLike, assign_days
from dayclose.schemas import REFUND

REFUND_INPUT_COLUMNS = [
    "claim_refund_history_id", "claim_id", "order_product_id", "order_id", "product_id",
    "seller_id", "quantity", "tax_type", "settlement_date",
]

# Stored detail amount ← refund record amount.
REFUND_AMOUNTS = {
    "tax_amount": "refund_tax_amount",
    "sales_amount": "refund_sales_amount",
    "promotion_discount_amount": "refund_promotion_amount",
    "coupon_discount_amount": "refund_coupon_amount",
    "point_used_amount": "refund_point_amount",
    "shipping_fee": "refund_delivery_amount",
    "claim_shipping_fee": "extra_delivery_amount",
    "commission_amount": "refund_commission_amount",
    "settlement_amount": "refund_settlement_amount",
}


def completed_refunds(claims: DataFrame, first: DateLike, last: DateLike,
                      include_next_midnight: bool = False) -> DataFrame:
    """Claims of type REFUND and status COMPLETED completed on a day of the range."""
    refunds = claims.where((F.col("claim_type") == "REFUND") & (F.col("claim_status") == "COMPLETED"))
    return assign_days(refunds, "completed_at", first, last, include_next_midnight)


def refund_inputs(history: DataFrame, refund_claims: DataFrame, lines: DataFrame,
                  snapshots: DataFrame, keep_amounts: bool = False) -> DataFrame:
    """Each refund record of a completed refund claim with its line, snapshot and seller.

    The line and snapshot are optional matches; missing ones give NULLs. A
    refund can be for an old order, so the lines side is the whole table.
    """
    claims = refund_claims.select("claim_id", "order_product_id", "settlement_date")
    line = lines.select("order_product_id", "order_id", "product_id", "order_product_snapshot_id")
    snap = snapshots.select("order_product_snapshot_id", "seller_id", "quantity", "tax_type")
    records = history.drop("seller_id") if keep_amounts else history.select("claim_refund_history_id", "claim_id")
    joined = (records.join(claims, "claim_id", "inner")
                     .join(line, "order_product_id", "left")
                     .join(snap, "order_product_snapshot_id", "left"))
    extra = [c for c in REFUND_AMOUNTS.values()] if keep_amounts else []
    return joined.select(*REFUND_INPUT_COLUMNS, *extra)


def attach_refund_header(inputs: DataFrame, headers: DataFrame) -> DataFrame:
    """Refund inputs with the stored header of the snapshot seller on the day."""
    keys = headers.select("settlement_id", "seller_id", "settlement_date")
    return inputs.where(F.col("seller_id").isNotNull()).join(keys, ["seller_id", "settlement_date"], "inner")


def latest_refund_per_line(attached: DataFrame) -> DataFrame:
    """Keep the record with the highest id per (header, line); amounts are not added.

    The latest record is the maximum of a struct led by the record id, so the
    aggregate runs partially on each map task: however many records one
    header and line collect, every task sends at most one row per key to the
    shuffle. Equal ids (copied records) resolve by the remaining fields.
    """
    key = ["settlement_id", "order_product_id"]
    rest = [c for c in attached.columns if c not in key and c != "claim_refund_history_id"]
    latest = F.max(F.struct("claim_refund_history_id", *rest)).alias("_latest")
    return (attached.groupBy(*key).agg(latest)
                    .select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in attached.columns]))


def refund_rows(inputs: DataFrame) -> DataFrame:
    """The REFUNDED ledger row of each refund input that carries record amounts."""
    return inputs.select(
        "claim_refund_history_id", "order_product_id",
        F.lit(REFUND).alias("settlement_status"),
        "product_id", "order_id", "seller_id", "settlement_date",
        F.col("quantity").cast("int").alias("quantity"),
        "tax_type",
        *[F.col(src).cast("decimal(15,2)").alias(dst) for dst, src in REFUND_AMOUNTS.items()],
        *[c for c in ("settlement_id",) if c in inputs.columns],
    )


def refund_details(history: DataFrame, claims: DataFrame, lines: DataFrame, snapshots: DataFrame,
                   first: DateLike, last: DateLike, include_next_midnight: bool = False) -> DataFrame:
    """REFUNDED rows for every refund record completed in the range (no header needed)."""
    inputs = refund_inputs(history, completed_refunds(claims, first, last, include_next_midnight),
                           lines, snapshots, keep_amounts=True)
    return refund_rows(inputs)
