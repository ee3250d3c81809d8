"""Netting a header's ledger rows into its twelve measures.

One ``groupBy`` computes all measures (partial aggregate on each partition,
then a final aggregate after the shuffle), so a header with very many rows
is combined map-side and never collected into one task.

Rules (statuses compare exactly as stored):

* ``total_order_count`` counts COMPLETED rows (lines, not distinct orders);
  ``total_claim_count`` counts every other row.
* ``total_quantity`` adds COMPLETED quantity and subtracts all others.
* The eight amounts and ``total_settlement_amount`` (from
  ``settlement_amount``) add every row, negated only for REFUNDED.
* ``claim_shipping_fee`` sums REFUNDED rows, not negated; it is reported,
  not deducted.
* ``total_product_count`` is always 0.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclose.schemas import REFUND, SALE

# Header measure ← ledger column, for the amounts netted with refunds negated.
NETTED_AMOUNTS = {
    "tax_amount": "tax_amount",
    "sales_amount": "sales_amount",
    "promotion_discount_amount": "promotion_discount_amount",
    "coupon_discount_amount": "coupon_discount_amount",
    "point_used_amount": "point_used_amount",
    "shipping_fee": "shipping_fee",
    "commission_amount": "commission_amount",
    "total_settlement_amount": "settlement_amount",
}

HEADER_KEY = ["settlement_id", "seller_id", "settlement_date"]
ZERO = Decimal("0.00")


def _is_sale() -> Column:
    return F.coalesce(F.col("settlement_status") == SALE, F.lit(False))


def _is_refund() -> Column:
    return F.coalesce(F.col("settlement_status") == REFUND, F.lit(False))


def _money_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(ZERO)).cast("decimal(15,2)")


def count_measures() -> dict[str, Column]:
    return {
        "total_order_count": F.count_if(_is_sale()).cast("int"),
        "total_claim_count": F.count_if(~_is_sale()).cast("int"),
    }


def quantity_measure() -> dict[str, Column]:
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    return {"total_quantity": F.coalesce(F.sum(F.when(_is_sale(), qty).otherwise(-qty)), F.lit(0)).cast("int")}


def amount_measures() -> dict[str, Column]:
    return {out: _money_sum(F.when(_is_refund(), -F.col(src)).otherwise(F.col(src)))
            for out, src in NETTED_AMOUNTS.items()}


def claim_shipping_measure() -> dict[str, Column]:
    return {"claim_shipping_fee": _money_sum(F.when(_is_refund(), F.col("claim_shipping_fee")))}


def all_measures() -> dict[str, Column]:
    return {**count_measures(), "total_product_count": F.lit(0).cast("int"), **quantity_measure(),
            **amount_measures(), **claim_shipping_measure()}


def aggregate(ledger: DataFrame, measures: dict[str, Column], key: list[str] = HEADER_KEY) -> DataFrame:
    return ledger.groupBy(*key).agg(*[col.alias(name) for name, col in measures.items()])


def settlement_totals(ledger: DataFrame, key: list[str] = HEADER_KEY) -> DataFrame:
    """All twelve measures per header, in stored column order."""
    from dayclose.schemas import HEADER_COLUMNS

    out = aggregate(ledger, all_measures(), key)
    return out.select(*key, *[c for c in HEADER_COLUMNS if c not in HEADER_KEY])


def order_claim_counts(ledger: DataFrame) -> DataFrame:
    return aggregate(ledger, count_measures())


def net_quantity(ledger: DataFrame) -> DataFrame:
    return aggregate(ledger, quantity_measure())


def net_amounts(ledger: DataFrame) -> DataFrame:
    return aggregate(ledger, amount_measures())


def claim_shipping_total(ledger: DataFrame) -> DataFrame:
    return aggregate(ledger, claim_shipping_measure())
