"""Sale details: price each line confirmed for sale as a COMPLETED ledger row.

A line sells on day d when it is confirmed on d with status exactly DELIVERED.
Its snapshot, order, product and the product's current seller must all exist
(inner joins; the order is only tested for existence, so it is a semi-join).
Prices, discounts and tax type come from the snapshot, the commission rate
from the product's current seller.

Join plan: lines ⋈ snapshots and lines ⋉ orders are key-unique fact joins.
Products and sellers are joined with each other first, so lines meet both in
one join by product: adaptive execution broadcasts that side when its measured
size allows, and otherwise splits the partition of a hot product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclose.functions import money
from dayclose.functions.days import DateLike, assign_days
from dayclose.schemas import SALE

SALE_INPUT_COLUMNS = [
    "order_product_id", "order_id", "product_id", "seller_id", "settlement_date", "quantity",
    "sell_price", "supply_price", "commission_rate", "tax_type", "promotion_discount_amount",
    "coupon_discount_amount", "point_used_amount", "default_delivery_amount",
]


def confirmed_for_sale(lines: DataFrame, first: DateLike, last: DateLike,
                       include_next_midnight: bool = False) -> DataFrame:
    """Lines confirmed on a day of the range with status exactly DELIVERED."""
    return assign_days(lines.where(F.col("delivery_status") == "DELIVERED"),
                       "purchase_confirmed_at", first, last, include_next_midnight)


def product_rates(products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each product's current seller and that seller's commission rate."""
    return (products.select("product_id", "seller_id")
                    .join(sellers.select("seller_id", "commission_rate"), "seller_id", "inner"))


def sale_inputs(sale_lines: DataFrame, snapshots: DataFrame, orders: DataFrame,
                products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Snapshot prices, discounts, tax type and the current seller's rate per line."""
    snap = snapshots.select(
        F.col("order_product_snapshot_id"), "quantity", "sell_price", "supply_price", "tax_type",
        "promotion_discount_amount", "coupon_discount_amount", "point_used_amount",
        "default_delivery_amount")
    lines = sale_lines.select("order_product_id", "order_id", "product_id",
                              "order_product_snapshot_id", "settlement_date")
    return (lines.join(snap, "order_product_snapshot_id", "inner")
                 .join(orders.select("order_id"), "order_id", "left_semi")
                 .join(product_rates(products, sellers), "product_id", "inner")
                 .select(*SALE_INPUT_COLUMNS))


# A line without one of these cannot be priced.
REQUIRED_AMOUNTS = ["sell_price", "supply_price", "point_used_amount", "promotion_discount_amount",
                    "coupon_discount_amount", "default_delivery_amount"]


def unrounded_amounts() -> tuple[Column, Column, Column, Column]:
    """Sales, tax, commission and payout of a sale input, before rounding."""
    sales = money.sales_amount("sell_price", "quantity")
    tax = money.tax_amount("sell_price", "quantity", "tax_type")
    commission = money.commission_amount(
        money.margin_amount("sell_price", "supply_price", "quantity"), "commission_rate")
    payout = money.settlement_amount(
        sales, "point_used_amount", "promotion_discount_amount", "coupon_discount_amount",
        "default_delivery_amount", commission, tax)
    return sales, tax, commission, payout


def price_sales(inputs: DataFrame) -> DataFrame:
    """The COMPLETED ledger row of each sale input.

    Amounts are computed unrounded and each rounded once to cents. A NULL
    price or deduction, or a tax type other than TAXABLE/TAX_FREE, fails the
    job instead of letting a sum skip the line.
    """
    sales, tax, commission, payout = unrounded_amounts()
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_AMOUNTS])
    checked_payout = F.when(missing == "", money.to_money(payout)).otherwise(F.raise_error(F.concat(
        F.lit("cannot price order line "), F.col("order_product_id").cast("string"),
        F.lit(": NULL "), missing)))
    return inputs.select(
        "order_product_id",
        F.lit(SALE).alias("settlement_status"),
        "product_id", "order_id", "seller_id", "settlement_date",
        money.quantity_or_zero("quantity").cast("int").alias("quantity"),
        F.col("tax_type"),
        money.to_money(tax).alias("tax_amount"),
        money.to_money(sales).alias("sales_amount"),
        F.col("promotion_discount_amount").cast("decimal(15,2)").alias("promotion_discount_amount"),
        F.col("coupon_discount_amount").cast("decimal(15,2)").alias("coupon_discount_amount"),
        F.col("point_used_amount").cast("decimal(15,2)").alias("point_used_amount"),
        F.col("default_delivery_amount").cast("decimal(15,2)").alias("shipping_fee"),
        F.lit(0).cast("decimal(15,2)").alias("claim_shipping_fee"),
        money.to_money(commission).alias("commission_amount"),
        checked_payout.alias("settlement_amount"),
    )


def sale_details(lines: DataFrame, snapshots: DataFrame, orders: DataFrame, products: DataFrame,
                 sellers: DataFrame, first: DateLike, last: DateLike,
                 include_next_midnight: bool = False) -> DataFrame:
    """Priced COMPLETED rows for every line confirmed for sale in the range."""
    return price_sales(sale_inputs(confirmed_for_sale(lines, first, last, include_next_midnight),
                                   snapshots, orders, products, sellers))


def attach_header(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows whose (seller, day) has a header, with that header's id; others drop."""
    keys = headers.select("settlement_id", "seller_id", "settlement_date")
    return rows.join(keys, ["seller_id", "settlement_date"], "inner")


def attach_sale_header(priced: DataFrame, headers: DataFrame) -> DataFrame:
    """Sale rows with the stored header of their seller and day."""
    return attach_header(priced, headers)
