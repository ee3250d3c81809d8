"""Table schemas, enum values and the measure lists shared by every job.

Money is exact decimal throughout: inputs are ``decimal(19,2)``, stored
settlement outputs ``decimal(15,2)``. Event and audit times are
``timestamp_ntz`` (local wall-clock, no zone); a settlement day is a ``date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)
AMOUNT = T.DecimalType(15, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
DOUBLE = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


_AUDIT = (("created_at", TS), ("updated_at", TS))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "seller": _schema(
        ("seller_id", LONG), ("seller_name", STR), ("business_no", STR),
        ("default_delivery_amount", MONEY), ("commission_rate", DOUBLE), *_AUDIT),
    "buyer": _schema(("customer_id", LONG), ("email", STR), ("name", STR), *_AUDIT),
    "products": _schema(
        ("product_id", LONG), ("seller_id", LONG), ("product_name", STR),
        ("product_category", STR), ("tax_type", STR), ("sell_price", MONEY),
        ("supply_price", MONEY), *_AUDIT),
    "shop_orders": _schema(
        ("order_id", LONG), ("customer_id", LONG), ("paid_pg_amount", MONEY),
        ("promotion_discount_amount", MONEY), ("point_used_amount", MONEY),
        ("coupon_discount_amount", MONEY), ("paid_confirmed_at", TS), *_AUDIT),
    "order_product": _schema(
        ("order_product_id", LONG), ("order_id", LONG), ("product_id", LONG),
        ("order_product_snapshot_id", LONG), ("delivery_status", STR),
        ("purchase_confirmed_at", TS), ("delivery_completed_at", TS), *_AUDIT),
    "order_product_snapshot": _schema(
        ("order_product_snapshot_id", LONG), ("product_id", LONG), ("seller_id", LONG),
        ("quantity", INT), ("sell_price", MONEY), ("supply_price", MONEY),
        ("promotion_discount_amount", MONEY), ("point_used_amount", MONEY),
        ("coupon_discount_amount", MONEY), ("default_delivery_amount", MONEY),
        ("tax_rate", INT), ("tax_type", STR), *_AUDIT),
    "claim": _schema(
        ("claim_id", LONG), ("customer_id", LONG), ("order_product_id", LONG),
        ("claim_type", STR), ("claim_status", STR), ("extra_fee_payer", STR),
        ("claim_reason", STR), ("completed_at", TS), *_AUDIT),
    "claim_refund_history": _schema(
        ("claim_refund_history_id", LONG), ("claim_id", LONG), ("seller_id", LONG),
        ("refund_sales_amount", MONEY), ("refund_promotion_amount", MONEY),
        ("refund_coupon_amount", MONEY), ("refund_point_amount", MONEY),
        ("refund_delivery_amount", MONEY), ("extra_delivery_amount", MONEY),
        ("refund_commission_amount", MONEY), ("refund_tax_amount", MONEY),
        ("refund_settlement_amount", MONEY), ("refund_at", TS), *_AUDIT),
}

EVENT_SCHEMA = _schema(
    ("event_id", LONG), ("kind", STR), ("target_id", LONG),
    ("occurred_at", TS), ("received_at", TS))

# The eight money measures a header carries besides claim shipping, in stored
# order; on a detail the last one is called settlement_amount.
HEADER_AMOUNTS = (
    "tax_amount", "sales_amount", "promotion_discount_amount", "coupon_discount_amount",
    "point_used_amount", "shipping_fee", "claim_shipping_fee", "commission_amount",
    "total_settlement_amount",
)
DETAIL_AMOUNTS = (
    "tax_amount", "sales_amount", "promotion_discount_amount", "coupon_discount_amount",
    "point_used_amount", "shipping_fee", "claim_shipping_fee", "commission_amount",
    "settlement_amount",
)
HEADER_COUNTS = ("total_order_count", "total_claim_count", "total_product_count", "total_quantity")

HEADER_SCHEMA = _schema(
    ("settlement_id", LONG), ("seller_id", LONG), ("settlement_date", DATE),
    *((c, INT) for c in HEADER_COUNTS), *((c, AMOUNT) for c in HEADER_AMOUNTS), *_AUDIT)

DETAIL_SCHEMA = _schema(
    ("daily_settlement_detail_id", LONG), ("daily_settlement_id", LONG), ("product_id", LONG),
    ("order_product_id", LONG), ("order_id", LONG), ("quantity", INT),
    ("settlement_status", STR), ("tax_type", STR),
    *((c, AMOUNT) for c in DETAIL_AMOUNTS), *_AUDIT)

OUTPUT_SCHEMAS = {"daily_settlement": HEADER_SCHEMA, "daily_settlement_detail": DETAIL_SCHEMA}
ALL_SCHEMAS = {**INPUT_SCHEMAS, **OUTPUT_SCHEMAS}

# Primary key of each table: its first column.
KEYS = {name: schema.fields[0].name for name, schema in ALL_SCHEMAS.items()}

# Column order of a header without audit times, as jobs return it.
HEADER_COLUMNS = [f.name for f in HEADER_SCHEMA.fields if f.name not in ("created_at", "updated_at")]

# Column order of a ledger row built by a run, before it gets an id.
LEDGER_COLUMNS = [
    "order_product_id", "settlement_status", "product_id", "order_id", "seller_id",
    "settlement_date", "quantity", "tax_type", *DETAIL_AMOUNTS,
]

# Enum values as stored (names of the source system's enums).
DELIVERY_STATUS = ("PENDING", "IN_TRANSIT", "DELIVERED")
CLAIM_TYPE = ("RETURN", "REFUND", "EXCHANGE", "CANCELLATION")
CLAIM_STATUS = ("WITHDRAW", "RECEIVED", "IN_PROGRESS", "COMPLETED")
EXTRA_FEE_PAYER = ("SELLER", "PLATFORM", "CUSTOMER")
TAX_TYPE = ("TAXABLE", "TAX_FREE")
# Product categories; the fourth is spelled ITEM_FORE in the source system.
PRODUCT_CATEGORY = (
    "ITEM_ONE", "ITEM_TWO", "ITEM_THREE", "ITEM_FORE", "ITEM_FIVE",
    "ITEM_SIX", "ITEM_SEVEN", "ITEM_EIGHT", "ITEM_NINE", "ITEM_TEN",
)
SETTLEMENT_STATUS = ("PENDING", "PROCESSING", "COMPLETED", "FAILED", "CANCELLED", "REFUNDED")

SALE = "COMPLETED"      # settlement_status of a sale detail
REFUND = "REFUNDED"     # settlement_status of a refund detail

# Lifecycle event kinds and the table each one targets.
EVENT_KINDS = {
    "DELIVERY_COMPLETED": ("order_product", "order_product_id"),
    "CLAIM_COMPLETED": ("claim", "claim_id"),
    "REFUND_PAID": ("claim_refund_history", "claim_refund_history_id"),
}

# Enum columns per table, checked exactly as stored.
ENUM_COLUMNS: dict[str, dict[str, tuple[str, ...]]] = {
    "order_product": {"delivery_status": DELIVERY_STATUS},
    "order_product_snapshot": {"tax_type": TAX_TYPE},
    "products": {"tax_type": TAX_TYPE, "product_category": PRODUCT_CATEGORY},
    "claim": {"claim_type": CLAIM_TYPE, "claim_status": CLAIM_STATUS,
              "extra_fee_payer": EXTRA_FEE_PAYER},
    "daily_settlement_detail": {"settlement_status": SETTLEMENT_STATUS, "tax_type": TAX_TYPE},
}

# Declared defaults of input columns a file may omit: money columns 0.00,
# claim status RECEIVED.
DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"sell_price": "0.00", "supply_price": "0.00"},
    "shop_orders": {c: "0.00" for c in (
        "paid_pg_amount", "promotion_discount_amount", "point_used_amount",
        "coupon_discount_amount")},
    "order_product_snapshot": {c: "0.00" for c in (
        "sell_price", "supply_price", "promotion_discount_amount", "point_used_amount",
        "coupon_discount_amount", "default_delivery_amount")},
    "seller": {"default_delivery_amount": "0.00"},
    "claim": {"claim_status": "RECEIVED"},
    "claim_refund_history": {c: "0.00" for c in (
        "refund_sales_amount", "refund_promotion_amount", "refund_coupon_amount",
        "refund_point_amount", "refund_delivery_amount", "extra_delivery_amount",
        "refund_commission_amount", "refund_tax_amount", "refund_settlement_amount")},
}
