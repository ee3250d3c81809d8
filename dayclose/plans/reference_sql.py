"""Shared pieces of the reference SQL that state what the catalog's queries return.

The SQL is written independently of the Spark code, in plain ANSI-style SQL
over the tables registered as views under their own names (it runs on
DuckDB in the tests). Catalog queries run over every day present in their
tables, so no date filter appears: a row's day is the date of its time.
"""

from __future__ import annotations

AMOUNTS = ("tax_amount", "sales_amount", "promotion_discount_amount", "coupon_discount_amount",
           "point_used_amount", "shipping_fee", "claim_shipping_fee", "commission_amount")

# Lines delivered and unconfirmed, the claims that hold a line, the lines kept,
# and every line with its confirmation time after the run stamps d 23:59:59.
CONFIRMATION = """
candidates AS (
  SELECT order_product_id, CAST(delivery_completed_at AS DATE) AS settlement_date
  FROM order_product
  WHERE delivery_status = 'DELIVERED' AND purchase_confirmed_at IS NULL
    AND delivery_completed_at IS NOT NULL),
held AS (
  SELECT order_product_id FROM claim WHERE order_product_id IS NOT NULL
  GROUP BY order_product_id HAVING count(completed_at) = 0),
kept AS (
  SELECT c.order_product_id, c.settlement_date FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.order_product_id = c.order_product_id)),
lines_now AS (
  SELECT l.order_product_id, l.order_id, l.product_id, l.order_product_snapshot_id,
         l.delivery_status, l.delivery_completed_at,
         coalesce(l.purchase_confirmed_at,
                  CAST(k.settlement_date AS TIMESTAMP) + INTERVAL 86399 SECOND) AS purchase_confirmed_at
  FROM order_product l LEFT JOIN kept k ON k.order_product_id = l.order_product_id)"""


def active_sellers(lines: str) -> str:
    """Sellers with a confirmed, delivery-timed line per day, over ``lines``."""
    return f"""
header_lines AS (
  SELECT order_product_id, product_id, CAST(purchase_confirmed_at AS DATE) AS settlement_date
  FROM {lines} WHERE purchase_confirmed_at IS NOT NULL AND delivery_completed_at IS NOT NULL),
line_sellers AS (
  SELECT h.order_product_id, p.seller_id, h.settlement_date
  FROM header_lines h JOIN products p ON p.product_id = h.product_id
  WHERE p.seller_id IS NOT NULL),
active AS (
  SELECT seller_id, settlement_date, count(*) AS lines FROM line_sellers
  GROUP BY seller_id, settlement_date)"""


# New header keys: (days since 1970 + 1) × 10^12 + seller id.
NEW_HEADER_ID = "(date_diff('day', DATE '1970-01-01', settlement_date) + 1) * 1000000000000 + seller_id"

# New detail keys: (days since 1970 + 1) × 10^14 + 2 × line + (1 unless a sale).
NEW_DETAIL_ID = ("(date_diff('day', DATE '1970-01-01', settlement_date) + 1) * 100000000000000"
                 " + 2 * order_product_id + CASE WHEN settlement_status = 'COMPLETED' THEN 0 ELSE 1 END")


def sale_rows(lines: str) -> str:
    """Sale inputs and their priced COMPLETED rows, over ``lines``."""
    return f"""
sale_lines AS (
  SELECT order_product_id, order_id, product_id, order_product_snapshot_id,
         CAST(purchase_confirmed_at AS DATE) AS settlement_date
  FROM {lines} WHERE delivery_status = 'DELIVERED' AND purchase_confirmed_at IS NOT NULL),
sale_inputs AS (
  SELECT sl.order_product_id, sl.order_id, sl.product_id, p.seller_id, sl.settlement_date,
         s.quantity, s.sell_price, s.supply_price, se.commission_rate, s.tax_type,
         s.promotion_discount_amount, s.coupon_discount_amount, s.point_used_amount,
         s.default_delivery_amount
  FROM sale_lines sl
  JOIN order_product_snapshot s ON s.order_product_snapshot_id = sl.order_product_snapshot_id
  JOIN products p ON p.product_id = sl.product_id
  JOIN seller se ON se.seller_id = p.seller_id
  WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = sl.order_id)),
sale_parts AS (
  SELECT *, coalesce(quantity, 0) AS q,
         sell_price * coalesce(quantity, 0) AS sales,
         CASE WHEN tax_type = 'TAXABLE' THEN sell_price * coalesce(quantity, 0) * 0.03
              WHEN tax_type = 'TAX_FREE' THEN 0
              ELSE error('unknown tax_type') END AS tax,
         (sell_price - supply_price) * coalesce(quantity, 0)
           * CAST(coalesce(commission_rate, 0) AS DECIMAL(9,6)) * 0.01 AS commission
  FROM sale_inputs),
sale_rows AS (
  SELECT order_product_id, 'COMPLETED' AS settlement_status, product_id, order_id, seller_id,
         settlement_date, CAST(q AS INTEGER) AS quantity, tax_type,
         CAST(round(tax, 2) AS DECIMAL(15,2)) AS tax_amount,
         CAST(round(sales, 2) AS DECIMAL(15,2)) AS sales_amount,
         CAST(promotion_discount_amount AS DECIMAL(15,2)) AS promotion_discount_amount,
         CAST(coupon_discount_amount AS DECIMAL(15,2)) AS coupon_discount_amount,
         CAST(point_used_amount AS DECIMAL(15,2)) AS point_used_amount,
         CAST(default_delivery_amount AS DECIMAL(15,2)) AS shipping_fee,
         CAST(0 AS DECIMAL(15,2)) AS claim_shipping_fee,
         CAST(round(commission, 2) AS DECIMAL(15,2)) AS commission_amount,
         CASE WHEN sell_price IS NULL OR supply_price IS NULL OR point_used_amount IS NULL
                OR promotion_discount_amount IS NULL OR coupon_discount_amount IS NULL
                OR default_delivery_amount IS NULL THEN error('NULL amount on a line to sell')
              ELSE CAST(round(sales - point_used_amount - promotion_discount_amount
                              - coupon_discount_amount - default_delivery_amount
                              - commission - tax, 2) AS DECIMAL(15,2)) END AS settlement_amount
  FROM sale_parts)"""


REFUND_ROWS = """
refund_claims AS (
  SELECT claim_id, order_product_id, CAST(completed_at AS DATE) AS settlement_date
  FROM claim
  WHERE claim_type = 'REFUND' AND claim_status = 'COMPLETED' AND completed_at IS NOT NULL),
refund_inputs AS (
  SELECT h.claim_refund_history_id, h.claim_id, c.order_product_id, l.order_id, l.product_id,
         s.seller_id, s.quantity, s.tax_type, c.settlement_date,
         h.refund_tax_amount, h.refund_sales_amount, h.refund_promotion_amount,
         h.refund_coupon_amount, h.refund_point_amount, h.refund_delivery_amount,
         h.extra_delivery_amount, h.refund_commission_amount, h.refund_settlement_amount
  FROM claim_refund_history h
  JOIN refund_claims c ON c.claim_id = h.claim_id
  LEFT JOIN order_product l ON l.order_product_id = c.order_product_id
  LEFT JOIN order_product_snapshot s ON s.order_product_snapshot_id = l.order_product_snapshot_id),
refund_rows AS (
  SELECT claim_refund_history_id, order_product_id, 'REFUNDED' AS settlement_status, product_id,
         order_id, seller_id, settlement_date, quantity, tax_type,
         CAST(refund_tax_amount AS DECIMAL(15,2)) AS tax_amount,
         CAST(refund_sales_amount AS DECIMAL(15,2)) AS sales_amount,
         CAST(refund_promotion_amount AS DECIMAL(15,2)) AS promotion_discount_amount,
         CAST(refund_coupon_amount AS DECIMAL(15,2)) AS coupon_discount_amount,
         CAST(refund_point_amount AS DECIMAL(15,2)) AS point_used_amount,
         CAST(refund_delivery_amount AS DECIMAL(15,2)) AS shipping_fee,
         CAST(extra_delivery_amount AS DECIMAL(15,2)) AS claim_shipping_fee,
         CAST(refund_commission_amount AS DECIMAL(15,2)) AS commission_amount,
         CAST(refund_settlement_amount AS DECIMAL(15,2)) AS settlement_amount
  FROM refund_inputs)"""

LEDGER_COLUMNS = ("order_product_id, settlement_status, product_id, order_id, seller_id, settlement_date, "
                  "quantity, tax_type, " + ", ".join(AMOUNTS) + ", settlement_amount")


def booked(headers: str) -> str:
    """Sale and refund rows that find a header in ``headers`` (settlement_id, seller_id, settlement_date)."""
    return f"""
sale_booked AS (
  SELECT hd.settlement_id, r.* FROM sale_rows r
  JOIN {headers} hd ON hd.seller_id = r.seller_id AND hd.settlement_date = r.settlement_date),
refund_booked AS (
  SELECT hd.settlement_id, r.* FROM refund_rows r
  JOIN {headers} hd ON hd.seller_id = r.seller_id AND hd.settlement_date = r.settlement_date
  QUALIFY row_number() OVER (PARTITION BY hd.settlement_id, r.order_product_id
                             ORDER BY r.claim_refund_history_id DESC) = 1),
ledger AS (
  SELECT settlement_id, {LEDGER_COLUMNS} FROM sale_booked
  UNION ALL
  SELECT settlement_id, {LEDGER_COLUMNS} FROM refund_booked)"""


def _sum(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(15,2))"


COUNT_MEASURES = """
  CAST(count(*) FILTER (WHERE settlement_status = 'COMPLETED') AS INTEGER) AS total_order_count,
  CAST(count(*) FILTER (WHERE settlement_status IS DISTINCT FROM 'COMPLETED') AS INTEGER) AS total_claim_count"""
QUANTITY_MEASURE = """
  CAST(coalesce(sum(CASE WHEN settlement_status = 'COMPLETED' THEN coalesce(quantity, 0)
                         ELSE -coalesce(quantity, 0) END), 0) AS INTEGER) AS total_quantity"""
_NETTED = [("tax_amount", "tax_amount"), ("sales_amount", "sales_amount"),
           ("promotion_discount_amount", "promotion_discount_amount"),
           ("coupon_discount_amount", "coupon_discount_amount"),
           ("point_used_amount", "point_used_amount"), ("shipping_fee", "shipping_fee"),
           ("commission_amount", "commission_amount"),
           ("total_settlement_amount", "settlement_amount")]


def _netted(out: str, src: str) -> str:
    return f"\n  {_sum(f"CASE WHEN settlement_status = 'REFUNDED' THEN -{src} ELSE {src} END")} AS {out}"


# The eight amounts netted with refunds negated, over a ledger.
AMOUNT_MEASURES = ",".join(_netted(out, src) for out, src in _NETTED)
CLAIM_SHIPPING_MEASURE = (
    f"\n  {_sum("CASE WHEN settlement_status = 'REFUNDED' THEN claim_shipping_fee END")} AS claim_shipping_fee")

# All twelve header measures in stored column order, over a ledger.
ALL_MEASURES = (COUNT_MEASURES + ",\n  0 AS total_product_count," + QUANTITY_MEASURE + ","
                + ",".join(_netted(out, src) for out, src in _NETTED[:6]) + "," + CLAIM_SHIPPING_MEASURE + ","
                + ",".join(_netted(out, src) for out, src in _NETTED[6:]))

HEADER_MEASURES = ("total_order_count", "total_claim_count", "total_product_count", "total_quantity",
                   "tax_amount", "sales_amount", "promotion_discount_amount", "coupon_discount_amount",
                   "point_used_amount", "shipping_fee", "claim_shipping_fee", "commission_amount",
                   "total_settlement_amount")

# Stored details of stored headers, with the header's seller and date.
STORED_LEDGER = """
stored_ledger AS (
  SELECT d.daily_settlement_id AS settlement_id, h.seller_id, h.settlement_date, d.*
  FROM daily_settlement_detail d JOIN daily_settlement h ON h.settlement_id = d.daily_settlement_id)"""

# The settlement run from empty outputs over every day: headers and ledger.
SETTLE_FROM_EMPTY = f"""{CONFIRMATION},{active_sellers("lines_now")},
run_headers AS (SELECT {NEW_HEADER_ID} AS settlement_id, seller_id, settlement_date FROM active),
{sale_rows("lines_now")},{REFUND_ROWS},{booked("run_headers")}"""

COMPARED = ("total_order_count", "total_claim_count", "total_quantity", "tax_amount", "sales_amount",
            "promotion_discount_amount", "coupon_discount_amount", "point_used_amount", "shipping_fee",
            "claim_shipping_fee", "commission_amount", "total_settlement_amount")


def unpivot(alias: str, value_name: str) -> str:
    """UNNEST pairs (measure, value as decimal(20,2)) of a header-shaped relation."""
    names = ", ".join(f"'{m}'" for m in COMPARED)
    values = ", ".join(f"CAST({alias}.{m} AS DECIMAL(20,2))" for m in COMPARED)
    return f"unnest([{names}]) AS measure, unnest([{values}]) AS {value_name}"
