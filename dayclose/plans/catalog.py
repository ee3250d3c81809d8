"""Ready-to-run jobs over a folder of tables, one function per job.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns a DataFrame. Jobs with a date
range run over every day present in their tables (see :func:`full_span`);
jobs that store results write them under a fresh folder in the session's
shared storage (:func:`dayclose.session.new_work_dir`).

Next to a job, a ``*_SQL`` constant states in plain SQL what the job
returns, over the same tables registered as views under their names; the
test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.functions import money
from dayclose.functions.days import span_of
from dayclose.operators import headers as H
from dayclose.operators import ledger as L
from dayclose.operators import lifecycle, quality, refunds, sales, totals
from dayclose.plans import reports
from dayclose.plans import reference_sql as R
from dayclose.plans.settle import confirmed_lines, resettle_days, settle_days
from dayclose.schemas import HEADER_COLUMNS
from dayclose.session import freeze, new_work_dir
from dayclose.sources.tables import Tables, exact_glob, write_partitioned, write_table

# Audit time used by jobs that report audit times, so their output is repeatable.
AUDIT_RUN_TS = dt.datetime(2030, 1, 1, 0, 0, 0)

TOTALS_KEY = ["settlement_id", "seller_id", "settlement_date"]
LEDGER_OUT = ["order_product_id", "settlement_status", "product_id", "order_id", "seller_id",
              "settlement_date", "quantity", "tax_type", "tax_amount", "sales_amount",
              "promotion_discount_amount", "coupon_discount_amount", "point_used_amount",
              "shipping_fee", "claim_shipping_fee", "commission_amount", "settlement_amount"]


# The columns whose days a job can run over.
DELIVERED = ("order_product", "delivery_completed_at")
CONFIRMED = ("order_product", "purchase_confirmed_at")
CLAIMED = ("claim", "completed_at")
STORED = ("daily_settlement", "settlement_date")


def full_span(t: Tables, *columns: tuple[str, str]) -> tuple[dt.date, dt.date]:
    """First and last day in ``columns``, or else in any of deliveries, confirmations, claims and stored headers."""
    return span_of(*[(t[table], column) for table, column in columns or (DELIVERED, CONFIRMED, CLAIMED, STORED)])


def _setup(spark: SparkSession, tables_dir: str, *columns: tuple[str, str]) -> tuple[Tables, dt.date, dt.date]:
    t = Tables(spark, tables_dir)
    first, last = full_span(t, *columns)
    return t, first, last


# --------------------------------------------------------------------------
# Day filters


def delivered_unconfirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered on a settlement day and still unconfirmed."""
    t, first, last = _setup(spark, tables_dir, DELIVERED)
    return lifecycle.delivered_unconfirmed(t["order_product"], first, last).select(
        "order_product_id", "settlement_date")


DELIVERED_UNCONFIRMED_SQL = f"WITH {R.CONFIRMATION.strip()} SELECT order_product_id, settlement_date FROM candidates"


def confirmed_for_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines confirmed on a day that have a delivery time."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return H.confirmed_for_header(t["order_product"], first, last).select(
        "order_product_id", "product_id", "settlement_date")


CONFIRMED_FOR_HEADER_SQL = """
SELECT order_product_id, product_id, CAST(purchase_confirmed_at AS DATE) AS settlement_date
FROM order_product WHERE purchase_confirmed_at IS NOT NULL AND delivery_completed_at IS NOT NULL"""


def confirmed_for_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines confirmed on a day with status DELIVERED."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return sales.confirmed_for_sale(t["order_product"], first, last).select(
        "order_product_id", "settlement_date")


CONFIRMED_FOR_SALE_SQL = """
SELECT order_product_id, CAST(purchase_confirmed_at AS DATE) AS settlement_date
FROM order_product WHERE purchase_confirmed_at IS NOT NULL AND delivery_status = 'DELIVERED'"""


def completed_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund claims completed on a settlement day."""
    t, first, last = _setup(spark, tables_dir, CLAIMED)
    return refunds.completed_refunds(t["claim"], first, last).select(
        "claim_id", "order_product_id", "settlement_date")


COMPLETED_REFUNDS_SQL = f"WITH {R.REFUND_ROWS.strip()} SELECT claim_id, order_product_id, settlement_date FROM refund_claims"


def in_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmations assigned to their settlement day."""
    from dayclose.functions.days import assign_days

    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return assign_days(t["order_product"], "purchase_confirmed_at", first, last).select(
        "order_product_id", "settlement_date")


IN_DAYS_SQL = """
SELECT order_product_id, CAST(purchase_confirmed_at AS DATE) AS settlement_date
FROM order_product WHERE purchase_confirmed_at IS NOT NULL"""


# --------------------------------------------------------------------------
# Confirmation


def claim_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for confirmation that no claim holds."""
    t, first, last = _setup(spark, tables_dir, DELIVERED)
    candidates = lifecycle.delivered_unconfirmed(t["order_product"], first, last)
    return lifecycle.claim_gate(candidates, t["claim"]).select("order_product_id", "settlement_date")


CLAIM_GATE_SQL = f"WITH {R.CONFIRMATION.strip()} SELECT order_product_id, settlement_date FROM kept"


def held_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that claims keep unconfirmed, with their claim counts."""
    t, first, last = _setup(spark, tables_dir, DELIVERED)
    candidates = lifecycle.delivered_unconfirmed(t["order_product"], first, last)
    return lifecycle.held_lines(candidates, t["claim"])


HELD_LINES_SQL = f"""WITH {R.CONFIRMATION.strip()}
SELECT c.order_product_id, c.settlement_date, count(*) AS claims,
       count(*) FILTER (WHERE cl.claim_status = 'WITHDRAW') AS withdrawn
FROM candidates c JOIN claim cl ON cl.order_product_id = c.order_product_id
GROUP BY c.order_product_id, c.settlement_date
HAVING count(cl.completed_at) = 0"""


def claim_release_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each line that open claims hold back would settle if it were released today."""
    t, first, last = _setup(spark, tables_dir, DELIVERED)
    candidates = lifecycle.delivered_unconfirmed(t["order_product"], first, last)
    return reports.claim_release_forecast(candidates, t["claim"], t["order_product_snapshot"], t["shop_orders"],
                                          t["products"], t["seller"])


CLAIM_RELEASE_FORECAST_SQL = f"""WITH {R.CONFIRMATION.strip()},
claims AS (SELECT order_product_id, count(*) AS claims FROM claim GROUP BY order_product_id),
priced AS (
  SELECT c.order_product_id, c.settlement_date, n.claims, se.seller_id,
         s.sell_price * coalesce(s.quantity, 0) AS sales,
         CASE s.tax_type WHEN 'TAXABLE' THEN 0.03 WHEN 'TAX_FREE' THEN 0.00 END AS tax_rate,
         (s.sell_price - s.supply_price) * coalesce(s.quantity, 0)
           * CAST(coalesce(se.commission_rate, 0) AS DECIMAL(9,6)) * 0.01 AS commission,
         s.point_used_amount + s.promotion_discount_amount + s.coupon_discount_amount
           + s.default_delivery_amount AS deducted,
         o.order_id IS NOT NULL AND se.seller_id IS NOT NULL AS known
  FROM candidates c JOIN held h ON h.order_product_id = c.order_product_id
  JOIN claims n ON n.order_product_id = c.order_product_id
  JOIN order_product l ON l.order_product_id = c.order_product_id
  LEFT JOIN order_product_snapshot s ON s.order_product_snapshot_id = l.order_product_snapshot_id
  LEFT JOIN shop_orders o ON o.order_id = l.order_id
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN seller se ON se.seller_id = p.seller_id),
settled AS (
  SELECT *, CASE WHEN known THEN round(sales - deducted - commission - sales * tax_rate, 2) END AS payout FROM priced)
SELECT order_product_id, settlement_date AS delivery_date, claims,
       CASE WHEN payout IS NOT NULL THEN seller_id END AS seller_id,
       CASE WHEN payout IS NOT NULL THEN CAST(sales AS DECIMAL(15,2)) END AS sales_amount,
       CAST(payout AS DECIMAL(15,2)) AS settlement_amount
FROM settled"""


def confirm_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line table after confirming every day's purchases; stored and read back."""
    t, first, last = _setup(spark, tables_dir, DELIVERED)
    new_state = lifecycle.confirm_purchases(t["order_product"], t["claim"], first, last)
    out = f"{new_work_dir(spark, 'confirm_purchases')}/order_product"
    write_table(new_state, out, partition_by=None)
    return spark.read.parquet(out).select(
        "order_product_id", "delivery_status", "purchase_confirmed_at", "delivery_completed_at", "updated_at")


CONFIRM_PURCHASES_SQL = f"""WITH {R.CONFIRMATION.strip()}
SELECT l.order_product_id, l.delivery_status,
       coalesce(l.purchase_confirmed_at, CAST(k.settlement_date AS TIMESTAMP) + INTERVAL 86399 SECOND)
         AS purchase_confirmed_at,
       l.delivery_completed_at, l.updated_at
FROM order_product l LEFT JOIN kept k ON k.order_product_id = l.order_product_id"""


# --------------------------------------------------------------------------
# Headers


def line_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current seller of each line confirmed on a day."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return H.line_sellers(H.confirmed_for_header(t["order_product"], first, last), t["products"])


LINE_SELLERS_SQL = f"WITH {R.active_sellers('order_product').strip()} SELECT order_product_id, seller_id, settlement_date FROM line_sellers"


def active_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sellers per day with their number of confirmed, delivery-timed lines."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return reports.active_for_range(t["order_product"], t["products"], first, last).select(
        "seller_id", "settlement_date", F.col("lines").cast("bigint"))


ACTIVE_SELLERS_SQL = f"WITH {R.active_sellers('order_product').strip()} SELECT seller_id, settlement_date, lines FROM active"


def missing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active seller-days without a stored header."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    active = reports.active_for_range(t["order_product"], t["products"], first, last)
    return H.missing_headers(active, t["daily_settlement"])


MISSING_HEADERS_SQL = f"""WITH {R.active_sellers('order_product').strip()}
SELECT a.seller_id, a.settlement_date FROM active a
WHERE NOT EXISTS (SELECT 1 FROM daily_settlement h
                  WHERE h.seller_id = a.seller_id AND h.settlement_date = a.settlement_date)"""


def empty_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One zeroed header per active seller-day."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return H.empty_headers(reports.active_for_range(t["order_product"], t["products"], first, last))


EMPTY_HEADERS_SQL = f"""WITH {R.active_sellers('order_product').strip()}
SELECT seller_id, settlement_date,
       0 AS total_order_count, 0 AS total_claim_count, 0 AS total_product_count, 0 AS total_quantity,
       {", ".join(f"CAST(0 AS DECIMAL(15,2)) AS {m}" for m in R.HEADER_MEASURES[4:])}
FROM active"""


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic keys for the headers a run would add."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    active = reports.active_for_range(t["order_product"], t["products"], first, last)
    missing = H.missing_headers(active, t["daily_settlement"])
    return H.assign_header_ids(missing, t["daily_settlement"]).select(
        "seller_id", "settlement_date", "settlement_id")


ASSIGN_IDS_SQL = f"""WITH {R.active_sellers('order_product').strip()}
SELECT a.seller_id, a.settlement_date, {R.NEW_HEADER_ID} AS settlement_id FROM active a
WHERE NOT EXISTS (SELECT 1 FROM daily_settlement h
                  WHERE h.seller_id = a.seller_id AND h.settlement_date = a.settlement_date)"""


def open_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headers plus zeroed headers for active seller-days without one; stored."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    active = reports.active_for_range(t["order_product"], t["products"], first, last)
    opened = H.open_headers(t["daily_settlement"], H.missing_headers(active, t["daily_settlement"]),
                            AUDIT_RUN_TS)
    out = f"{new_work_dir(spark, 'open_headers')}/daily_settlement"
    write_partitioned(opened, out)
    return spark.read.parquet(out).select(*HEADER_COLUMNS)


OPEN_HEADERS_SQL = f"""WITH {R.active_sellers('order_product').strip()}
SELECT {", ".join(HEADER_COLUMNS)} FROM daily_settlement
UNION ALL
SELECT {R.NEW_HEADER_ID} AS settlement_id, seller_id, settlement_date,
       0, 0, 0, 0, {", ".join("CAST(0 AS DECIMAL(15,2))" for _ in R.HEADER_MEASURES[4:])}
FROM active a
WHERE NOT EXISTS (SELECT 1 FROM daily_settlement h
                  WHERE h.seller_id = a.seller_id AND h.settlement_date = a.settlement_date)"""


def find_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headers of the whole date range, every seller."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return H.find_settlements(t["daily_settlement"], first, last).select(*HEADER_COLUMNS)


FIND_SETTLEMENTS_SQL = f"SELECT {', '.join(HEADER_COLUMNS)} FROM daily_settlement"


# --------------------------------------------------------------------------
# Sales


def _sale_inputs(t: Tables, first, last) -> DataFrame:
    return sales.sale_inputs(sales.confirmed_for_sale(t["order_product"], first, last),
                             t["order_product_snapshot"], t["shop_orders"], t["products"], t["seller"])


def sale_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot prices and the current seller's rate for each line confirmed for sale."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return _sale_inputs(t, first, last)


SALE_INPUTS_SQL = f"""WITH {R.sale_rows('order_product').strip()}
SELECT order_product_id, order_id, product_id, seller_id, settlement_date, quantity, sell_price,
       supply_price, commission_rate, tax_type, promotion_discount_amount, coupon_discount_amount,
       point_used_amount, default_delivery_amount
FROM sale_inputs"""


def sale_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line confirmed for sale priced as a COMPLETED ledger row."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return sales.price_sales(_sale_inputs(t, first, last)).select(*LEDGER_OUT)


SALE_DETAILS_SQL = f"WITH {R.sale_rows('order_product').strip()} SELECT * FROM sale_rows"


def attach_sale_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale inputs with the stored header of their seller and day."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return sales.attach_header(_sale_inputs(t, first, last), t["daily_settlement"]).select(
        "order_product_id", "settlement_id", "seller_id", "settlement_date")


ATTACH_SALE_HEADER_SQL = f"""WITH {R.sale_rows('order_product').strip()}
SELECT s.order_product_id, h.settlement_id, s.seller_id, s.settlement_date
FROM sale_inputs s JOIN daily_settlement h
  ON h.seller_id = s.seller_id AND h.settlement_date = s.settlement_date"""


def seller_daily_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each seller earns per day from confirmed sales alone."""
    t, first, last = _setup(spark, tables_dir, CONFIRMED)
    return reports.seller_daily_earnings(sales.price_sales(_sale_inputs(t, first, last)))


SELLER_DAILY_EARNINGS_SQL = f"""WITH {R.sale_rows('order_product').strip()}
SELECT seller_id, settlement_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales_amount) AS DECIMAL(25,2)) AS sales_amount,
       CAST(sum(tax_amount) AS DECIMAL(25,2)) AS tax_amount,
       CAST(sum(commission_amount) AS DECIMAL(25,2)) AS commission_amount,
       CAST(sum(settlement_amount) AS DECIMAL(25,2)) AS settlement_amount
FROM sale_rows GROUP BY seller_id, settlement_date"""


# --------------------------------------------------------------------------
# Per-line amounts


def _line_snapshots(t: Tables) -> DataFrame:
    snap = t["order_product_snapshot"].drop("product_id", "seller_id", "created_at", "updated_at")
    return t["order_product"].select("order_product_id", "order_product_snapshot_id", "product_id") \
        .join(snap, "order_product_snapshot_id", "inner")


def _line_rates(t: Tables) -> DataFrame:
    return _line_snapshots(t).join(sales.product_rates(t["products"], t["seller"]), "product_id", "inner")


def sales_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales of every line with a snapshot."""
    t = Tables(spark, tables_dir)
    return _line_snapshots(t).select(
        "order_product_id", money.sales_amount("sell_price", "quantity").alias("sales_amount"))


_LINE_SNAPSHOTS_SQL = """
FROM order_product l JOIN order_product_snapshot s
  ON s.order_product_snapshot_id = l.order_product_snapshot_id"""
_LINE_RATES_SQL = _LINE_SNAPSHOTS_SQL + """
JOIN products p ON p.product_id = l.product_id JOIN seller se ON se.seller_id = p.seller_id"""

SALES_AMOUNT_SQL = ("SELECT l.order_product_id, CAST(s.sell_price * coalesce(s.quantity, 0) AS DECIMAL(19,2)) "
                    "AS sales_amount" + _LINE_SNAPSHOTS_SQL)


def tax_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded tax of every line with a snapshot."""
    t = Tables(spark, tables_dir)
    return _line_snapshots(t).select(
        "order_product_id", money.tax_amount("sell_price", "quantity", "tax_type").alias("tax_amount"))


_TAX_SQL = """CASE WHEN s.tax_type = 'TAXABLE' THEN s.sell_price * coalesce(s.quantity, 0) * 0.03
     WHEN s.tax_type = 'TAX_FREE' THEN 0 ELSE error('unknown tax_type') END"""
TAX_AMOUNT_SQL = f"SELECT l.order_product_id, CAST({_TAX_SQL} AS DECIMAL(21,4)) AS tax_amount" + _LINE_SNAPSHOTS_SQL


def margin_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin of every line with a snapshot."""
    t = Tables(spark, tables_dir)
    return _line_snapshots(t).select(
        "order_product_id", money.margin_amount("sell_price", "supply_price", "quantity").alias("margin_amount"))


_MARGIN_SQL = "(s.sell_price - s.supply_price) * coalesce(s.quantity, 0)"
MARGIN_AMOUNT_SQL = (f"SELECT l.order_product_id, CAST({_MARGIN_SQL} AS DECIMAL(19,2)) AS margin_amount"
                     + _LINE_SNAPSHOTS_SQL)


def _line_commission():
    return money.commission_amount(money.margin_amount("sell_price", "supply_price", "quantity"),
                                   "commission_rate")


def commission_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded commission of every line with a snapshot, product and seller."""
    t = Tables(spark, tables_dir)
    return _line_rates(t).select("order_product_id", _line_commission().alias("commission_amount"))


_COMMISSION_SQL = f"{_MARGIN_SQL} * CAST(coalesce(se.commission_rate, 0) AS DECIMAL(9,6)) * 0.01"
COMMISSION_AMOUNT_SQL = (f"SELECT l.order_product_id, CAST({_COMMISSION_SQL} AS DECIMAL(32,10)) "
                         "AS commission_amount" + _LINE_RATES_SQL)


def _line_payout():
    sales_col = money.sales_amount("sell_price", "quantity")
    tax = money.tax_amount("sell_price", "quantity", "tax_type")
    return money.settlement_amount(sales_col, "point_used_amount", "promotion_discount_amount",
                                   "coupon_discount_amount", "default_delivery_amount",
                                   _line_commission(), tax)


def settlement_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded payout of every line with a snapshot, product and seller."""
    t = Tables(spark, tables_dir)
    return _line_rates(t).select("order_product_id", _line_payout().alias("settlement_amount"))


_PAYOUT_SQL = (f"s.sell_price * coalesce(s.quantity, 0) - s.point_used_amount - s.promotion_discount_amount"
               f" - s.coupon_discount_amount - s.default_delivery_amount - ({_COMMISSION_SQL}) - ({_TAX_SQL})")
SETTLEMENT_AMOUNT_SQL = (f"SELECT l.order_product_id, CAST({_PAYOUT_SQL} AS DECIMAL(38,10)) AS settlement_amount"
                         + _LINE_RATES_SQL)


def to_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax, commission and payout of every line rounded once to stored cents."""
    t = Tables(spark, tables_dir)
    return _line_rates(t).select(
        "order_product_id",
        money.to_money(money.tax_amount("sell_price", "quantity", "tax_type")).alias("tax_money"),
        money.to_money(_line_commission()).alias("commission_money"),
        money.to_money(_line_payout()).alias("settlement_money"))


TO_MONEY_SQL = (f"SELECT l.order_product_id, CAST(round({_TAX_SQL}, 2) AS DECIMAL(15,2)) AS tax_money, "
                f"CAST(round({_COMMISSION_SQL}, 2) AS DECIMAL(15,2)) AS commission_money, "
                f"CAST(round({_PAYOUT_SQL}, 2) AS DECIMAL(15,2)) AS settlement_money" + _LINE_RATES_SQL)


# --------------------------------------------------------------------------
# Refunds


def _refund_inputs(t: Tables, first, last, keep_amounts=False) -> DataFrame:
    return refunds.refund_inputs(t["claim_refund_history"], refunds.completed_refunds(t["claim"], first, last),
                                 t["order_product"], t["order_product_snapshot"], keep_amounts=keep_amounts)


def refund_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund records of completed refund claims with their line, snapshot and seller."""
    t, first, last = _setup(spark, tables_dir, CLAIMED)
    return _refund_inputs(t, first, last)


REFUND_INPUTS_SQL = f"""WITH {R.REFUND_ROWS.strip()}
SELECT claim_refund_history_id, claim_id, order_product_id, order_id, product_id, seller_id, quantity,
       tax_type, settlement_date FROM refund_inputs"""


def refund_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund record completed on a day as a REFUNDED ledger row."""
    t, first, last = _setup(spark, tables_dir, CLAIMED)
    rows = refunds.refund_rows(_refund_inputs(t, first, last, keep_amounts=True))
    return rows.select("claim_refund_history_id", *LEDGER_OUT)


REFUND_DETAILS_SQL = f"WITH {R.REFUND_ROWS.strip()} SELECT * FROM refund_rows"


def attach_refund_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund inputs with the stored header of the snapshot seller on the day."""
    t, first, last = _setup(spark, tables_dir, CLAIMED)
    return refunds.attach_refund_header(_refund_inputs(t, first, last), t["daily_settlement"]).select(
        "claim_refund_history_id", "order_product_id", "settlement_id", "seller_id", "settlement_date")


ATTACH_REFUND_HEADER_SQL = f"""WITH {R.REFUND_ROWS.strip()}
SELECT r.claim_refund_history_id, r.order_product_id, h.settlement_id, r.seller_id, r.settlement_date
FROM refund_inputs r JOIN daily_settlement h
  ON h.seller_id = r.seller_id AND h.settlement_date = r.settlement_date"""


def latest_refund_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refund record per stored header and line: the highest record id."""
    t, first, last = _setup(spark, tables_dir, CLAIMED)
    attached = refunds.attach_refund_header(_refund_inputs(t, first, last, keep_amounts=True),
                                            t["daily_settlement"])
    return refunds.latest_refund_per_line(attached).select(
        "settlement_id", "order_product_id", "claim_refund_history_id",
        F.col("refund_settlement_amount").cast("decimal(15,2)").alias("settlement_amount"),
        F.col("extra_delivery_amount").cast("decimal(15,2)").alias("claim_shipping_fee"))


LATEST_REFUND_PER_LINE_SQL = f"""WITH {R.REFUND_ROWS.strip()}
SELECT h.settlement_id, r.order_product_id, r.claim_refund_history_id,
       CAST(r.refund_settlement_amount AS DECIMAL(15,2)) AS settlement_amount,
       CAST(r.extra_delivery_amount AS DECIMAL(15,2)) AS claim_shipping_fee
FROM refund_inputs r JOIN daily_settlement h
  ON h.seller_id = r.seller_id AND h.settlement_date = r.settlement_date
QUALIFY row_number() OVER (PARTITION BY h.settlement_id, r.order_product_id
                           ORDER BY r.claim_refund_history_id DESC) = 1"""


def dropped_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed refunds lost because their seller has no header that day."""
    t, first, last = _setup(spark, tables_dir)
    _, _, confirmed = confirmed_lines(t, first, last)
    active = H.active_sellers(H.line_sellers(H.confirmed_for_header(confirmed, first, last), t["products"]))
    return reports.dropped_refunds(_refund_inputs(t, first, last, keep_amounts=True), active)


DROPPED_REFUNDS_SQL = f"""WITH {R.CONFIRMATION.strip()},{R.active_sellers('lines_now')},{R.REFUND_ROWS}
SELECT r.seller_id, r.settlement_date, count(*) AS records,
       CAST(sum(r.refund_settlement_amount) AS DECIMAL(29,2)) AS refund_settlement_amount
FROM refund_inputs r
WHERE NOT EXISTS (SELECT 1 FROM active a
                  WHERE a.seller_id = r.seller_id AND a.settlement_date = r.settlement_date)
GROUP BY r.seller_id, r.settlement_date"""


def moved_product_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds charged to a seller other than the product's current owner."""
    t, first, last = _setup(spark, tables_dir, CLAIMED)
    return reports.moved_product_refunds(_refund_inputs(t, first, last), t["products"],
                                         t["claim_refund_history"])


MOVED_PRODUCT_REFUNDS_SQL = f"""WITH {R.REFUND_ROWS.strip()}
SELECT r.claim_refund_history_id, r.settlement_date, r.seller_id AS refund_seller_id,
       p.seller_id AS current_seller_id, h.seller_id AS record_seller_id
FROM refund_inputs r
JOIN products p ON p.product_id = r.product_id
JOIN claim_refund_history h ON h.claim_refund_history_id = r.claim_refund_history_id
WHERE r.seller_id IS NOT NULL AND p.seller_id IS NOT NULL AND r.seller_id <> p.seller_id"""


# --------------------------------------------------------------------------
# Stored ledger and totals


def _stored_ledger(t: Tables, first, last) -> DataFrame:
    return L.day_ledger(t["daily_settlement_detail"], t["daily_settlement"], first, last) \
        .withColumnRenamed("daily_settlement_id", "settlement_id")


def _stored_totals(t: Tables, first, last, measures) -> DataFrame:
    """``measures`` of the stored details per header of the range.

    Details are added up by header id before the headers are joined: the sums combine before
    they are exchanged, so a header with very many details doesn't load one task.
    """
    details = t["daily_settlement_detail"].withColumnRenamed("daily_settlement_id", "settlement_id")
    keys = H.find_settlements(t["daily_settlement"], first, last).select(*totals.HEADER_KEY)
    summed = totals.aggregate(details, measures, ["settlement_id"])
    return keys.join(summed, "settlement_id").select(*totals.HEADER_KEY, *[c for c in HEADER_COLUMNS if c in measures])


def day_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored details of the range's headers with the header's seller and date."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return L.day_ledger(t["daily_settlement_detail"], t["daily_settlement"], first, last).select(
        "daily_settlement_detail_id", "daily_settlement_id", *LEDGER_OUT)


DAY_LEDGER_SQL = f"""WITH {R.STORED_LEDGER.strip()}
SELECT daily_settlement_detail_id, daily_settlement_id, {R.LEDGER_COLUMNS} FROM stored_ledger"""


def settlement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve measures per stored header, netted from its stored details."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return _stored_totals(t, first, last, totals.all_measures())


SETTLEMENT_TOTALS_SQL = f"""WITH {R.STORED_LEDGER.strip()}
SELECT settlement_id, seller_id, settlement_date,{R.ALL_MEASURES}
FROM stored_ledger GROUP BY settlement_id, seller_id, settlement_date"""


def order_claim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows as orders and every other ledger row as claims, per stored header."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return _stored_totals(t, first, last, totals.count_measures())


ORDER_CLAIM_COUNTS_SQL = f"""WITH {R.STORED_LEDGER.strip()}
SELECT settlement_id, seller_id, settlement_date,{R.COUNT_MEASURES}
FROM stored_ledger GROUP BY settlement_id, seller_id, settlement_date"""


def net_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sold minus quantity of every non-sale row, per stored header."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return _stored_totals(t, first, last, totals.quantity_measure())


NET_QUANTITY_SQL = f"""WITH {R.STORED_LEDGER.strip()}
SELECT settlement_id, seller_id, settlement_date,{R.QUANTITY_MEASURE}
FROM stored_ledger GROUP BY settlement_id, seller_id, settlement_date"""


def net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each money measure summed with refunds negated, per stored header."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return _stored_totals(t, first, last, totals.amount_measures())


NET_AMOUNTS_SQL = f"""WITH {R.STORED_LEDGER.strip()}
SELECT settlement_id, seller_id, settlement_date,{R.AMOUNT_MEASURES}
FROM stored_ledger GROUP BY settlement_id, seller_id, settlement_date"""


def claim_shipping_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra delivery charged on refunds, per stored header."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return _stored_totals(t, first, last, totals.claim_shipping_measure())


CLAIM_SHIPPING_TOTAL_SQL = f"""WITH {R.STORED_LEDGER.strip()}
SELECT settlement_id, seller_id, settlement_date,{R.CLAIM_SHIPPING_MEASURE}
FROM stored_ledger GROUP BY settlement_id, seller_id, settlement_date"""


def find_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger rows with the logical key of the most recently created detail."""
    t = Tables(spark, tables_dir)
    details = t["daily_settlement_detail"]
    newest = details.orderBy(F.col("daily_settlement_detail_id").desc()).select(*L.LEDGER_KEY).first()
    if newest is None:
        return details.limit(0).select("daily_settlement_detail_id", "daily_settlement_id", "order_product_id",
                                       "settlement_status", "quantity", "sales_amount", "settlement_amount")
    return L.find_details(details, *newest).select(
        "daily_settlement_detail_id", "daily_settlement_id", "order_product_id", "settlement_status",
        "quantity", "sales_amount", "settlement_amount")


FIND_DETAILS_SQL = """
WITH k AS (SELECT daily_settlement_id, order_product_id, settlement_status FROM daily_settlement_detail
           ORDER BY daily_settlement_detail_id DESC LIMIT 1)
SELECT d.daily_settlement_detail_id, d.daily_settlement_id, d.order_product_id, d.settlement_status,
       d.quantity, d.sales_amount, d.settlement_amount
FROM daily_settlement_detail d JOIN k
  ON d.daily_settlement_id = k.daily_settlement_id AND d.order_product_id = k.order_product_id
 AND d.settlement_status = k.settlement_status"""


def header_detail_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headers whose measures disagree with their own stored details."""
    t = Tables(spark, tables_dir)
    return reports.header_detail_drift(t["daily_settlement"], t["daily_settlement_detail"])


HEADER_DETAIL_DRIFT_SQL = f"""
WITH sums AS (
  SELECT daily_settlement_id AS settlement_id,{R.ALL_MEASURES}
  FROM daily_settlement_detail GROUP BY daily_settlement_id),
side AS (
  SELECT h.settlement_id, h.seller_id, h.settlement_date,
         {R.unpivot('h', 'stored')},
         {R.unpivot('s', 'from_raw')}
  FROM daily_settlement h LEFT JOIN sums s ON s.settlement_id = h.settlement_id)
SELECT settlement_id, seller_id, settlement_date, measure, stored,
       coalesce(from_raw, CAST(0 AS DECIMAL(20,2))) AS from_details,
       CAST(stored - coalesce(from_raw, 0) AS DECIMAL(21,2)) AS difference
FROM side WHERE stored IS DISTINCT FROM coalesce(from_raw, CAST(0 AS DECIMAL(20,2)))"""


def seller_payout_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each seller is paid for each settled day, negative balances carried to the next one."""
    t = Tables(spark, tables_dir)
    return reports.seller_payout_schedule(t["daily_settlement"])


SELLER_PAYOUT_SCHEDULE_SQL = """WITH RECURSIVE days AS (
  SELECT seller_id, settlement_date, SUM(total_settlement_amount) AS net,
         ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY settlement_date) AS i
  FROM daily_settlement GROUP BY seller_id, settlement_date),
paid AS (
  SELECT seller_id, settlement_date, net, i, CAST(0 AS DECIMAL(38,2)) AS brought FROM days WHERE i = 1
  UNION ALL
  SELECT d.seller_id, d.settlement_date, d.net, d.i, CAST(LEAST(p.brought + p.net, 0) AS DECIMAL(38,2))
  FROM paid p JOIN days d ON d.seller_id = p.seller_id AND d.i = p.i + 1)
SELECT seller_id, settlement_date, CAST(settlement_date + INTERVAL 1 DAY AS DATE) AS payout_date,
       CAST(net AS DECIMAL(25,2)) AS net_amount, CAST(brought AS DECIMAL(25,2)) AS brought_forward,
       CAST(GREATEST(brought + net, 0) AS DECIMAL(25,2)) AS payout_amount,
       CAST(LEAST(brought + net, 0) AS DECIMAL(25,2)) AS carried_forward
FROM paid"""


def seller_period_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's statement over the whole range from stored headers."""
    t, first, last = _setup(spark, tables_dir, STORED)
    return reports.seller_period_statement(t["daily_settlement"], t["seller"], first, last)


SELLER_PERIOD_STATEMENT_SQL = """
SELECT h.seller_id, any_value(s.seller_name) AS seller_name, count(*) AS days,
       CAST(sum(h.total_order_count) AS BIGINT) AS orders, CAST(sum(h.total_claim_count) AS BIGINT) AS claims,
       CAST(sum(h.total_quantity) AS BIGINT) AS quantity,
       CAST(sum(h.sales_amount) AS DECIMAL(25,2)) AS sales_amount,
       CAST(sum(h.commission_amount) AS DECIMAL(25,2)) AS commission_amount,
       CAST(sum(h.claim_shipping_fee) AS DECIMAL(25,2)) AS claim_shipping_fee,
       CAST(sum(h.total_settlement_amount) AS DECIMAL(25,2)) AS total_settlement_amount
FROM daily_settlement h LEFT JOIN seller s ON s.seller_id = h.seller_id
GROUP BY h.seller_id"""


# --------------------------------------------------------------------------
# Ledger against stored headers: union, classification, merges


def _booked_against_stored(t: Tables, first, last) -> tuple[DataFrame, DataFrame]:
    headers = t["daily_settlement"]
    sale_rows = sales.attach_sale_header(sales.price_sales(_sale_inputs(t, first, last)), headers)
    refund_rows = refunds.refund_rows(refunds.latest_refund_per_line(
        refunds.attach_refund_header(_refund_inputs(t, first, last, keep_amounts=True), headers)))
    return sale_rows, refund_rows


def combined_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and refunds of the range as one ledger against the stored headers."""
    t, first, last = _setup(spark, tables_dir)
    sale_rows, refund_rows = _booked_against_stored(t, first, last)
    return L.combined_details(sale_rows, refund_rows).select("settlement_id", *LEDGER_OUT)


_STORED_BOOKED = f"{R.sale_rows('order_product').strip()},{R.REFUND_ROWS},{R.booked('daily_settlement')}"
COMBINED_DETAILS_SQL = f"WITH {_STORED_BOOKED} SELECT settlement_id, {R.LEDGER_COLUMNS} FROM ledger"


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each newly priced sale detail labelled insert or update of the stored ledger."""
    t, first, last = _setup(spark, tables_dir)
    sale_rows, _ = _booked_against_stored(t, first, last)
    incoming = sale_rows.select(F.col("settlement_id").alias("daily_settlement_id"), "order_product_id",
                                "settlement_status")
    return L.classify_changes(incoming, t["daily_settlement_detail"])


CLASSIFY_CHANGES_SQL = f"""WITH {_STORED_BOOKED}
SELECT b.settlement_id AS daily_settlement_id, b.order_product_id, b.settlement_status,
       CASE WHEN EXISTS (SELECT 1 FROM daily_settlement_detail d
                         WHERE d.daily_settlement_id = b.settlement_id
                           AND d.order_product_id = b.order_product_id
                           AND d.settlement_status = b.settlement_status)
            THEN 'update' ELSE 'insert' END AS action
FROM sale_booked b"""


DETAIL_OUT = ["daily_settlement_detail_id", "daily_settlement_id", "order_product_id", "settlement_status",
              "product_id", "order_id", "quantity", "tax_type", "tax_amount", "sales_amount",
              "promotion_discount_amount", "coupon_discount_amount", "point_used_amount", "shipping_fee",
              "claim_shipping_fee", "commission_amount", "settlement_amount"]


def _store_details(spark: SparkSession, merged: DataFrame, headers: DataFrame, name: str) -> DataFrame:
    """Write a detail table partitioned by its header's date and read it back."""
    dates = headers.select(F.col("settlement_id").alias("daily_settlement_id"), "settlement_date")
    with_dates = merged.join(dates, "daily_settlement_id", "left")
    out = f"{new_work_dir(spark, name)}/daily_settlement_detail"
    write_partitioned(with_dates, out)
    return spark.read.parquet(out)


def _upsert(spark: SparkSession, tables_dir: str, which: str) -> DataFrame:
    t, first, last = _setup(spark, tables_dir)
    sale_rows, refund_rows = _booked_against_stored(t, first, last)
    incoming, keep = (sale_rows, False) if which == "sale" else (refund_rows, True)
    changes = freeze(L.upsert_details(t["daily_settlement_detail"], incoming, AUDIT_RUN_TS, keep_tax_type=keep), "merged")
    merged = L.settle_new_ids(changes, t["daily_settlement_detail"])
    stored = _store_details(spark, merged.drop("_was_stored", "_was_incoming"), t["daily_settlement"],
                            f"upsert_{which}_details")
    return stored.select(*DETAIL_OUT)


def upsert_sale_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger after merging in newly priced sale details; stored."""
    return _upsert(spark, tables_dir, "sale")


def upsert_refund_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger after merging in the latest refund per line; stored."""
    return _upsert(spark, tables_dir, "refund")


def _upsert_sql(kind: str) -> str:
    src = "sale_booked" if kind == "sale" else "refund_booked"
    tax = "b.tax_type" if kind == "sale" else "d.tax_type"
    new_id = R.NEW_DETAIL_ID.replace("settlement_date", "b.settlement_date").replace(
        "order_product_id", "b.order_product_id").replace("settlement_status", "b.settlement_status")
    amounts = ", ".join(f"b.{c}" for c in (*R.AMOUNTS, "settlement_amount"))
    kept_amounts = ", ".join(f"d.{c}" for c in (*R.AMOUNTS, "settlement_amount"))
    key = ("d.daily_settlement_id = b.settlement_id AND d.order_product_id = b.order_product_id "
           "AND d.settlement_status = b.settlement_status")
    return f"""WITH {_STORED_BOOKED}
SELECT d.daily_settlement_detail_id, d.daily_settlement_id, d.order_product_id, d.settlement_status,
       d.product_id, d.order_id, b.quantity, {tax} AS tax_type, {amounts}
FROM daily_settlement_detail d JOIN {src} b ON {key}
UNION ALL
SELECT d.daily_settlement_detail_id, d.daily_settlement_id, d.order_product_id, d.settlement_status,
       d.product_id, d.order_id, d.quantity, d.tax_type, {kept_amounts}
FROM daily_settlement_detail d WHERE NOT EXISTS (SELECT 1 FROM {src} b WHERE {key})
UNION ALL
SELECT {new_id}, b.settlement_id, b.order_product_id, b.settlement_status, b.product_id, b.order_id,
       b.quantity, b.tax_type, {amounts}
FROM {src} b WHERE NOT EXISTS (SELECT 1 FROM daily_settlement_detail d WHERE {key})"""


UPSERT_SALE_DETAILS_SQL = _upsert_sql("sale")
UPSERT_REFUND_DETAILS_SQL = _upsert_sql("refund")


def stamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit times of the ledger after merging sale details at a fixed run time."""
    t, first, last = _setup(spark, tables_dir)
    sale_rows, _ = _booked_against_stored(t, first, last)
    merged = L.upsert_details(t["daily_settlement_detail"], sale_rows, AUDIT_RUN_TS)
    return merged.select("daily_settlement_id", "order_product_id", "settlement_status", "created_at", "updated_at")


STAMP_AUDIT_SQL = f"""WITH {_STORED_BOOKED}
SELECT d.daily_settlement_id, d.order_product_id, d.settlement_status, d.created_at,
       CASE WHEN b.settlement_id IS NULL THEN d.updated_at ELSE TIMESTAMP '{AUDIT_RUN_TS}' END AS updated_at
FROM daily_settlement_detail d LEFT JOIN sale_booked b
  ON d.daily_settlement_id = b.settlement_id AND d.order_product_id = b.order_product_id
 AND d.settlement_status = b.settlement_status
UNION ALL
SELECT b.settlement_id, b.order_product_id, b.settlement_status,
       TIMESTAMP '{AUDIT_RUN_TS}', TIMESTAMP '{AUDIT_RUN_TS}'
FROM sale_booked b WHERE NOT EXISTS (
  SELECT 1 FROM daily_settlement_detail d WHERE d.daily_settlement_id = b.settlement_id
    AND d.order_product_id = b.order_product_id AND d.settlement_status = b.settlement_status)"""


def apply_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headers with netted totals of their stored details copied on; stored."""
    t, first, last = _setup(spark, tables_dir, STORED)
    summed = _stored_totals(t, first, last, totals.all_measures())
    new_headers = H.apply_totals(t["daily_settlement"], summed, first, last)
    out = f"{new_work_dir(spark, 'apply_totals')}/daily_settlement"
    write_partitioned(new_headers, out)
    return spark.read.parquet(out).select(*HEADER_COLUMNS)


APPLY_TOTALS_SQL = f"""WITH {R.STORED_LEDGER.strip()},
sums AS (SELECT settlement_id,{R.ALL_MEASURES} FROM stored_ledger GROUP BY settlement_id)
SELECT h.settlement_id, h.seller_id, h.settlement_date,
       {", ".join(f"CASE WHEN s.settlement_id IS NULL THEN h.{m} ELSE s.{m} END AS {m}"
                  if m != "total_product_count" else f"h.{m}" for m in R.HEADER_MEASURES)}
FROM daily_settlement h LEFT JOIN sums s ON s.settlement_id = h.settlement_id"""


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge withdrawn claims with their refund records; both tables stored."""
    t = Tables(spark, tables_dir)
    claims = t["claim"]
    doomed = claims.where(F.col("claim_status") == "WITHDRAW").select("claim_id")
    kept_children = L.cascade_delete(t["claim_refund_history"], doomed, "claim_id")
    kept_parents = claims.join(doomed, "claim_id", "left_anti")
    root = new_work_dir(spark, "cascade_delete")
    write_table(kept_parents, f"{root}/claim", partition_by=None)
    write_table(kept_children, f"{root}/claim_refund_history", partition_by=None)
    return spark.read.parquet(f"{root}/claim_refund_history").select(
        F.col("claim_refund_history_id").alias("child_id"), F.col("claim_id").alias("parent_id"))


CASCADE_DELETE_SQL = """
SELECT h.claim_refund_history_id AS child_id, h.claim_id AS parent_id FROM claim_refund_history h
WHERE h.claim_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM claim c WHERE c.claim_id = h.claim_id AND c.claim_status = 'WITHDRAW')"""


def ordered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line numbered by ascending id."""
    t = Tables(spark, tables_dir)
    return L.ordered_lines(t["order_product"])


ORDERED_LINES_SQL = """
SELECT order_product_id, row_number() OVER (ORDER BY order_product_id) AS position FROM order_product"""


# --------------------------------------------------------------------------
# Runs


def settle_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every day from empty outputs; stores lines, headers and details."""
    t, first, last = _setup(spark, tables_dir)
    return settle_days(t, first, last, out_dir=new_work_dir(spark, "settle_days")).headers


SETTLE_DAYS_SQL = f"""WITH {R.SETTLE_FROM_EMPTY},
sums AS (SELECT settlement_id,{R.ALL_MEASURES} FROM ledger GROUP BY settlement_id)
SELECT h.settlement_id, h.seller_id, h.settlement_date,
       {", ".join(f"coalesce(s.{m}, 0) AS {m}" if m.startswith("total_") and "amount" not in m
                  else f"coalesce(s.{m}, CAST(0 AS DECIMAL(15,2))) AS {m}" for m in R.HEADER_MEASURES)}
FROM run_headers h LEFT JOIN sums s ON s.settlement_id = h.settlement_id"""


def settle_days_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail ledger a settlement from empty outputs writes."""
    t, first, last = _setup(spark, tables_dir)
    run = settle_days(t, first, last, out_dir=new_work_dir(spark, "settle_days"))
    return run.details.select("daily_settlement_id", *LEDGER_OUT)


SETTLE_DAYS_LEDGER_SQL = f"""WITH {R.SETTLE_FROM_EMPTY}
SELECT settlement_id AS daily_settlement_id, {R.LEDGER_COLUMNS} FROM ledger"""


def resettle_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun every day over the earlier outputs; stores merged details and headers."""
    t, first, last = _setup(spark, tables_dir)
    return resettle_days(t, first, last, out_dir=new_work_dir(spark, "resettle_days")).headers


def resettle_days_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged detail ledger after rerunning every day."""
    t, first, last = _setup(spark, tables_dir)
    run = resettle_days(t, first, last, out_dir=new_work_dir(spark, "resettle_days"))
    return run.details.select("daily_settlement_detail_id", "daily_settlement_id", *LEDGER_OUT)


_RESETTLE = f"""{R.CONFIRMATION.strip()},{R.active_sellers('lines_now')},
all_headers AS (
  SELECT settlement_id, seller_id, settlement_date FROM daily_settlement
  UNION ALL
  SELECT {R.NEW_HEADER_ID}, seller_id, settlement_date FROM active a
  WHERE NOT EXISTS (SELECT 1 FROM daily_settlement h
                    WHERE h.seller_id = a.seller_id AND h.settlement_date = a.settlement_date)),
{R.sale_rows('lines_now')},{R.REFUND_ROWS},{R.booked('all_headers')},
old AS (
  SELECT d.*, h.seller_id, h.settlement_date FROM daily_settlement_detail d
  JOIN all_headers h ON h.settlement_id = d.daily_settlement_id),
merged AS (
  SELECT o.daily_settlement_detail_id, o.daily_settlement_id, o.order_product_id, o.settlement_status,
         o.product_id, o.order_id, o.seller_id, o.settlement_date,
         CASE WHEN n.settlement_id IS NULL THEN o.quantity ELSE n.quantity END AS quantity,
         CASE WHEN n.settlement_id IS NULL OR o.settlement_status = 'REFUNDED' THEN o.tax_type
              ELSE n.tax_type END AS tax_type,
         {", ".join(f"CASE WHEN n.settlement_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}"
                    for c in (*R.AMOUNTS, "settlement_amount"))}
  FROM old o LEFT JOIN ledger n
    ON n.settlement_id = o.daily_settlement_id AND n.order_product_id = o.order_product_id
   AND n.settlement_status = o.settlement_status
  UNION ALL
  SELECT {R.NEW_DETAIL_ID}, n.settlement_id, n.order_product_id, n.settlement_status, n.product_id,
         n.order_id, n.seller_id, n.settlement_date, n.quantity, n.tax_type,
         {", ".join(f"n.{c}" for c in (*R.AMOUNTS, "settlement_amount"))}
  FROM ledger n WHERE NOT EXISTS (
    SELECT 1 FROM old o WHERE n.settlement_id = o.daily_settlement_id
      AND n.order_product_id = o.order_product_id AND n.settlement_status = o.settlement_status))"""

RESETTLE_DAYS_LEDGER_SQL = f"""WITH {_RESETTLE}
SELECT daily_settlement_detail_id, daily_settlement_id, {R.LEDGER_COLUMNS} FROM merged"""

_RESETTLE_HEADERS = f"""{_RESETTLE},
sums AS (SELECT daily_settlement_id AS settlement_id,{R.ALL_MEASURES} FROM merged GROUP BY daily_settlement_id),
stored_or_new AS (
  SELECT {", ".join(HEADER_COLUMNS)} FROM daily_settlement
  UNION ALL
  SELECT {R.NEW_HEADER_ID}, seller_id, settlement_date, 0, 0, 0, 0,
         {", ".join("CAST(0 AS DECIMAL(15,2))" for _ in R.HEADER_MEASURES[4:])}
  FROM active a WHERE NOT EXISTS (SELECT 1 FROM daily_settlement h
                    WHERE h.seller_id = a.seller_id AND h.settlement_date = a.settlement_date)),
refreshed AS (
  SELECT h.settlement_id, h.seller_id, h.settlement_date,
         {", ".join(f"CASE WHEN s.settlement_id IS NULL THEN h.{m} ELSE s.{m} END AS {m}"
                    if m != "total_product_count" else f"h.{m}" for m in R.HEADER_MEASURES)}
  FROM stored_or_new h LEFT JOIN sums s ON s.settlement_id = h.settlement_id)"""

RESETTLE_DAYS_SQL = f"WITH {_RESETTLE_HEADERS} SELECT * FROM refreshed"


def settle_day_rerun_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header measures a rerun of every day would change: stored versus recomputed."""
    t, first, last = _setup(spark, tables_dir)
    recomputed = resettle_days(t, first, last, out_dir=None).headers
    return reports.rerun_diff(t["daily_settlement"], recomputed, first, last)


SETTLE_DAY_RERUN_DIFF_SQL = f"""WITH {_RESETTLE_HEADERS},
pairs AS (
  SELECT r.seller_id, r.settlement_date, {R.unpivot('h', 'stored')}, {R.unpivot('r', 'recomputed')}
  FROM refreshed r LEFT JOIN daily_settlement h
    ON h.seller_id = r.seller_id AND h.settlement_date = r.settlement_date)
SELECT seller_id, settlement_date, measure, stored, recomputed FROM pairs
WHERE stored IS DISTINCT FROM recomputed"""


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in and out of each stage per day of a settlement from empty outputs."""
    t, first, last = _setup(spark, tables_dir)
    return settle_days(t, first, last).stage_counts()


# --------------------------------------------------------------------------
# Status events


def _events(t: Tables) -> DataFrame:
    return t["lifecycle_event"]


def complete_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with delivery times set from delivery events."""
    t = Tables(spark, tables_dir)
    return lifecycle.complete_deliveries(t["order_product"], _events(t)).select(
        "order_product_id", "delivery_status", "delivery_completed_at", "purchase_confirmed_at")


_WINNERS_SQL = """
winners AS (
  SELECT upper(trim(kind)) AS kind, target_id, occurred_at FROM lifecycle_event
  WHERE upper(trim(kind)) IN ('DELIVERY_COMPLETED', 'CLAIM_COMPLETED', 'REFUND_PAID') AND target_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(kind)), target_id
                             ORDER BY received_at DESC NULLS LAST, event_id DESC) = 1)"""

COMPLETE_DELIVERIES_SQL = f"""WITH {_WINNERS_SQL.strip()}
SELECT l.order_product_id, l.delivery_status,
       CASE WHEN w.target_id IS NULL THEN l.delivery_completed_at ELSE w.occurred_at END AS delivery_completed_at,
       l.purchase_confirmed_at
FROM order_product l LEFT JOIN winners w ON w.kind = 'DELIVERY_COMPLETED' AND w.target_id = l.order_product_id"""


def complete_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims marked completed from claim-completion events."""
    t = Tables(spark, tables_dir)
    return lifecycle.complete_claims(t["claim"], _events(t)).select(
        "claim_id", "claim_type", "claim_status", "completed_at")


COMPLETE_CLAIMS_SQL = f"""WITH {_WINNERS_SQL.strip()}
SELECT c.claim_id, c.claim_type,
       CASE WHEN w.target_id IS NULL THEN c.claim_status ELSE 'COMPLETED' END AS claim_status,
       CASE WHEN w.target_id IS NULL THEN c.completed_at ELSE w.occurred_at END AS completed_at
FROM claim c LEFT JOIN winners w ON w.kind = 'CLAIM_COMPLETED' AND w.target_id = c.claim_id"""


def mark_refunded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund records with payment times set from payment events."""
    t = Tables(spark, tables_dir)
    return lifecycle.mark_refunded(t["claim_refund_history"], _events(t)).select(
        "claim_refund_history_id", "refund_at", "refund_settlement_amount")


MARK_REFUNDED_SQL = f"""WITH {_WINNERS_SQL.strip()}
SELECT h.claim_refund_history_id,
       CASE WHEN w.target_id IS NULL THEN h.refund_at ELSE w.occurred_at END AS refund_at,
       h.refund_settlement_amount
FROM claim_refund_history h
LEFT JOIN winners w ON w.kind = 'REFUND_PAID' AND w.target_id = h.claim_refund_history_id"""


# --------------------------------------------------------------------------
# Data quality


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary keys in the ten tables and repeated seller-day headers."""
    t = Tables(spark, tables_dir)
    found = [quality.check_unique(t[name], name) for name in quality.CHECKED_TABLES]
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out


def _unique_sql() -> str:
    from dayclose.schemas import KEYS

    parts = [f"SELECT '{n}' AS table_name, 'unique' AS rule, '{KEYS[n]}' AS column_name, "
             f"CAST({KEYS[n]} AS BIGINT) AS row_id FROM {n} WHERE {KEYS[n]} IN "
             f"(SELECT {KEYS[n]} FROM {n} GROUP BY {KEYS[n]} HAVING count(*) > 1)"
             for n in quality.CHECKED_TABLES]
    parts.append("SELECT 'daily_settlement', 'unique_seller_date', 'seller_id,settlement_date', settlement_id "
                 "FROM daily_settlement WHERE (seller_id, settlement_date) IN (SELECT seller_id, settlement_date "
                 "FROM daily_settlement GROUP BY seller_id, settlement_date HAVING count(*) > 1)")
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund records without a claim and details without a header."""
    t = Tables(spark, tables_dir)
    found = [quality.check_references(t[child], t[parent], child, fk, pk)
             for child, fk, parent, pk in quality.FOREIGN_KEYS]
    return found[0].unionByName(found[1])


CHECK_REFERENCES_SQL = """
SELECT 'claim_refund_history' AS table_name, 'reference' AS rule, 'claim_id' AS column_name,
       claim_refund_history_id AS row_id
FROM claim_refund_history h WHERE claim_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM claim c WHERE c.claim_id = h.claim_id)
UNION ALL
SELECT 'daily_settlement_detail', 'reference', 'daily_settlement_id', daily_settlement_detail_id
FROM daily_settlement_detail d WHERE daily_settlement_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily_settlement h WHERE h.settlement_id = d.daily_settlement_id)"""


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns and over-long strings across the ten tables."""
    t = Tables(spark, tables_dir)
    found = [quality.check_required(t[name], name) for name in quality.CHECKED_TABLES]
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out


def _required_sql() -> str:
    from dayclose.schemas import KEYS

    parts = []
    for n in quality.CHECKED_TABLES:
        key = KEYS[n]
        cols = quality.REQUIRED.get(n, [key])
        if key not in cols:
            cols = [key, *cols]
        for c in cols:
            parts.append(f"SELECT '{n}' AS table_name, 'required' AS rule, '{c}' AS column_name, "
                         f"CAST({key} AS BIGINT) AS row_id FROM {n} WHERE {c} IS NULL")
        for c, limit in quality.string_limits(n).items():
            parts.append(f"SELECT '{n}', 'too_long', '{c}', CAST({key} AS BIGINT) FROM {n} "
                         f"WHERE length({c}) > {limit}")
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_SQL = _required_sql()


def check_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enum values outside their allowed sets, compared exactly as stored."""
    from dayclose.schemas import ENUM_COLUMNS

    t = Tables(spark, tables_dir)
    found = [quality.check_enums(t[name], name) for name in ENUM_COLUMNS]
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out


def _enums_sql() -> str:
    from dayclose.schemas import ENUM_COLUMNS, KEYS

    parts = []
    for n, cols in ENUM_COLUMNS.items():
        for c, values in cols.items():
            allowed = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{n}' AS table_name, 'enum' AS rule, '{c}' AS column_name, "
                         f"CAST({KEYS[n]} AS BIGINT) AS row_id FROM {n} WHERE {c} NOT IN ({allowed})")
    return "\nUNION ALL\n".join(parts)


CHECK_ENUMS_SQL = _enums_sql()



# --------------------------------------------------------------------------
# Streams and ingest


def running_settlement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored details through the running-totals job and return its final state.

    The allowed lateness covers the stored headers' whole date span, so every
    detail counts whatever order the files arrive in.
    """
    from dayclose.streaming import running_totals

    t = Tables(spark, tables_dir)
    headers = t["daily_settlement"]
    first, last = span_of((headers, "settlement_date"))
    lateness = f"{(last - first).days + 2} days"
    out = new_work_dir(spark, "running_settlement_totals")
    return running_totals.run_to_end(spark, exact_glob(t.path("daily_settlement_detail")), headers, out,
                                     lateness)


RUNNING_SETTLEMENT_TOTALS_SQL = f"""WITH {R.STORED_LEDGER.strip()}
SELECT seller_id, settlement_date,{R.ALL_MEASURES}
FROM stored_ledger GROUP BY seller_id, settlement_date"""


def lifecycle_event_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the status events onto lines, claims and refund records; store the new tables."""
    from dayclose.streaming import lifecycle_events

    t = Tables(spark, tables_dir)
    tables = {name: t[name] for name in ("order_product", "claim", "claim_refund_history")}
    out = new_work_dir(spark, "lifecycle_event_apply")
    report, updated = lifecycle_events.run_to_end(spark, exact_glob(t.path("lifecycle_event")), tables, out)
    for name, df in updated.items():
        write_table(df, f"{out}/tables/{name}", partition_by=None)
    return report


LIFECYCLE_EVENT_APPLY_SQL = f"""WITH {_WINNERS_SQL.strip()}
SELECT w.kind, w.target_id, w.occurred_at AS applied_at, l.delivery_status AS status
FROM winners w JOIN order_product l ON w.kind = 'DELIVERY_COMPLETED' AND l.order_product_id = w.target_id
UNION ALL
SELECT w.kind, w.target_id, w.occurred_at, 'COMPLETED'
FROM winners w JOIN claim c ON w.kind = 'CLAIM_COMPLETED' AND c.claim_id = w.target_id
UNION ALL
SELECT w.kind, w.target_id, w.occurred_at, NULL
FROM winners w JOIN claim_refund_history h
  ON w.kind = 'REFUND_PAID' AND h.claim_refund_history_id = w.target_id"""


def ingest_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, validate and store the eight input tables; one summary row per table."""
    from dayclose.plans.ingest import ingest

    return ingest(spark, tables_dir, new_work_dir(spark, "ingest_inputs"))


def _ingest_sql() -> str:
    from dayclose.plans.ingest import INPUT_TABLES

    counts = "\n  UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS n FROM {n}" for n in INPUT_TABLES)
    checks = "\n  UNION ALL\n".join(f"SELECT * FROM ({sql})" for sql in (
        CHECK_UNIQUE_SQL, CHECK_REFERENCES_SQL, CHECK_REQUIRED_SQL, CHECK_ENUMS_SQL))
    return f"""WITH c AS ({counts}),
v AS (SELECT table_name, count(*) AS n FROM ({checks}) GROUP BY table_name)
SELECT c.table_name, c.n AS rows_read, c.n AS rows_written, coalesce(v.n, 0) AS violations
FROM c LEFT JOIN v ON v.table_name = c.table_name"""


INGEST_INPUTS_SQL = _ingest_sql()


STAGE_COUNTS_SQL = f"""WITH {R.SETTLE_FROM_EMPTY},
span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT CAST(delivery_completed_at AS DATE) AS d FROM order_product
    UNION ALL SELECT CAST(purchase_confirmed_at AS DATE) FROM order_product
    UNION ALL SELECT CAST(completed_at AS DATE) FROM claim
    UNION ALL SELECT settlement_date FROM daily_settlement)),
grid AS (
  SELECT CAST(g.day AS DATE) AS settlement_date, s.stage
  FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(day),
       (VALUES ('confirm'), ('headers'), ('sales'), ('refunds'), ('totals')) AS s(stage)),
tagged AS (
  SELECT settlement_date, 'confirm' AS stage, 1 AS i, 0 AS o FROM candidates
  UNION ALL SELECT settlement_date, 'confirm', 0, 1 FROM kept
  UNION ALL SELECT settlement_date, 'headers', 1, 0 FROM line_sellers
  UNION ALL SELECT settlement_date, 'headers', 0, 1 FROM active
  UNION ALL SELECT settlement_date, 'sales', 1, 0 FROM sale_lines
  UNION ALL SELECT settlement_date, 'sales', 0, 1 FROM sale_booked
  UNION ALL SELECT settlement_date, 'refunds', 1, 0 FROM refund_inputs
  UNION ALL SELECT settlement_date, 'refunds', 0, 1 FROM refund_booked
  UNION ALL SELECT settlement_date, 'totals', 1, 0 FROM ledger
  UNION ALL SELECT settlement_date, 'totals', 0, 1 FROM (SELECT DISTINCT settlement_id, settlement_date FROM ledger))
SELECT g.settlement_date, g.stage, CAST(coalesce(sum(t.i), 0) AS BIGINT) AS rows_in,
       CAST(coalesce(sum(t.o), 0) AS BIGINT) AS rows_out
FROM grid g LEFT JOIN tagged t ON t.settlement_date = g.settlement_date AND t.stage = g.stage
GROUP BY g.settlement_date, g.stage"""


def dropped_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a settlement from empty outputs confirms for sale but never pays, with the reason."""
    t, first, last = _setup(spark, tables_dir)
    _, _, confirmed = confirmed_lines(t, first, last)
    active = H.active_sellers(H.line_sellers(H.confirmed_for_header(confirmed, first, last), t["products"]))
    return reports.dropped_sales(sales.confirmed_for_sale(confirmed, first, last), t["order_product_snapshot"],
                                 t["shop_orders"], t["products"], t["seller"], active)


DROPPED_SALES_SQL = f"""WITH {R.CONFIRMATION.strip()},{R.active_sellers('lines_now')},
sale_lines AS (
  SELECT order_product_id, order_id, product_id, order_product_snapshot_id,
         CAST(purchase_confirmed_at AS DATE) AS settlement_date
  FROM lines_now WHERE delivery_status = 'DELIVERED' AND purchase_confirmed_at IS NOT NULL),
checked AS (
  SELECT sl.order_product_id, sl.settlement_date, p.seller_id,
         CASE WHEN s.order_product_snapshot_id IS NULL THEN 'missing snapshot'
              WHEN o.order_id IS NULL THEN 'missing order'
              WHEN p.product_id IS NULL THEN 'missing product'
              WHEN se.seller_id IS NULL THEN 'missing seller'
              WHEN a.seller_id IS NULL THEN 'no header' END AS reason
  FROM sale_lines sl
  LEFT JOIN order_product_snapshot s ON s.order_product_snapshot_id = sl.order_product_snapshot_id
  LEFT JOIN shop_orders o ON o.order_id = sl.order_id
  LEFT JOIN products p ON p.product_id = sl.product_id
  LEFT JOIN seller se ON se.seller_id = p.seller_id
  LEFT JOIN active a ON a.seller_id = p.seller_id AND a.settlement_date = sl.settlement_date)
SELECT * FROM checked WHERE reason IS NOT NULL"""


def refund_seller_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed refunds whose record names a seller other than the snapshot seller charged."""
    t, first, last = _setup(spark, tables_dir, CLAIMED)
    return reports.refund_seller_mismatch(_refund_inputs(t, first, last, keep_amounts=True),
                                          t["claim_refund_history"])


REFUND_SELLER_MISMATCH_SQL = f"""WITH {R.REFUND_ROWS.strip()}
SELECT r.claim_refund_history_id, r.settlement_date, r.seller_id AS charged_seller_id,
       h.seller_id AS record_seller_id, r.refund_settlement_amount
FROM refund_inputs r JOIN claim_refund_history h ON h.claim_refund_history_id = r.claim_refund_history_id
WHERE r.seller_id IS NOT NULL AND h.seller_id IS NOT NULL AND r.seller_id <> h.seller_id"""


def refund_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds dropped because their seller had no header that day, charged to the seller's next settled day."""
    t, first, last = _setup(spark, tables_dir, DELIVERED, CONFIRMED, CLAIMED)
    _, _, confirmed = confirmed_lines(t, first, last)
    active = H.active_sellers(H.line_sellers(H.confirmed_for_header(confirmed, first, last), t["products"]))
    return reports.refund_carryover(_refund_inputs(t, first, last, keep_amounts=True), active)


REFUND_CARRYOVER_SQL = f"""WITH {R.CONFIRMATION.strip()},{R.active_sellers('lines_now')},{R.REFUND_ROWS},
dropped AS (
  SELECT * FROM refund_inputs r
  WHERE r.seller_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM active a WHERE a.seller_id = r.seller_id AND a.settlement_date = r.settlement_date)
  QUALIFY row_number() OVER (PARTITION BY order_product_id, settlement_date ORDER BY claim_refund_history_id DESC) = 1)
SELECT claim_refund_history_id, order_product_id, seller_id, settlement_date AS refund_date,
       (SELECT min(a.settlement_date) FROM active a
        WHERE a.seller_id = d.seller_id AND a.settlement_date > d.settlement_date) AS charge_date,
       refund_settlement_amount, extra_delivery_amount
FROM dropped d"""


def refunds_beyond_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose refunds took more from a seller than their sale had paid, over a settlement from empty outputs."""
    t, first, last = _setup(spark, tables_dir, DELIVERED, CONFIRMED, CLAIMED)
    return reports.refunds_beyond_sale(settle_days(t, first, last).details)


REFUNDS_BEYOND_SALE_SQL = f"""WITH {R.SETTLE_FROM_EMPTY},
refunded AS (
  SELECT order_product_id, max(seller_id) AS seller_id, count(*) AS refunds, sum(coalesce(settlement_amount, 0)) AS refund_amount
  FROM ledger WHERE settlement_status = 'REFUNDED' GROUP BY order_product_id),
compared AS (
  SELECT r.order_product_id, r.seller_id, s.seller_id AS sale_seller_id, r.refunds, r.refund_amount,
         CASE WHEN s.seller_id = r.seller_id THEN s.settlement_amount ELSE 0 END AS sale_amount
  FROM refunded r LEFT JOIN ledger s ON s.order_product_id = r.order_product_id AND s.settlement_status = 'COMPLETED')
SELECT *, refund_amount - sale_amount AS excess FROM compared WHERE refund_amount > sale_amount"""


def claim_shipping_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extra delivery cost of settled refunds, billed per month to the party that each claim names as payer."""
    t, first, last = _setup(spark, tables_dir, DELIVERED, CONFIRMED, CLAIMED)
    _, _, confirmed = confirmed_lines(t, first, last)
    active = H.active_sellers(H.line_sellers(H.confirmed_for_header(confirmed, first, last), t["products"]))
    headers = active.withColumn("settlement_id", H.header_id())
    booked = refunds.latest_refund_per_line(refunds.attach_refund_header(_refund_inputs(t, first, last, keep_amounts=True), headers))
    return reports.claim_shipping_charges(booked, t["claim"])


CLAIM_SHIPPING_CHARGES_SQL = f"""WITH {R.CONFIRMATION.strip()},{R.active_sellers('lines_now')},{R.REFUND_ROWS},
booked AS (
  SELECT r.* FROM refund_inputs r JOIN active a ON a.seller_id = r.seller_id AND a.settlement_date = r.settlement_date
  QUALIFY row_number() OVER (PARTITION BY r.seller_id, r.settlement_date, r.order_product_id ORDER BY r.claim_refund_history_id DESC) = 1),
charges AS (
  SELECT CASE WHEN c.extra_fee_payer IN ('SELLER', 'PLATFORM', 'CUSTOMER') THEN c.extra_fee_payer END AS payer,
         CASE c.extra_fee_payer WHEN 'SELLER' THEN b.seller_id WHEN 'CUSTOMER' THEN c.customer_id END AS party_id,
         CAST(date_trunc('month', b.settlement_date) AS DATE) AS month, b.extra_delivery_amount
  FROM booked b JOIN claim c ON c.claim_id = b.claim_id WHERE b.extra_delivery_amount <> 0)
SELECT payer, party_id, month, count(*) AS refunds, sum(extra_delivery_amount) AS amount FROM charges GROUP BY ALL"""


def business_tax_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net sales, tax and commission per registered business and tax type, for tax returns."""
    t, first, last = _setup(spark, tables_dir, DELIVERED, CONFIRMED, CLAIMED)
    return reports.business_tax_report(settle_days(t, first, last).details, t["seller"])


BUSINESS_TAX_REPORT_SQL = f"""WITH {R.SETTLE_FROM_EMPTY},
signed AS (
  SELECT nullif(regexp_replace(s.business_no, '[^0-9]', '', 'g'), '') AS business_no,
         CAST(date_trunc('month', l.settlement_date) AS DATE) AS month, l.tax_type, l.seller_id,
         CASE l.settlement_status WHEN 'COMPLETED' THEN 1 ELSE -1 END AS sign, l.sales_amount, l.tax_amount, l.commission_amount
  FROM ledger l LEFT JOIN seller s ON s.seller_id = l.seller_id)
SELECT business_no, month, tax_type, count(DISTINCT seller_id) AS sellers, coalesce(sum(sign * sales_amount), 0) AS sales_amount,
       coalesce(sum(sign * tax_amount), 0) AS tax_amount, coalesce(sum(sign * commission_amount), 0) AS commission_amount
FROM signed GROUP BY business_no, month, tax_type"""


def refund_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a sale and its refunds, per month of sale, to choose how long payouts should be held back."""
    t, first, last = _setup(spark, tables_dir, DELIVERED, CONFIRMED, CLAIMED)
    return reports.refund_delay_profile(settle_days(t, first, last).details)


REFUND_DELAY_PROFILE_SQL = f"""WITH {R.SETTLE_FROM_EMPTY},
sold AS (SELECT *, CAST(date_trunc('month', settlement_date) AS DATE) AS sale_month FROM ledger WHERE settlement_status = 'COMPLETED'),
delays AS (
  SELECT s.sale_month, r.settlement_date - s.settlement_date AS days_after, count(*) AS refunds,
         coalesce(sum(r.settlement_amount), 0) AS refund_amount
  FROM ledger r JOIN sold s ON s.order_product_id = r.order_product_id WHERE r.settlement_status = 'REFUNDED' GROUP BY ALL),
exposed AS (
  SELECT *, coalesce((SELECT sum(l.refund_amount) FROM delays l
                      WHERE l.sale_month = d.sale_month AND l.days_after > d.days_after), 0) AS exposed_amount
  FROM delays d)
SELECT *, CAST(exposed_amount AS DOUBLE)
          / nullif((SELECT CAST(sum(s.settlement_amount) AS DOUBLE) FROM sold s WHERE s.sale_month = e.sale_month), 0) AS exposed_share
FROM exposed e"""


def moved_sale_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller, what it got for items another seller had sold and what it missed for its own."""
    t, first, last = _setup(spark, tables_dir, DELIVERED, CONFIRMED, CLAIMED)
    return reports.moved_sale_corrections(settle_days(t, first, last).details, t["order_product"], t["order_product_snapshot"], t["seller"])


MOVED_SALE_CORRECTIONS_SQL = f"""WITH {R.SETTLE_FROM_EMPTY},
moved AS (
  SELECT l.seller_id AS receiver, l.settlement_amount AS received, s.seller_id AS seller,
         round(s.sell_price * coalesce(s.quantity, 0) - s.point_used_amount - s.promotion_discount_amount - s.coupon_discount_amount
               - s.default_delivery_amount
               - (s.sell_price - s.supply_price) * coalesce(s.quantity, 0) * CAST(coalesce(o.commission_rate, 0) AS DECIMAL(9,6)) * 0.01
               - CASE s.tax_type WHEN 'TAXABLE' THEN s.sell_price * coalesce(s.quantity, 0) * 0.03 ELSE 0 END, 2) AS missed
  FROM ledger l JOIN order_product p ON p.order_product_id = l.order_product_id
  JOIN order_product_snapshot s ON s.order_product_snapshot_id = p.order_product_snapshot_id
  LEFT JOIN seller o ON o.seller_id = s.seller_id
  WHERE l.settlement_status = 'COMPLETED' AND s.seller_id <> l.seller_id),
sides AS (
  SELECT receiver AS seller_id, 1 AS r, received, 0 AS m, 0 AS missed FROM moved
  UNION ALL SELECT seller, 0, 0, 1, missed FROM moved)
SELECT seller_id, sum(r) AS received_lines, sum(received) AS received_amount, sum(m) AS missed_lines, sum(missed) AS missed_amount,
       sum(missed) - sum(received) AS correction
FROM sides GROUP BY seller_id"""


def ledger_reconciliation(spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Differences between the stored ledger and what the inputs justify, from the first to the last stored day by default."""
    t = Tables(spark, tables_dir)
    if first is None or last is None:
        stored = full_span(t, STORED)
        first, last = first or stored[0], last or stored[1]
    due = settle_days(t, first, last).details
    return reports.ledger_reconciliation(due, L.day_ledger(t["daily_settlement_detail"], t["daily_settlement"], first, last))


LEDGER_RECONCILIATION_SQL = f"""WITH {R.SETTLE_FROM_EMPTY},{R.STORED_LEDGER},
due AS (
  SELECT seller_id, settlement_date, order_product_id, settlement_status, coalesce(settlement_amount, 0) AS amount
  FROM ledger WHERE settlement_date BETWEEN (SELECT min(settlement_date) FROM daily_settlement) AND (SELECT max(settlement_date) FROM daily_settlement)),
booked AS (
  SELECT seller_id, settlement_date, order_product_id, settlement_status, sum(coalesce(settlement_amount, 0)) AS amount
  FROM stored_ledger GROUP BY ALL),
compared AS (
  SELECT coalesce(b.seller_id, d.seller_id) AS seller_id, coalesce(b.settlement_date, d.settlement_date) AS settlement_date,
         coalesce(b.order_product_id, d.order_product_id) AS order_product_id,
         coalesce(b.settlement_status, d.settlement_status) AS settlement_status,
         CASE WHEN b.amount IS NULL THEN 'MISSING' WHEN d.amount IS NULL THEN 'UNDUE' WHEN b.amount <> d.amount THEN 'AMOUNT' END AS finding,
         coalesce(b.amount, 0) AS booked_amount, coalesce(d.amount, 0) AS due_amount
  FROM booked b FULL JOIN due d ON b.seller_id = d.seller_id AND b.settlement_date = d.settlement_date
    AND b.order_product_id IS NOT DISTINCT FROM d.order_product_id AND b.settlement_status = d.settlement_status)
SELECT *, (due_amount - booked_amount) * CASE WHEN settlement_status = 'REFUNDED' THEN -1 ELSE 1 END AS correction
FROM compared WHERE finding IS NOT NULL"""


def midnight_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and refunds that daily runs book twice when each day also takes in the midnight after it."""
    t, first, last = _setup(spark, tables_dir, DELIVERED, CONFIRMED, CLAIMED)
    return reports.midnight_double_bookings(t["order_product"], t["claim"], t["claim_refund_history"], t["order_product_snapshot"],
                                            t["shop_orders"], t["products"], t["seller"], first, last)


MIDNIGHT_DOUBLE_BOOKINGS_SQL = f"""WITH {R.CONFIRMATION.strip()},
first_day AS (
  SELECT CAST(least((SELECT min(delivery_completed_at) FROM order_product), (SELECT min(purchase_confirmed_at) FROM order_product),
                    (SELECT min(completed_at) FROM claim)) AS DATE) AS d),
header_lines AS (
  SELECT product_id, CAST(purchase_confirmed_at AS DATE) AS settlement_date
  FROM order_product WHERE purchase_confirmed_at IS NOT NULL AND delivery_completed_at IS NOT NULL
  UNION ALL
  SELECT l.product_id, CASE WHEN l.delivery_completed_at = k.settlement_date AND k.settlement_date > (SELECT d FROM first_day)
                            THEN k.settlement_date - 1 ELSE k.settlement_date END
  FROM kept k JOIN order_product l ON l.order_product_id = k.order_product_id),
opened AS (
  SELECT DISTINCT p.seller_id, h.settlement_date FROM header_lines h JOIN products p ON p.product_id = h.product_id
  WHERE p.seller_id IS NOT NULL),
midnight_lines AS (SELECT * FROM order_product WHERE purchase_confirmed_at = CAST(purchase_confirmed_at AS DATE)),
{R.sale_rows('midnight_lines').strip()},{R.REFUND_ROWS},
refund_days AS (
  SELECT claim_refund_history_id, order_product_id, seller_id, refund_settlement_amount, settlement_date FROM refund_inputs
  UNION ALL
  SELECT r.claim_refund_history_id, r.order_product_id, r.seller_id, r.refund_settlement_amount, r.settlement_date - 1
  FROM refund_inputs r JOIN claim c ON c.claim_id = r.claim_id WHERE c.completed_at = r.settlement_date),
refunds_booked AS (
  SELECT d.* FROM refund_days d JOIN opened o ON o.seller_id = d.seller_id AND o.settlement_date = d.settlement_date
  QUALIFY row_number() OVER (PARTITION BY d.seller_id, d.settlement_date, d.order_product_id ORDER BY d.claim_refund_history_id DESC) = 1)
SELECT order_product_id, settlement_status, settlement_date AS second_date, settlement_date - 1 AS first_date,
       CAST(NULL AS BIGINT) AS claim_refund_history_id, seller_id, settlement_amount AS overpaid
FROM sale_rows s
WHERE EXISTS (SELECT 1 FROM opened o WHERE o.seller_id = s.seller_id AND o.settlement_date = s.settlement_date)
  AND EXISTS (SELECT 1 FROM opened o WHERE o.seller_id = s.seller_id AND o.settlement_date = s.settlement_date - 1)
UNION ALL
SELECT order_product_id, 'REFUNDED', max(settlement_date), min(settlement_date), claim_refund_history_id, seller_id,
       -coalesce(max(refund_settlement_amount), 0)
FROM refunds_booked GROUP BY order_product_id, claim_refund_history_id, seller_id HAVING count(*) = 2"""


def continuous_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the status events and settle again the days that they change; stores headers and details."""
    from dayclose.streaming import continuous_settlement as job

    t = Tables(spark, tables_dir)
    return job.run_to_end(spark, exact_glob(t.path("lifecycle_event")), t, new_work_dir(spark, "continuous_settlement")).drop("settlement_id")


CONTINUOUS_SETTLEMENT_SQL = f"""WITH {_WINNERS_SQL.strip().replace(
    "target_id IS NOT NULL", "target_id IS NOT NULL AND occurred_at IS NOT NULL AND received_at IS NOT NULL")},
order_product AS (
  SELECT l.* REPLACE (coalesce(w.occurred_at, l.delivery_completed_at) AS delivery_completed_at)
  FROM main.order_product l LEFT JOIN winners w ON w.kind = 'DELIVERY_COMPLETED' AND w.target_id = l.order_product_id),
claim AS (
  SELECT c.* REPLACE (coalesce(w.occurred_at, c.completed_at) AS completed_at,
                      CASE WHEN w.target_id IS NULL THEN c.claim_status ELSE 'COMPLETED' END AS claim_status)
  FROM main.claim c LEFT JOIN winners w ON w.kind = 'CLAIM_COMPLETED' AND w.target_id = c.claim_id),
settled AS ({SETTLE_DAYS_SQL})
SELECT * EXCLUDE (settlement_id) FROM settled"""
