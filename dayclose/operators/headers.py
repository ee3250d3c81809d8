"""Settlement headers: one per seller and day.

A seller gets a header for day d when one of its products has a line confirmed
on d that has a delivery time (the status is not tested). The seller is the
product's current owner. Headers are small next to the lines (sellers × days),
and the per-seller counting uses a partial aggregate, so a seller owning a
large share of all lines never lands in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayclose.functions.days import DateLike, assign_days, check_range, date_lit
from dayclose.schemas import HEADER_AMOUNTS, HEADER_COLUMNS, HEADER_COUNTS

# New keys are built from the natural key, so a rerun gives the same ids and
# no shuffle or global counter is needed: (days since 1970 + 1) × 10^12 + seller.
HEADER_ID_DAY_FACTOR = 10**12


def confirmed_for_header(lines: DataFrame, first: DateLike, last: DateLike,
                         include_next_midnight: bool = False) -> DataFrame:
    """Lines confirmed on a day of the range that have a delivery time."""
    return assign_days(lines.where(F.col("delivery_completed_at").isNotNull()),
                       "purchase_confirmed_at", first, last, include_next_midnight)


def line_sellers(header_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The current seller of each line, through its product; lines without one drop."""
    owners = (products.where(F.col("seller_id").isNotNull())
                      .select("product_id", "seller_id"))
    return (header_lines.select("order_product_id", "product_id", "settlement_date")
                        .join(owners, "product_id", "inner")
                        .select("order_product_id", "seller_id", "settlement_date"))


def active_sellers(line_seller_rows: DataFrame) -> DataFrame:
    """Distinct (seller, day) with the number of lines that make it active."""
    return (line_seller_rows.groupBy("seller_id", "settlement_date")
                            .agg(F.count(F.lit(1)).alias("lines")))


def missing_headers(seller_days: DataFrame, headers: DataFrame) -> DataFrame:
    """Seller-days without a stored header."""
    stored = headers.select("seller_id", "settlement_date")
    return (seller_days.select("seller_id", "settlement_date")
                       .join(stored, ["seller_id", "settlement_date"], "left_anti"))


def zero_measures() -> list:
    zero = Decimal("0.00")
    return ([F.lit(0).cast("int").alias(c) for c in HEADER_COUNTS]
            + [F.lit(zero).cast("decimal(15,2)").alias(c) for c in HEADER_AMOUNTS])


def empty_headers(seller_days: DataFrame) -> DataFrame:
    """A header with every count and amount at zero per (seller, day)."""
    return seller_days.select("seller_id", "settlement_date", *zero_measures())


def header_id(seller_id: str = "seller_id", day: str = "settlement_date"):
    """Deterministic 64-bit key of a new header; fails on a seller id it cannot hold."""
    seller = F.col(seller_id)
    key = (F.unix_date(F.col(day)).cast("bigint") + 1) * F.lit(HEADER_ID_DAY_FACTOR) + seller
    ok = seller.isNotNull() & (seller >= 0) & (seller < HEADER_ID_DAY_FACTOR) & (F.unix_date(F.col(day)) >= 0)
    return F.when(ok, key).otherwise(F.raise_error(F.concat(
        F.lit("cannot derive a header id for seller "), F.coalesce(seller.cast("string"), F.lit("NULL")))))


def assign_header_ids(new_headers: DataFrame, stored: DataFrame) -> DataFrame:
    """Give new headers their keys and fail if one collides with a stored key.

    The collision check is a semi-join of the (small) new keys against stored
    keys; the id expression itself needs no shuffle.
    """
    with_ids = new_headers.withColumn("settlement_id", header_id())
    taken = stored.select(F.col("settlement_id").alias("_taken"))
    clash = with_ids.join(taken, with_ids["settlement_id"] == taken["_taken"], "left")
    return (clash.withColumn("settlement_id", F.when(
        F.col("_taken").isNull(), F.col("settlement_id")).otherwise(F.raise_error(F.concat(
            F.lit("new header id collides with stored id "), F.col("_taken").cast("string"))))).drop("_taken"))


def open_headers(stored: DataFrame, missing: DataFrame, run_ts) -> DataFrame:
    """Stored headers unchanged, plus zeroed headers with new keys for missing seller-days."""
    from dayclose.functions.days import ntz

    new = assign_header_ids(empty_headers(missing), stored)
    new = new.select(*HEADER_COLUMNS, ntz(run_ts).alias("created_at"), ntz(run_ts).alias("updated_at"))
    keep = stored.select(*HEADER_COLUMNS, "created_at", "updated_at")
    return keep.unionByName(new)


def find_settlements(headers: DataFrame, first: DateLike, last: DateLike,
                     seller_id: int | None = None) -> DataFrame:
    """Stored headers of the date range, optionally of one seller, as stored."""
    first, last = check_range(first, last)
    cond = F.col("settlement_date").between(date_lit(first), date_lit(last))
    if seller_id is not None:
        cond = cond & (F.col("seller_id") == F.lit(seller_id).cast("bigint"))
    return headers.where(cond)


def apply_totals(headers: DataFrame, totals: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Overwrite the eleven netted measures of headers in the range that have details.

    ``total_product_count`` is never set; headers without details and headers
    outside the range keep their stored values.
    """
    first, last = check_range(first, last)
    measures = [c for c in (*HEADER_COUNTS, *HEADER_AMOUNTS) if c != "total_product_count"]
    new = totals.select(F.col("settlement_id"), *[F.col(c).alias(f"_new_{c}") for c in measures],
                        F.lit(True).alias("_has_details"))
    in_range = F.col("settlement_date").between(date_lit(first), date_lit(last))
    joined = headers.join(new, "settlement_id", "left")
    take = in_range & F.coalesce(F.col("_has_details"), F.lit(False))
    return (joined.withColumns({c: F.when(take, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in measures})
                  .select(*headers.columns))
