"""Reports a settlement team runs next to the job: earnings, losses, holds, drift.

All are aggregates or joins over the same operators the run uses, so they
state exactly what the run did or would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayclose.functions.days import DateLike, check_range, date_lit
from dayclose.functions.money import to_money
from dayclose.operators import headers as H
from dayclose.operators import lifecycle, refunds, sales, totals
from dayclose.schemas import HEADER_AMOUNTS, REFUND, SALE

# The measures a header's stored values are compared on (total_product_count
# is never netted).
COMPARED_MEASURES = ("total_order_count", "total_claim_count", "total_quantity", *HEADER_AMOUNTS)


def seller_daily_earnings(priced: DataFrame) -> DataFrame:
    """Per seller and day: lines, quantity and summed per-line rounded amounts."""
    return (priced.groupBy("seller_id", "settlement_date")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
                       *[F.sum(c).cast("decimal(25,2)").alias(c) for c in
                         ("sales_amount", "tax_amount", "commission_amount", "settlement_amount")]))


def dropped_refunds(inputs: DataFrame, active: DataFrame) -> DataFrame:
    """Refund records with no header for their seller that day, per seller and day.

    Records without a seller are grouped under a NULL seller. They are summed before the headers are
    looked up, so a busy seller's records combine before any exchange.
    """
    keys = ["seller_id", "settlement_date"]
    summed = inputs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("refund_settlement_amount").cast("decimal(29,2)").alias("refund_settlement_amount"))
    return summed.join(active.select(*keys), keys, "left_anti")


def claim_release_forecast(candidates: DataFrame, claims: DataFrame, snapshots: DataFrame, orders: DataFrame,
                           products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lines that open claims hold back, with the sale and payout each would settle if released now.

    ``candidates`` are lines delivered and unconfirmed. Amounts are those of a sale detail. A line that
    could not be priced (a missing snapshot, order, product or seller, a NULL price or deduction, or an
    unknown tax type) stays, with NULL seller and amounts. Refunds the claims may lead to are not deducted.
    """
    holds = lifecycle.claim_holds(claims).where(F.col("completed") == 0).select("order_product_id", "claims")
    held = candidates.select("order_product_id", "order_id", "product_id", "order_product_snapshot_id",
                             F.col("settlement_date").alias("delivery_date")).join(holds, "order_product_id")
    snap = snapshots.select("order_product_snapshot_id", "quantity", "tax_type", *sales.REQUIRED_AMOUNTS)
    inputs = (held.join(snap, "order_product_snapshot_id", "left")
                  .join(orders.select("order_id", F.lit(True).alias("_order")), "order_id", "left")
                  .join(sales.product_rates(products, sellers), "product_id", "left"))
    priceable = F.col("_order") & F.col("seller_id").isNotNull() & F.col("tax_type").isin("TAXABLE", "TAX_FREE")
    for column in sales.REQUIRED_AMOUNTS:
        priceable = priceable & F.col(column).isNotNull()
    sale, _, _, payout = sales.unrounded_amounts()
    return inputs.select("order_product_id", "delivery_date", F.col("claims").cast("bigint").alias("claims"),
                         F.when(priceable, F.col("seller_id")).alias("seller_id"),
                         F.when(priceable, to_money(sale)).alias("sales_amount"),
                         F.when(priceable, to_money(payout)).alias("settlement_amount"))


def moved_product_refunds(inputs: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Refunds charged to the snapshot seller while the product now has another owner."""
    owners = products.select("product_id", F.col("seller_id").alias("current_seller_id"))
    own = history.select("claim_refund_history_id", F.col("seller_id").alias("record_seller_id"))
    return (inputs.join(owners, "product_id", "inner")
                  .where(F.col("seller_id").isNotNull() & F.col("current_seller_id").isNotNull()
                         & (F.col("seller_id") != F.col("current_seller_id")))
                  .join(own, "claim_refund_history_id", "inner")
                  .select("claim_refund_history_id", "settlement_date",
                          F.col("seller_id").alias("refund_seller_id"), "current_seller_id",
                          "record_seller_id"))


def seller_payout_schedule(headers: DataFrame, delay_days: int = 1, first: DateLike | None = None,
                           last: DateLike | None = None) -> DataFrame:
    """Per seller and settled day, the amount paid ``delay_days`` later and the debt carried to the next day.

    A seller is paid the day's net amount less what earlier days left negative. The debt after a day is
    how far the running sum of net amounts lies below its highest value so far (at least 0), so no day
    has to wait for the one before. Balances start at the seller's first stored day; ``first`` and ``last``
    only choose which days are returned.
    """
    daily = headers.groupBy("seller_id", "settlement_date").agg(
        F.coalesce(F.sum("total_settlement_amount"), F.lit(0)).cast("decimal(25,2)").alias("net_amount"))
    so_far = Window.partitionBy("seller_id").orderBy("settlement_date")
    money = lambda column: column.cast("decimal(25,2)")
    summed = daily.withColumn("_sum", F.sum("net_amount").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    top = F.greatest(F.max("_sum").over(so_far.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    carried = summed.withColumn("carried_forward", money(F.col("_sum") - top))
    brought = carried.withColumn("brought_forward", F.coalesce(F.lag("carried_forward").over(so_far), money(F.lit(0))))
    rows = brought.select("seller_id", "settlement_date", F.date_add("settlement_date", delay_days).alias("payout_date"), "net_amount",
                          "brought_forward", money(F.greatest(F.col("brought_forward") + F.col("net_amount"), F.lit(0))).alias("payout_amount"),
                          "carried_forward")
    if first is not None:
        rows = rows.where(F.col("settlement_date") >= date_lit(first))
    return rows if last is None else rows.where(F.col("settlement_date") <= date_lit(last))


def seller_period_statement(headers: DataFrame, sellers: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Each seller's stored headers of the range, summed into one statement row."""
    first, last = check_range(first, last)
    chosen = headers.where(F.col("settlement_date").between(date_lit(first), date_lit(last)))
    summed = chosen.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.col("total_order_count").cast("bigint")).alias("orders"),
        F.sum(F.col("total_claim_count").cast("bigint")).alias("claims"),
        F.sum(F.col("total_quantity").cast("bigint")).alias("quantity"),
        *[F.sum(c).cast("decimal(25,2)").alias(c) for c in
          ("sales_amount", "commission_amount", "claim_shipping_fee", "total_settlement_amount")])
    names = sellers.select("seller_id", "seller_name")
    return summed.join(names, "seller_id", "left").select(
        "seller_id", "seller_name", "days", "orders", "claims", "quantity", "sales_amount",
        "commission_amount", "claim_shipping_fee", "total_settlement_amount")


def measure_differences(left: DataFrame, right: DataFrame, keys: list[str], left_name: str,
                        right_name: str, carry: list[str] | None = None) -> DataFrame:
    """One row per (key, measure) where the two sides' values differ.

    Both sides are joined once on the key and unpivoted with one ``explode``
    per row, so the comparison is a single narrow pass after the join.
    """
    carry = carry or []
    l = left.select(*keys, *carry, *[F.col(m).alias(f"_l_{m}") for m in COMPARED_MEASURES])
    r = right.select(*keys, *[F.col(m).alias(f"_r_{m}") for m in COMPARED_MEASURES])
    joined = l.join(r, keys, "full_outer")
    pairs = [F.struct(F.lit(m).alias("measure"),
                      F.col(f"_l_{m}").cast("decimal(20,2)").alias("a"),
                      F.col(f"_r_{m}").cast("decimal(20,2)").alias("b"))
             for m in COMPARED_MEASURES]
    rows = joined.select(*keys, *carry, F.explode(F.array(*pairs)).alias("_m"))
    differ: Column = ~F.col("_m.a").eqNullSafe(F.col("_m.b"))
    return rows.where(differ).select(*keys, *carry, F.col("_m.measure").alias("measure"),
                                     F.col("_m.a").alias(left_name), F.col("_m.b").alias(right_name))


def header_detail_drift(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Stored headers whose measures differ from the totals of their own stored details.

    A header without details is compared with zeros.
    """
    keyed = details.withColumnRenamed("daily_settlement_id", "settlement_id")
    summed = totals.aggregate(keyed, totals.all_measures(), ["settlement_id"])
    zero = {m: F.lit(0).cast("decimal(20,2)") for m in COMPARED_MEASURES}
    from_details = (headers.select("settlement_id").join(summed, "settlement_id", "left")
                           .select("settlement_id", *[F.coalesce(F.col(m).cast("decimal(20,2)"), zero[m]).alias(m)
                                                      for m in COMPARED_MEASURES]))
    diffs = measure_differences(headers, from_details, ["settlement_id"], "stored", "from_details",
                                carry=["seller_id", "settlement_date"])
    return diffs.where(F.col("seller_id").isNotNull() | F.col("stored").isNotNull()).select(
        "settlement_id", "seller_id", "settlement_date", "measure", "stored", "from_details",
        (F.col("stored") - F.col("from_details")).cast("decimal(21,2)").alias("difference"))


def rerun_diff(stored_headers: DataFrame, recomputed: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Per (seller, day, measure): stored versus recomputed header values that differ.

    New headers (no stored row) show a NULL stored value.
    """
    first, last = check_range(first, last)
    stored = stored_headers.where(F.col("settlement_date").between(date_lit(first), date_lit(last)))
    keys = ["seller_id", "settlement_date"]
    diffs = measure_differences(stored, recomputed, keys, "stored", "recomputed")
    return diffs.where(F.col("recomputed").isNotNull() | F.col("stored").isNotNull())


def active_for_range(lines: DataFrame, products: DataFrame, first, last) -> DataFrame:
    """active_sellers over lines as they stand (no confirmation step)."""
    return H.active_sellers(H.line_sellers(H.confirmed_for_header(lines, first, last), products))



def dropped_sales(sale_lines: DataFrame, snapshots: DataFrame, orders: DataFrame, products: DataFrame,
                  sellers: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines confirmed for sale that produce no sale detail, with the first reason.

    Reasons, in the order they are tested: missing snapshot, missing order,
    missing product, missing seller (the product has none, or it is not in
    the seller table), no header (the seller has no header that day). Each
    lookup is a left join on a unique key, so no line fans out.
    """
    snap = snapshots.select("order_product_snapshot_id", F.lit(True).alias("_snap"))
    ords = orders.select("order_id", F.lit(True).alias("_order"))
    prods = products.select("product_id", "seller_id", F.lit(True).alias("_product"))
    sells = sellers.select(F.col("seller_id").alias("_seller_id"), F.lit(True).alias("_seller"))
    hdrs = headers.select("seller_id", "settlement_date", F.lit(True).alias("_header"))
    lines = sale_lines.select("order_product_id", "order_product_snapshot_id", "order_id", "product_id",
                              "settlement_date")
    joined = (lines.join(snap, "order_product_snapshot_id", "left")
                   .join(ords, "order_id", "left")
                   .join(prods, "product_id", "left")
                   .join(sells, F.col("seller_id") == F.col("_seller_id"), "left")
                   .join(hdrs, ["seller_id", "settlement_date"], "left"))
    reason = (F.when(F.col("_snap").isNull(), F.lit("missing snapshot"))
               .when(F.col("_order").isNull(), F.lit("missing order"))
               .when(F.col("_product").isNull(), F.lit("missing product"))
               .when(F.col("_seller").isNull(), F.lit("missing seller"))
               .when(F.col("_header").isNull(), F.lit("no header")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select("order_product_id", "settlement_date", "seller_id", "reason"))


def refund_seller_mismatch(inputs: DataFrame, history: DataFrame) -> DataFrame:
    """Refund records that name a seller other than the snapshot seller they are charged to.

    ``inputs`` are refund inputs with record amounts; the record's own seller
    comes from ``history``. Both sellers must be known and differ.
    """
    own = history.select("claim_refund_history_id", F.col("seller_id").alias("record_seller_id"))
    return (inputs.join(own, "claim_refund_history_id", "inner")
                  .where(F.col("seller_id").isNotNull() & F.col("record_seller_id").isNotNull()
                         & (F.col("seller_id") != F.col("record_seller_id")))
                  .select("claim_refund_history_id", "settlement_date", F.col("seller_id").alias("charged_seller_id"),
                          "record_seller_id",
                          F.col("refund_settlement_amount").cast("decimal(19,2)").alias("refund_settlement_amount")))


def refund_carryover(inputs: DataFrame, active: DataFrame) -> DataFrame:
    """Refunds dropped for want of a header, each charged to its seller's next settled day.

    ``inputs`` are refund inputs with record amounts, ``active`` the seller-days with a header. Of several
    dropped records for one line and day the latest counts. Without a later header ``charge_date`` is NULL.
    The next header is looked up per seller and day, so no window holds more than one seller's days.
    """
    keys = ["seller_id", "settlement_date"]
    dropped = inputs.where(F.col("seller_id").isNotNull()).join(active.select(*keys), keys, "left_anti")
    amounts = ("refund_settlement_amount", "extra_delivery_amount")
    latest = (dropped.groupBy("order_product_id", *keys)
                     .agg(F.max(F.struct("claim_refund_history_id", *amounts)).alias("_latest"))
                     .select("order_product_id", *keys, "_latest.*"))
    days = active.select(*keys, F.col("settlement_date").alias("_header")).union(
        latest.select(*keys).distinct().withColumn("_header", F.lit(None).cast("date")))
    later = Window.partitionBy("seller_id").orderBy(F.desc("settlement_date"))
    charged = days.withColumn("charge_date", F.min("_header").over(later)).where(F.col("_header").isNull()).drop("_header")
    return latest.join(charged, keys).select(
        "claim_refund_history_id", "order_product_id", "seller_id", F.col("settlement_date").alias("refund_date"), "charge_date",
        *[F.col(c).cast("decimal(19,2)").alias(c) for c in amounts])


def refunds_beyond_sale(ledger: DataFrame) -> DataFrame:
    """Order lines whose refunds took more from a seller than the sale had paid that seller.

    A line that never settled as a sale, or settled for another seller, has a ``sale_amount`` of 0. All
    comes from one aggregate per line.
    """
    sold, refunded = F.col("settlement_status") == SALE, F.col("settlement_status") == REFUND
    amount = F.coalesce("settlement_amount", F.lit(0))
    lines = ledger.groupBy("order_product_id").agg(
        F.max(F.when(refunded, F.col("seller_id"))).alias("seller_id"), F.max(F.when(sold, F.col("seller_id"))).alias("sale_seller_id"),
        F.count_if(refunded).alias("refunds"), F.sum(F.when(refunded, amount)).cast("decimal(25,2)").alias("refund_amount"),
        F.sum(F.when(sold, amount)).alias("_paid"))
    paid = F.when(F.col("sale_seller_id") == F.col("seller_id"), F.col("_paid")).otherwise(0).cast("decimal(25,2)")
    return (lines.where(F.col("refunds") > 0).withColumn("sale_amount", paid).drop("_paid")
                 .withColumn("excess", (F.col("refund_amount") - F.col("sale_amount")).cast("decimal(26,2)"))
                 .where(F.col("excess") > 0))


def ledger_reconciliation(due: DataFrame, booked: DataFrame) -> DataFrame:
    """Where the stored ledger differs from what the inputs justify, and what the seller is still owed.

    Both are ledger rows with seller and date. They are added up per seller, day, line and status in one
    aggregate. A key that only one side has is ``MISSING`` (only due) or ``UNDUE`` (only booked), even with
    amount 0; ``AMOUNT`` is a differing amount. A line booked for the wrong day or seller gives one of each.
    """
    keys = ["seller_id", "settlement_date", "order_product_id", "settlement_status"]
    both = due.select(*keys, "settlement_amount", F.lit(True).alias("_due")).union(
        booked.select(*keys, "settlement_amount", F.lit(False).alias("_due")))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("settlement_amount"))), F.lit(0)).cast("decimal(25,2)")
    sums = both.groupBy(*keys).agg(F.bool_or("_due").alias("_is_due"), F.bool_and("_due").alias("_only_due"),
                                   total(~F.col("_due")).alias("booked_amount"), total(F.col("_due")).alias("due_amount"))
    finding = (F.when(F.col("_only_due"), "MISSING").when(~F.col("_is_due"), "UNDUE")
                .when(F.col("booked_amount") != F.col("due_amount"), "AMOUNT"))
    owed = F.col("due_amount") - F.col("booked_amount")
    return sums.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        *keys, "finding", "booked_amount", "due_amount",
        F.when(F.col("settlement_status") == REFUND, -owed).otherwise(owed).cast("decimal(26,2)").alias("correction"))


def _at_midnight(column: str) -> Column:
    return F.col(column) == F.col(column).cast("date").cast("timestamp_ntz")


def midnight_double_bookings(lines: DataFrame, claims: DataFrame, history: DataFrame, snapshots: DataFrame, orders: DataFrame,
                             products: DataFrame, sellers: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Sales and refunds booked on two days when every day also takes in the midnight after it.

    With ``include_next_midnight``, runs of single days over the range, in order, see a time of exactly
    midnight twice. A line delivered then is confirmed once, by the earlier day, which may open a header
    there. A sale or refund already timed so is booked under both days' headers, if there are both. All
    days are worked out at once: only midnight rows are looked at for a second day.
    """
    first, last = check_range(first, last)
    day, keys = F.col("settlement_date"), ["seller_id", "settlement_date"]
    new = lifecycle.claim_gate(lifecycle.delivered_unconfirmed(lines, first, last), claims)
    new = new.withColumn("settlement_date", F.when(_at_midnight("delivery_completed_at") & (day > date_lit(first)), F.date_sub(day, 1)).otherwise(day))
    columns = ["order_product_id", "product_id", "settlement_date"]
    confirmed = H.confirmed_for_header(lines, first, last).select(*columns).union(new.select(*columns))
    headers = H.active_sellers(H.line_sellers(confirmed, products)).withColumn("settlement_id", H.header_id())

    sale_lines = sales.confirmed_for_sale(lines.where(_at_midnight("purchase_confirmed_at")), first, last)
    priced = sales.price_sales(sales.sale_inputs(sale_lines, snapshots, orders, products, sellers))
    once = priced.select("order_product_id", "settlement_status", F.lit(None).cast("bigint").alias("claim_refund_history_id"), *keys, "settlement_amount")
    sale_rows = once.union(once.withColumn("settlement_date", F.date_sub(day, 1))).join(headers.select(*keys), keys)

    completed = refunds.completed_refunds(claims, first, last)
    seen = completed.union(completed.where(_at_midnight("completed_at")).withColumn("settlement_date", F.date_sub(day, 1)))
    inputs = refunds.refund_inputs(history, seen, lines, snapshots, keep_amounts=True)
    refund_rows = refunds.refund_rows(refunds.latest_refund_per_line(refunds.attach_refund_header(inputs, headers)))

    booked = sale_rows.unionByName(refund_rows.select(*sale_rows.columns))
    paid = F.coalesce(F.max("settlement_amount"), F.lit(0))
    return (booked.groupBy("order_product_id", "settlement_status", "claim_refund_history_id", "seller_id")
                  .agg(F.count(F.lit(1)).alias("_days"), F.max(day).alias("second_date"), F.min(day).alias("first_date"), paid.alias("_paid"))
                  .where(F.col("_days") == 2)
                  .select("order_product_id", "settlement_status", "second_date", "first_date", "claim_refund_history_id", "seller_id",
                          F.when(F.col("settlement_status") == REFUND, -F.col("_paid")).otherwise(F.col("_paid")).cast("decimal(19,2)").alias("overpaid")))


def _amount(value: Column) -> Column:
    """The sum of ``value``, NULL as 0."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(25,2)")


def _month(column: str) -> Column:
    return F.trunc(column, "month").cast("date")


def claim_shipping_charges(booked: DataFrame, claims: DataFrame) -> DataFrame:
    """The extra delivery cost of booked refunds, billed per month to the party that each claim names as payer.

    ``booked`` are the refund records that count, with seller and day. A claim without a valid payer leaves
    a charge to be clarified: payer and party are NULL.
    """
    payer = F.when(F.col("extra_fee_payer").isin("SELLER", "PLATFORM", "CUSTOMER"), F.col("extra_fee_payer"))
    party = F.when(F.col("payer") == "SELLER", F.col("seller_id")).when(F.col("payer") == "CUSTOMER", F.col("customer_id"))
    return (booked.where(F.col("extra_delivery_amount") != 0)
                  .join(claims.select("claim_id", "customer_id", payer.alias("payer")), "claim_id")
                  .groupBy("payer", party.alias("party_id"), _month("settlement_date").alias("month"))
                  .agg(F.count(F.lit(1)).alias("refunds"), _amount(F.col("extra_delivery_amount")).alias("amount")))


def business_tax_report(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Net sales, tax and commission per registered business, month and tax type.

    Accounts with the same digits in their business number are one business. The ledger is added up per
    account first, so only its sums meet the sellers.
    """
    amounts = ("sales_amount", "tax_amount", "commission_amount")
    sign = F.when(F.col("settlement_status") == REFUND, -1).when(F.col("settlement_status") == SALE, 1)
    keys = [_month("settlement_date").alias("month"), "tax_type"]
    accounts = ledger.groupBy("seller_id", *keys).agg(*[_amount(F.col(c) * sign).alias(c) for c in amounts])
    digits = F.regexp_replace("business_no", "[^0-9]", "")
    numbers = sellers.select("seller_id", F.when(digits != "", digits).alias("business_no"))
    return (accounts.join(numbers, "seller_id", "left").groupBy("business_no", "month", "tax_type")
                    .agg(F.count("seller_id").alias("sellers"), *[_amount(F.col(c)).alias(c) for c in amounts]))


def refund_delay_profile(ledger: DataFrame) -> DataFrame:
    """How many days after a sale its refunds are booked, per month of sale, and what a holding time would leave exposed.

    ``exposed_amount`` is refunded later than ``days_after`` days, ``exposed_share`` its part of the month's
    sale payouts. The window runs over one month's delays, not over refunds.
    """
    sold = ledger.where(F.col("settlement_status") == SALE).select(
        "order_product_id", _month("settlement_date").alias("sale_month"), F.col("settlement_date").alias("_sold"), "settlement_amount")
    refunded = ledger.where(F.col("settlement_status") == REFUND).select(
        "order_product_id", F.col("settlement_date").alias("_refunded"), F.col("settlement_amount").alias("_refund"))
    delays = (refunded.join(sold.drop("settlement_amount"), "order_product_id")
                      .groupBy("sale_month", F.datediff("_refunded", "_sold").alias("days_after"))
                      .agg(F.count(F.lit(1)).alias("refunds"), _amount(F.col("_refund")).alias("refund_amount")))
    later = Window.partitionBy("sale_month").orderBy(F.desc("days_after")).rowsBetween(Window.unboundedPreceding, -1)
    paid = sold.groupBy("sale_month").agg(_amount(F.col("settlement_amount")).cast("double").alias("_paid"))
    return (delays.withColumn("exposed_amount", F.coalesce(F.sum("refund_amount").over(later), F.lit(0)).cast("decimal(25,2)"))
                  .join(paid, "sale_month")
                  .withColumn("exposed_share", F.try_divide(F.col("exposed_amount").cast("double"), "_paid")).drop("_paid"))


def moved_sale_corrections(ledger: DataFrame, lines: DataFrame, snapshots: DataFrame, sellers: DataFrame) -> DataFrame:
    """What sellers got for items that another seller had sold, and what they missed, as products change owner.

    The seller who sold an item is the one of its snapshot; it would have been paid at its own commission
    rate. Each such sale gives one row to either seller, which are then added up.
    """
    sold = ledger.where(F.col("settlement_status") == SALE).select(
        "order_product_id", F.col("seller_id").alias("_receiver"), F.col("settlement_amount").alias("_received"))
    terms = snapshots.select("order_product_snapshot_id", "seller_id", "quantity", "tax_type", *sales.REQUIRED_AMOUNTS)
    moved = (sold.join(lines.select("order_product_id", "order_product_snapshot_id"), "order_product_id")
                 .join(terms, "order_product_snapshot_id")
                 .where(F.col("seller_id") != F.col("_receiver"))
                 .join(sellers.select("seller_id", "commission_rate"), "seller_id", "left"))
    *_, payout = sales.unrounded_amounts()
    side = lambda seller, received, missed: F.struct(F.col(seller).alias("seller_id"), received.alias("received"), missed.alias("missed"))
    nothing = F.lit(None).cast("decimal(15,2)")
    both = moved.select(F.explode(F.array(side("_receiver", F.col("_received"), nothing), side("seller_id", nothing, to_money(payout)))).alias("_side"))
    return (both.select("_side.*").groupBy("seller_id")
                .agg(F.count("received").alias("received_lines"), _amount(F.col("received")).alias("received_amount"),
                     F.count("missed").alias("missed_lines"), _amount(F.col("missed")).alias("missed_amount"))
                .withColumn("correction", (F.col("missed_amount") - F.col("received_amount")).cast("decimal(26,2)")))
