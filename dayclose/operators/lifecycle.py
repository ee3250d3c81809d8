"""Order-line and claim lifecycle: purchase confirmation and status events.

Confirmation: a line delivered on day d, with status exactly DELIVERED and no
confirmation yet, is confirmed unless a claim holds it. A line is held when it
has claims and none of them has a completion time (type and status ignored).
Claims are reduced to one flag per line with a partial (map-side) aggregate
before they meet the lines, so a line with many claims never fans out.

Events: each status event names a kind and a target id; per (kind, target) the
event received last wins, ties by larger event id. Winners are found with a
grouped max over (received_at, event_id, occurred_at), which combines
map-side and needs no sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclose.functions.days import DateLike, assign_days, end_of_day, ntz
from dayclose.schemas import EVENT_KINDS


def delivered_unconfirmed(lines: DataFrame, first: DateLike, last: DateLike,
                          include_next_midnight: bool = False) -> DataFrame:
    """Lines delivered on a day of the range, status DELIVERED, not yet confirmed."""
    candidates = lines.where((F.col("delivery_status") == "DELIVERED")
                             & F.col("purchase_confirmed_at").isNull())
    return assign_days(candidates, "delivery_completed_at", first, last, include_next_midnight)


def claim_holds(claims: DataFrame) -> DataFrame:
    """Per line with claims: how many claims, how many completed, how many withdrawn."""
    return (claims.where(F.col("order_product_id").isNotNull())
                  .groupBy("order_product_id")
                  .agg(F.count(F.lit(1)).alias("claims"),
                       F.count("completed_at").alias("completed"),
                       F.count_if(F.col("claim_status") == "WITHDRAW").alias("withdrawn")))


def held_line_ids(claims: DataFrame) -> DataFrame:
    """Lines that claims hold: at least one claim, none with a completion time."""
    return (claims.where(F.col("order_product_id").isNotNull())
                  .groupBy("order_product_id")
                  .agg(F.count("completed_at").alias("completed"))
                  .where(F.col("completed") == 0)
                  .select("order_product_id"))


def claim_gate(candidates: DataFrame, claims: DataFrame) -> DataFrame:
    """Candidates no claim holds (no claim, or at least one completed claim)."""
    return candidates.join(held_line_ids(claims), "order_product_id", "left_anti")


def held_lines(candidates: DataFrame, claims: DataFrame) -> DataFrame:
    """Candidates that claims hold, with their number of claims and withdrawn ones."""
    holds = claim_holds(claims).where(F.col("completed") == 0)
    return (candidates.join(holds, "order_product_id", "inner")
                      .select("order_product_id", "settlement_date",
                              F.col("claims").cast("bigint"), F.col("withdrawn").cast("bigint")))


def confirmation_stamp(confirmed_at: dt.datetime | None) -> Column:
    """The confirmation time: the given moment, else 23:59:59 of the settled day."""
    if confirmed_at is not None:
        return ntz(confirmed_at)
    return end_of_day(F.col("settlement_date"))


def newly_confirmed(lines: DataFrame, claims: DataFrame, first: DateLike, last: DateLike,
                    confirmed_at: dt.datetime | None = None,
                    include_next_midnight: bool = False) -> DataFrame:
    """(order_product_id, settlement_date, new_confirmed_at) of lines confirmed by a run."""
    kept = claim_gate(delivered_unconfirmed(lines, first, last, include_next_midnight)
                      .select("order_product_id", "settlement_date"), claims)
    return kept.withColumn("new_confirmed_at", confirmation_stamp(confirmed_at))


def confirm_purchases(lines: DataFrame, claims: DataFrame, first: DateLike, last: DateLike,
                      confirmed_at: dt.datetime | None = None,
                      include_next_midnight: bool = False) -> DataFrame:
    """The order-line table's new state after confirming the range's purchases.

    Only ``purchase_confirmed_at`` changes; ``updated_at`` and the delivery
    status are left alone. Rerunning changes nothing, since confirmed lines no
    longer qualify.
    """
    new = newly_confirmed(lines, claims, first, last, confirmed_at, include_next_midnight) \
        .select("order_product_id", "new_confirmed_at")
    return (lines.join(new, "order_product_id", "left")
                 .withColumn("purchase_confirmed_at",
                             F.coalesce(F.col("new_confirmed_at"), F.col("purchase_confirmed_at")))
                 .select(*lines.columns))


def normalize_kind(kind: Column) -> Column:
    return F.upper(F.trim(kind))


def known_events(events: DataFrame) -> DataFrame:
    """Events whose kind, trimmed and case-folded, is one of the known kinds."""
    return (events.withColumn("kind", normalize_kind(F.col("kind")))
                  .where(F.col("kind").isin(*EVENT_KINDS)))


def unknown_events(events: DataFrame) -> DataFrame:
    kind = normalize_kind(F.col("kind"))
    return events.where(kind.isNull() | ~kind.isin(*EVENT_KINDS))


def winning_events(events: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per (kind, target_id): the latest received event, ties by larger id.

    Exact copies of an event (same event_id) change nothing, since the rule is
    a maximum. Events without a received time lose to any with one.
    """
    known = known_events(events).where(F.col("target_id").isNotNull())
    if kind is not None:
        known = known.where(F.col("kind") == kind)
    best = F.max(F.struct(
        F.col("received_at").isNotNull().alias("has_received"),
        F.col("received_at"), F.col("event_id"), F.col("occurred_at")))
    return (known.groupBy("kind", "target_id").agg(best.alias("w"))
                 .select("kind", "target_id",
                         F.col("w.event_id").alias("event_id"),
                         F.col("w.occurred_at").alias("occurred_at"),
                         F.col("w.received_at").alias("received_at")))


def apply_events(table: DataFrame, key: str, winners: DataFrame, kind: str,
                 updates: dict[str, Column]) -> DataFrame:
    """Set ``updates`` on rows of ``table`` that a winning event of ``kind`` targets.

    ``winners`` has (kind, target_id, occurred_at); the update expressions may
    use the winning time as ``_occurred``. Events for missing rows change nothing.
    """
    hits = (winners.where(F.col("kind") == kind)
                   .select(F.col("target_id").alias(key), F.col("occurred_at").alias("_occurred"),
                           F.lit(True).alias("_hit")))
    joined = table.join(hits, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (joined.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in updates.items()})
                  .select(*table.columns))


def complete_deliveries(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Set delivery times of event targets; the delivery status stays as stored."""
    winners = winning_events(events, "DELIVERY_COMPLETED")
    return apply_events(lines, "order_product_id", winners, "DELIVERY_COMPLETED",
                  {"delivery_completed_at": F.col("_occurred")})


def complete_claims(claims: DataFrame, events: DataFrame) -> DataFrame:
    """Set completion time and status COMPLETED on claims named by events."""
    winners = winning_events(events, "CLAIM_COMPLETED")
    return apply_events(claims, "claim_id", winners, "CLAIM_COMPLETED",
                  {"completed_at": F.col("_occurred"), "claim_status": F.lit("COMPLETED")})


def mark_refunded(history: DataFrame, events: DataFrame) -> DataFrame:
    """Set the payment time of refund records named by events."""
    winners = winning_events(events, "REFUND_PAID")
    return apply_events(history, "claim_refund_history_id", winners, "REFUND_PAID",
                  {"refund_at": F.col("_occurred")})
