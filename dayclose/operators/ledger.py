"""The settlement ledger (daily_settlement_detail): lookups, merges and paging.

Its logical key is (daily_settlement_id, order_product_id, settlement_status):
a line may appear once with each status under a header. Merges are joins on
that key: Parquet has no MERGE, so a merge returns the table's new state and
the caller stores it, replacing only the affected date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayclose.functions.days import DateLike, check_range, date_lit, ntz
from dayclose.numbering import number_rows
from dayclose.schemas import DETAIL_AMOUNTS, DETAIL_SCHEMA, LEDGER_COLUMNS

LEDGER_KEY = ["daily_settlement_id", "order_product_id", "settlement_status"]

# New detail keys come from the natural key: (days since 1970 + 1) × 10^14
# + 2 × line id + (1 for a refund, 0 otherwise).
DETAIL_ID_DAY_FACTOR = 10**14

DETAIL_COLUMNS = [f.name for f in DETAIL_SCHEMA.fields]


def combined_details(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sales and refunds as one ledger; nothing is netted."""
    cols = ["settlement_id", *LEDGER_COLUMNS]
    return sales.select(*cols).unionByName(refunds.select(*cols))


def day_ledger(details: DataFrame, headers: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Stored details of the range's headers, with the header's seller and date."""
    first, last = check_range(first, last)
    keys = (headers.where(F.col("settlement_date").between(date_lit(first), date_lit(last)))
                   .select(F.col("settlement_id").alias("daily_settlement_id"), "seller_id", "settlement_date"))
    detail_cols = [c for c in details.columns if c not in ("seller_id", "settlement_date")]
    return details.select(*detail_cols).join(keys, "daily_settlement_id", "inner")


def find_details(details: DataFrame, settlement_id: int, order_product_id: int, status: str) -> DataFrame:
    """Stored ledger rows with exactly this header, line and status."""
    return details.where((F.col("daily_settlement_id") == F.lit(settlement_id).cast("bigint"))
                         & (F.col("order_product_id") == F.lit(order_product_id).cast("bigint"))
                         & (F.col("settlement_status") == F.lit(status)))


def classify_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Label each incoming row 'update' when the stored ledger has its key, else 'insert'."""
    stored = existing.select(*LEDGER_KEY).distinct().withColumn("_stored", F.lit(True))
    return (incoming.join(stored, LEDGER_KEY, "left")
                    .withColumn("action", F.when(F.col("_stored"), F.lit("update")).otherwise(F.lit("insert")))
                    .drop("_stored"))


def detail_id():
    """Deterministic 64-bit key of a new detail; fails on a line id it cannot hold."""
    line = F.col("order_product_id")
    day = F.unix_date(F.col("settlement_date")).cast("bigint")
    is_refund = F.when(F.col("settlement_status") == "COMPLETED", F.lit(0)).otherwise(F.lit(1)).cast("bigint")
    key = (day + 1) * F.lit(DETAIL_ID_DAY_FACTOR) + line * 2 + is_refund
    ok = line.isNotNull() & (line >= 0) & (line < DETAIL_ID_DAY_FACTOR // 2) & (day >= 0)
    return F.when(ok, key).otherwise(F.raise_error(F.concat(
        F.lit("cannot derive a detail id for line "), F.coalesce(line.cast("string"), F.lit("NULL")))))


def upsert_details(existing: DataFrame, incoming: DataFrame, run_ts: dt.datetime,
                   keep_tax_type: bool | str = False) -> DataFrame:
    """Merge incoming ledger rows into the stored ledger; never delete.

    ``incoming`` carries ``settlement_id`` (its header) and the ledger columns.
    A match replaces quantity, the nine amounts and, unless ``keep_tax_type``
    (``True``, or ``"refunds"`` to keep it on REFUNDED rows only), the tax type; it keeps id, product, order and ``created_at`` and gets
    ``updated_at = run_ts``. Unmatched incoming rows are inserted with a new
    key and both audit times at ``run_ts``. Stored rows without a match stay
    exactly as they are. The full outer join is on the ledger key, so every
    row moves once and no row fans out.
    """
    inc = incoming.select(
        F.col("settlement_id").alias("daily_settlement_id"), "order_product_id", "settlement_status",
        "settlement_date", F.col("product_id").alias("_in_product_id"),
        F.col("order_id").alias("_in_order_id"), F.col("quantity").alias("_in_quantity"),
        F.col("tax_type").alias("_in_tax_type"),
        *[F.col(c).alias(f"_in_{c}") for c in DETAIL_AMOUNTS],
        F.lit(True).alias("_incoming"))
    old = existing.select(*DETAIL_COLUMNS).withColumn("_stored", F.lit(True))
    merged = old.join(inc, LEDGER_KEY, "full_outer")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    came = F.coalesce(F.col("_incoming"), F.lit(False))
    new_id = F.when(stored, F.col("daily_settlement_detail_id")).otherwise(detail_id())
    if keep_tax_type == "refunds":
        keep = F.col("settlement_status") == "REFUNDED"
    else:
        keep = F.lit(bool(keep_tax_type))
    tax_type = (F.when(stored & keep, F.col("tax_type"))
                 .when(came, F.col("_in_tax_type")).otherwise(F.col("tax_type")))
    return merged.select(
        new_id.alias("daily_settlement_detail_id"),
        "daily_settlement_id",
        F.when(stored, F.col("product_id")).otherwise(F.col("_in_product_id")).alias("product_id"),
        "order_product_id",
        F.when(stored, F.col("order_id")).otherwise(F.col("_in_order_id")).alias("order_id"),
        F.when(came, F.col("_in_quantity")).otherwise(F.col("quantity")).alias("quantity"),
        "settlement_status",
        tax_type.alias("tax_type"),
        *[F.when(came, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c) for c in DETAIL_AMOUNTS],
        "created_at", "updated_at",
        stored.alias("_was_stored"), came.alias("_was_incoming"),
    ).transform(lambda changes: stamp_audit(changes, run_ts))


def stamp_audit(changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Audit times after a merge: inserts get both times, updates a new ``updated_at``.

    ``changes`` carries the flags ``_was_stored`` and ``_was_incoming``; rows
    the merge did not touch keep both stored times, NULL included. An update
    is stamped even when no value changed.
    """
    stamp = ntz(run_ts)
    return changes.withColumns({
        "created_at": F.when(F.col("_was_stored"), F.col("created_at")).otherwise(stamp),
        "updated_at": F.when(F.col("_was_incoming"), stamp).otherwise(F.col("updated_at")),
    })


def upsert_sale_details(existing: DataFrame, incoming: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge priced sale rows: a match takes the new quantity, tax type and amounts."""
    return upsert_details(existing, incoming, run_ts, keep_tax_type=False)


def upsert_refund_details(existing: DataFrame, incoming: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge refund rows: a match takes the new quantity and amounts but keeps its tax type."""
    return upsert_details(existing, incoming, run_ts, keep_tax_type=True)


def settle_new_ids(merged: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Give inserted ledger rows ids no stored detail uses, or fail.

    ``merged`` is the output of :func:`upsert_details`. An inserted row keeps
    its natural-key id unless a stored detail already has it: the same day,
    line and status booked under another header (after the product changed
    owner between runs). Such a row takes a fallback id from a hash of its
    (header, line, status) in the negative range, which natural-key ids never
    use. Only inserted rows are probed, against stored ids in their own range
    and the negative one; a fallback that still clashes, or two inserted rows
    with one id, fail the run. ``merged`` is read several times, so it should
    be a stored frame.
    """
    key = "daily_settlement_detail_id"
    kept = merged.where(F.col("_was_stored"))
    inserted = merged.where(~F.col("_was_stored"))
    low, high = inserted.agg(F.min(key), F.max(key)).first()
    if low is None:
        return merged
    taken = stored_ids.select(F.col(key).alias("_taken")).where((F.col("_taken") < 0) | F.col("_taken").between(low, high))
    probe = inserted.join(taken, inserted[key] == taken["_taken"], "left")
    fallback = -F.pmod(F.xxhash64("daily_settlement_id", "order_product_id", "settlement_status"),
                       F.lit(2**62)) - 1
    resolved = (probe.withColumn("_fallback", F.col("_taken").isNotNull())
                     .withColumn(key, F.when(F.col("_fallback"), fallback).otherwise(F.col(key)))
                     .drop("_taken"))
    repeated = (resolved.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                        .select(F.col(key).alias("_bad")))
    clashing = (resolved.where(F.col("_fallback")).select(key)
                        .join(taken, F.col(key) == F.col("_taken"), "left_semi")
                        .select(F.col(key).alias("_bad")))
    bad = repeated.unionByName(clashing)
    checked = (resolved.join(bad, resolved[key] == bad["_bad"], "left")
                       .withColumn(key, F.when(F.col("_bad").isNull(), F.col(key)).otherwise(F.raise_error(
                           F.concat(F.lit("new detail id is not unique: "), F.col("_bad").cast("string")))))
                       .drop("_bad", "_fallback"))
    return kept.unionByName(checked)


def cascade_delete(children: DataFrame, parent_ids: DataFrame, parent_key: str) -> DataFrame:
    """Children whose parent is not being deleted; NULL or orphan parents stay."""
    doomed = parent_ids.select(F.col(parent_ids.columns[0]).alias(parent_key)).distinct()
    return children.join(doomed, parent_key, "left_anti")


def ordered_lines(lines: DataFrame, after_id: int | None = None, limit: int | None = None,
                  key: str = "order_product_id") -> DataFrame:
    """Lines by ascending id after a key, numbered 1, 2, ...; optionally the next ``limit``.

    A page (``limit``) is a top-k. All lines are numbered within ranges of ids
    that are stored in order (see :func:`dayclose.numbering.number_rows`).
    """
    ids = lines.select(key).where(F.col(key).isNotNull())
    if after_id is not None:
        ids = ids.where(F.col(key) > F.lit(after_id).cast("bigint"))
    if limit is not None:
        top = ids.orderBy(key).limit(int(limit))
        return top.select(key, F.row_number().over(Window.orderBy(key)).cast("bigint").alias("position"))
    return number_rows(ids, (key,), into="position").withColumn("position", (F.col("position") + 1).cast("bigint"))
