"""The daily seller settlement as one Spark plan over a range of days.

The settlement day is a column, so a month settles in one plan with no loop
over dates. Per day d the run

1. confirms lines delivered on d that no claim holds (stamped d 23:59:59),
2. opens one header per seller with a line confirmed on d that has a
   delivery time,
3. prices lines confirmed on d with status DELIVERED as sale details,
4. books refunds completed on d as refund details on the snapshot seller's
   header (latest record per header and line), dropping those without one,
5. nets each header's details into its measures.

Day by day and all at once give the same result: a line is a confirmation
candidate only on its own delivery day and its stamp falls on that day.

Confirmed lines and headers feed several joins, so they are frozen to the
shared checkpoint folder once. Outputs are written partitioned by
``settlement_date``; a rerun replaces exactly the settled days' folders.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclose.functions.days import DateLike, check_range, date_lit, in_days, ntz
from dayclose.operators import headers as H
from dayclose.operators import ledger as L
from dayclose.operators import lifecycle, refunds, sales, totals
from dayclose.schemas import HEADER_COLUMNS, LEDGER_COLUMNS, REFUND, SALE
from dayclose.session import empty_frame, freeze
from dayclose.sources.confirmations import clear_confirmations, store_confirmations, stored_confirmations, with_confirmations
from dayclose.sources.tables import Tables, add_marker, exists, is_complete, read_table, reads_under, replace_days, write_partitioned, write_table

STAGES = ("confirm", "headers", "sales", "refunds", "totals")


@dataclass
class SettlementRun:
    """Everything one run produced, as lazily evaluated frames."""

    first: dt.date
    last: dt.date
    headers: DataFrame              # headers of the range with their totals
    details: DataFrame              # ledger of the range (ids, header, seller, date)
    lines: DataFrame                # the order-line table's new state
    stage_frames: dict[str, tuple[DataFrame, DataFrame]] = field(default_factory=dict)
    out_dir: str | None = None
    stored_counts: DataFrame | None = None

    def stage_counts(self) -> DataFrame:
        """Rows in and out of each stage per day; every day and stage appears. Stored runs read them back."""
        return stage_counts(self) if self.stored_counts is None else self.stored_counts


def _finish_replacement(tables: Tables, out_dir: str | None) -> Tables:
    """Complete the replacement of an order-line table in which an earlier run over this store stopped."""
    path, staged = f"{out_dir}/order_product", f"{out_dir}/{NEXT_LINES}"
    if not reads_under(tables, "order_product", out_dir and path) or not is_complete(tables.spark, staged) \
            or exists(tables.spark, f"{staged}/{REPLACED}"):
        return tables
    if is_complete(tables.spark, path):
        add_marker(tables.spark, f"{staged}/{REPLACED}")
        return tables
    write_table(tables.spark.read.parquet(staged), path, partition_by=None)
    add_marker(tables.spark, f"{staged}/{REPLACED}")
    return tables.override("order_product", read_table(tables.spark, path, "order_product"), path)


def _current_tables(tables: Tables, out_dir: str | None, line_writes: str) -> Tables:
    """The tables as earlier runs over this store left them."""
    tables = _finish_replacement(tables, out_dir)
    return with_confirmations(tables, out_dir) if out_dir and line_writes == "changes" else tables


def _one_day_stamp(first: dt.date, last: dt.date, confirmed_at: dt.datetime | None) -> None:
    if confirmed_at and first != last:
        raise ValueError("confirmed_at is one moment, so it can be given for a single day only")


def confirmed_lines(tables: Tables, first: dt.date, last: dt.date, confirmed_at: dt.datetime | None = None,
                    include_next_midnight: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(candidates, newly confirmed, lines confirmed in the range after confirmation), all stored."""
    lines = tables["order_product"]
    held = lifecycle.held_line_ids(tables["claim"]).withColumn("_held", F.lit(True))
    # The creation time rides along so a month-stored line table can tell which months change.
    candidates = freeze(lifecycle.delivered_unconfirmed(lines, first, last, include_next_midnight)
                        .join(held, "order_product_id", "left")
                        .select("order_product_id", "settlement_date", "created_at",
                                F.when(F.col("_held").isNull(), lifecycle.confirmation_stamp(confirmed_at)).alias("new_confirmed_at")),
                        "candidates")
    new = candidates.where(F.col("new_confirmed_at").isNotNull())
    # Only lines that can be confirmed in the range matter downstream: already
    # confirmed in it, or candidates. The OR reaches the Parquet scan.
    relevant = lines.where(in_days("purchase_confirmed_at", first, last, include_next_midnight)
                           | (in_days("delivery_completed_at", first, last, include_next_midnight)
                              & F.col("purchase_confirmed_at").isNull()))
    updated = (relevant.join(new.select("order_product_id", "new_confirmed_at"), "order_product_id", "left")
                       .withColumn("purchase_confirmed_at",
                                   F.coalesce("new_confirmed_at", "purchase_confirmed_at"))
                       .drop("new_confirmed_at")
                       .where(in_days("purchase_confirmed_at", first, last, include_next_midnight)))
    cols = ["order_product_id", "order_id", "product_id", "order_product_snapshot_id",
            "delivery_status", "purchase_confirmed_at", "delivery_completed_at"]
    return candidates, new, freeze(updated.select(*cols), "confirmed")


def _new_line_state(tables: Tables, new: DataFrame) -> DataFrame:
    lines = tables["order_product"]
    return (lines.join(new.select("order_product_id", "new_confirmed_at"), "order_product_id", "left")
                 .withColumn("purchase_confirmed_at", F.coalesce("new_confirmed_at", "purchase_confirmed_at"))
                 .select(*lines.columns))


def _priced_sales(tables: Tables, confirmed: DataFrame, first, last, include_next_midnight: bool) -> tuple[DataFrame, DataFrame]:
    sale_lines = sales.confirmed_for_sale(confirmed, first, last, include_next_midnight)
    priced = sales.price_sales(sales.sale_inputs(sale_lines, tables["order_product_snapshot"],
                                                 tables["shop_orders"], tables["products"], tables["seller"]))
    return sale_lines, priced


def _refund_inputs(tables: Tables, first, last, include_next_midnight: bool) -> DataFrame:
    """Refund records of the range with line, snapshot and amounts.

    They join the whole line and snapshot tables (a refund can be for any
    old order), so runs freeze them once for the ledger and the stage counts.
    The claims are frozen too: with their true size known, Spark filters the
    large tables by the claims' lines before it exchanges them.
    """
    claims = freeze(refunds.completed_refunds(tables["claim"], first, last, include_next_midnight)
                    .select("claim_id", "order_product_id", "settlement_date"), "refund_claims")
    return refunds.refund_inputs(tables["claim_refund_history"], claims,
                                 tables["order_product"], tables["order_product_snapshot"],
                                 keep_amounts=True)


# Tables a run reads besides the stored headers and details.
INPUT_TABLES = ("order_product", "order_product_snapshot", "shop_orders", "products", "seller", "claim",
                "claim_refund_history")


# Beside a line table that a run replaces while reading it: the complete new state, written first.
NEXT_LINES = "_order_product_next"

# In that copy once the replacement has ended: from then on it says nothing about the table, which others may replace too.
REPLACED = "_REPLACED"


def _staged_if_under(tables: Tables, name: str, df: DataFrame, folder: str | None) -> DataFrame:
    """``df`` (rows of table ``name``) itself, or a staged copy when this run will replace its files."""
    return freeze(df, "earlier") if reads_under(tables, name, folder) else df


def _store(df: DataFrame, path: str, tables: Tables, days: tuple[dt.date, dt.date] | None = None) -> None:
    """Store a run output by date, replacing the dates it holds or, with ``days``, the whole range.

    When the run reads an input table from the very folder it replaces (a
    rerun over its own outputs), the rows are staged in a separate folder
    first, so no file is replaced while it is still being read. Stored
    headers and details are staged at the start of a rerun instead.
    """
    if any(reads_under(tables, name, path) for name in INPUT_TABLES):
        df = freeze(df, "staged")
    if days:
        replace_days(df, path, *days)
    else:
        write_partitioned(df, path)


def _store_lines(lines: DataFrame, out_dir: str, tables: Tables) -> None:
    """Store the whole order-line table.

    A run that reads the table it replaces first writes the new state beside it, so a complete copy
    exists at any time; a rerun after a crash goes on from there.
    """
    path, staged = f"{out_dir}/order_product", f"{out_dir}/{NEXT_LINES}"
    if not reads_under(tables, "order_product", path):
        return write_table(lines, path, partition_by=None)
    write_table(lines, staged, partition_by=None)
    write_table(tables.spark.read.parquet(staged), path, partition_by=None)
    add_marker(tables.spark, f"{staged}/{REPLACED}")


def _stored_days(df: DataFrame, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of the range in the table where ``df`` was just stored, which has no file yet if no day had rows."""
    return df.sparkSession.read.schema(df.schema).parquet(path).where(F.col("settlement_date").between(date_lit(first), date_lit(last)))


def _with_detail_ids(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("daily_settlement_detail_id", L.detail_id())


def settle_days(tables: Tables, first: DateLike, last: DateLike, out_dir: str | None = None,
                confirmed_at: dt.datetime | None = None, run_ts: dt.datetime | None = None,
                line_writes: str = "table", include_next_midnight: bool = False) -> SettlementRun:
    """Settle every day of [first, last] from empty outputs.

    With ``out_dir`` the run stores ``daily_settlement`` and
    ``daily_settlement_detail`` (both partitioned by ``settlement_date``) and
    adds its ``_stage_counts`` (partitioned by ``run_id``) there, and the
    returned frames read the stored tables back. New confirmation times are
    stored as the whole new ``order_product`` table (``line_writes="table"``);
    as ``order_product`` partitioned by order month, of which a run over that
    store rewrites only the months with a new confirmation
    (``line_writes="months"``); or only as ``order_product_confirmations``
    partitioned by day, which later runs with the same setting merge with the
    lines they read (``line_writes="changes"``, see :func:`fold_confirmations`);
    or not at all (``line_writes="none"``).
    With ``include_next_midnight``, for a run of one day, times of exactly
    midnight after it count as that day's.
    """
    first, last = check_range(first, last, include_next_midnight)
    _one_day_stamp(first, last, confirmed_at)
    tables = _current_tables(tables, out_dir, line_writes)
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    candidates, new, confirmed = confirmed_lines(tables, first, last, confirmed_at, include_next_midnight)

    seller_lines = H.line_sellers(H.confirmed_for_header(confirmed, first, last, include_next_midnight), tables["products"])
    active = H.active_sellers(seller_lines)
    empty_stored = empty_frame(tables.spark, "settlement_id bigint")
    opened = freeze(H.assign_header_ids(H.empty_headers(active), empty_stored).select(*HEADER_COLUMNS))

    sale_lines, priced = _priced_sales(tables, confirmed, first, last, include_next_midnight)
    sale_rows = sales.attach_sale_header(priced, opened)
    refund_in = freeze(_refund_inputs(tables, first, last, include_next_midnight), "refund_inputs")
    refund_rows = refunds.refund_rows(refunds.latest_refund_per_line(
        refunds.attach_refund_header(refund_in, opened)))
    ledger = _with_detail_ids(L.combined_details(sale_rows, refund_rows)) \
        .withColumnRenamed("settlement_id", "daily_settlement_id")

    stamp = ntz(run_ts)
    detail_cols = ["daily_settlement_detail_id", "daily_settlement_id", *LEDGER_COLUMNS]
    ledger = ledger.select(*detail_cols, stamp.alias("created_at"), stamp.alias("updated_at"))
    lines_new = _new_line_state(tables, new)

    if out_dir:
        _store(ledger, f"{out_dir}/daily_settlement_detail", tables, (first, last))
        ledger = _stored_days(ledger, f"{out_dir}/daily_settlement_detail", first, last)
    else:
        ledger = freeze(ledger)

    summed = totals.settlement_totals(ledger.withColumnRenamed("daily_settlement_id", "settlement_id"))
    headers = _totalled_headers(opened, summed)
    headers = headers.select(*HEADER_COLUMNS, stamp.alias("created_at"), stamp.alias("updated_at"))
    if out_dir:
        _store(headers, f"{out_dir}/daily_settlement", tables, (first, last))
        headers = _stored_days(headers, f"{out_dir}/daily_settlement", first, last)

    run = SettlementRun(first, last, headers.select(*HEADER_COLUMNS), ledger, lines_new, out_dir=out_dir)
    run.stage_frames = {
        "confirm": (candidates, new),
        "headers": (seller_lines, opened),
        "sales": (sale_lines, ledger.where(F.col("settlement_status") == SALE)),
        "refunds": (refund_in, ledger.where(F.col("settlement_status") == REFUND)),
        "totals": (ledger, summed),
    }
    if out_dir:
        _finish(run, tables, new, lines_new, out_dir, line_writes, run_ts)
    return run


def _finish(run: SettlementRun, tables: Tables, new: DataFrame, lines_new: DataFrame, out_dir: str,
            line_writes: str, run_ts: dt.datetime) -> None:
    """Store stage counts, then the confirmations; the order-line table goes last
    because the run itself reads the table it replaces.

    Stage counts form a run log: each run adds one small file under
    ``_stage_counts/run_id=<run time>`` (one row per day and stage, so its size
    is bounded by the range), a repeated run with the same time replaces its
    own folder, and earlier runs' counts stay for comparison.
    """
    run_id = run_ts.strftime("%Y%m%dT%H%M%S")
    counts = run.stage_counts()
    write_table(counts.withColumn("run_id", F.lit(run_id)).repartition(1), f"{out_dir}/_stage_counts", "run_id")
    run.stored_counts = tables.spark.read.schema(counts.schema).parquet(f"{out_dir}/_stage_counts/run_id={run_id}")
    if line_writes == "none":
        return
    if line_writes == "changes":
        store_confirmations(new, out_dir, run.first, run.last)
        return
    if line_writes == "months":
        _store_line_months(tables, new, out_dir)
    elif line_writes == "table":
        _store_lines(lines_new, out_dir, tables)
    else:
        raise ValueError(f"line_writes must be 'table', 'months', 'changes' or 'none', not {line_writes!r}")
    run.lines = tables.spark.read.parquet(f"{out_dir}/order_product")


def _order_month() -> Column:
    """The first day of the month a line was created: the partition key of a month-stored line table."""
    return F.trunc(F.col("created_at"), "month").cast("date")


def _store_line_months(tables: Tables, new: DataFrame, out_dir: str) -> None:
    """Store the order-line table partitioned by ``order_month``, rewriting only months that change.

    A run that reads its lines from a table stored this way replaces just
    the months holding a newly confirmed line: lines delivered on the settled
    days were created shortly before, so a daily run touches a month or two
    of a table that grows for years. The touched months come from the
    confirmations themselves (which carry the line's creation time), and
    their short list joins the partition column, which lets the scan skip
    every other month. A run over any other line table writes every month
    once.
    """
    path = f"{out_dir}/order_product"
    lines = tables["order_product"]
    columns = [c for c in lines.columns if c != "order_month"]
    confirmations = new.select("order_product_id", "new_confirmed_at")
    if reads_under(tables, "order_product", path):
        # One row per touched month: at most one per month of the table's
        # history, so broadcasting it is safe, and a broadcast month list is
        # what lets dynamic partition pruning skip the other months' files.
        touched = F.broadcast(new.select(_order_month().alias("_month")).distinct())
        dated = lines.join(touched, F.col("order_month") == F.col("_month"), "left_semi")
        # Lines without a creation time share the NULL month, rewritten when one of them changes.
        null_touched = F.broadcast(touched.where(F.col("_month").isNull()).select(F.lit(True).alias("_null")))
        undated = (lines.where(F.col("order_month").isNull()).withColumn("_null", F.lit(True))
                        .join(null_touched, "_null", "left_semi").drop("_null"))
        lines = dated.unionByName(undated)
        replace = "partitions"
    else:
        lines = lines.withColumn("order_month", _order_month())
        replace = "all"
    state = (lines.join(confirmations, "order_product_id", "left")
                  .withColumn("purchase_confirmed_at", F.coalesce("new_confirmed_at", "purchase_confirmed_at"))
                  .select(*columns, "order_month"))
    if replace == "partitions":
        state = freeze(state, "staged")
    write_table(state.hint("rebalance", "order_month"), path, "order_month", replace=replace)


def fold_confirmations(tables: Tables, store: str) -> None:
    """Put the confirmations that ``store`` keeps as changes into its order-line table, to keep daily merges small.

    The table is ``<store>/order_product``, by order month: the first fold writes it from the lines of
    ``tables``, later ones rewrite only months with a confirmation. From then on runs must read their
    lines from there. A fold that stopped can be repeated, as the changes are cleared last.
    """
    kept = stored_confirmations(tables.spark, store)
    if kept is None:
        return
    _store_line_months(tables, freeze(kept.withColumnRenamed("purchase_confirmed_at", "new_confirmed_at"), "confirmations"), store)
    clear_confirmations(tables.spark, store)


def _totalled_headers(opened: DataFrame, summed: DataFrame) -> DataFrame:
    """Headers with their netted measures; headers without details stay all zero."""
    measures = [c for c in HEADER_COLUMNS if c not in ("settlement_id", "seller_id", "settlement_date")]
    new = summed.select("settlement_id", *[F.col(c).alias(f"_t_{c}") for c in measures])
    joined = opened.join(new, "settlement_id", "left")
    return joined.select("settlement_id", "seller_id", "settlement_date",
                         *[F.coalesce(F.col(f"_t_{c}"), F.col(c)).alias(c) for c in measures])


def resettle_days(tables: Tables, first: DateLike, last: DateLike, out_dir: str | None = None,
                  confirmed_at: dt.datetime | None = None, run_ts: dt.datetime | None = None,
                  line_writes: str = "table", include_next_midnight: bool = False) -> SettlementRun:
    """Rerun days over the earlier headers and details in ``tables``.

    Existing headers stay and missing ones are added; new sale and refund
    details merge into the earlier ledger by (header, line, status) and
    details no longer eligible stay; every header of a settled day that has
    details is re-totalled from its whole ledger, others keep their stored
    measures. Stored ids are kept. With ``out_dir`` the merged details and
    the headers are written there, replacing only the settled days'
    partitions, together with the new confirmations (see :func:`settle_days`).
    Rerunning the days of a run that stopped part-way repairs its outputs:
    header ids follow from seller and day, so details it already stored are
    matched to the re-opened headers.
    """
    first, last = check_range(first, last, include_next_midnight)
    _one_day_stamp(first, last, confirmed_at)
    tables = _current_tables(tables, out_dir, line_writes)
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    in_range = F.col("settlement_date").between(date_lit(first), date_lit(last))
    stored_headers = _staged_if_under(tables, "daily_settlement", tables["daily_settlement"], out_dir)
    stored_details = tables["daily_settlement_detail"]
    if "settlement_date" in stored_details.columns:
        # A stored ledger is partitioned by its header's date: read only the settled days.
        stored_details = stored_details.where(in_range)
    stored_details = _staged_if_under(tables, "daily_settlement_detail", stored_details, out_dir)
    candidates, new, confirmed = confirmed_lines(tables, first, last, confirmed_at, include_next_midnight)

    seller_lines = H.line_sellers(H.confirmed_for_header(confirmed, first, last, include_next_midnight), tables["products"])
    missing = H.missing_headers(H.active_sellers(seller_lines), stored_headers)
    all_headers = H.open_headers(stored_headers, missing, run_ts)
    range_headers = freeze(all_headers.where(in_range))

    sale_lines, priced = _priced_sales(tables, confirmed, first, last, include_next_midnight)
    sale_rows = sales.attach_sale_header(priced, range_headers)
    refund_in = freeze(_refund_inputs(tables, first, last, include_next_midnight), "refund_inputs")
    refund_rows = refunds.refund_rows(refunds.latest_refund_per_line(
        refunds.attach_refund_header(refund_in, range_headers)))
    incoming = L.combined_details(sale_rows, refund_rows)

    # Stored details match every header of the range, re-opened ones included: a
    # run that stopped after storing details but before its headers re-opens them
    # under the same ids, and its details keep their ids instead of being booked again.
    existing = L.day_ledger(stored_details, range_headers, first, last)
    stored_ids = _staged_if_under(tables, "daily_settlement_detail",
                                  tables["daily_settlement_detail"].select("daily_settlement_detail_id"), out_dir)
    changes = freeze(L.upsert_details(existing, incoming, run_ts, keep_tax_type="refunds"), "merged")
    merged = L.settle_new_ids(changes, stored_ids)
    keys = range_headers.select(F.col("settlement_id").alias("daily_settlement_id"), "seller_id",
                                "settlement_date")
    merged = merged.drop("_was_stored", "_was_incoming").join(keys, "daily_settlement_id", "inner")
    booked = changes.where(F.col("_was_incoming")).join(keys, "daily_settlement_id", "inner")
    detail_cols = ["daily_settlement_detail_id", "daily_settlement_id", *LEDGER_COLUMNS,
                   "created_at", "updated_at"]
    merged = merged.select(*detail_cols)
    lines_new = _new_line_state(tables, new)

    if out_dir:
        _store(merged, f"{out_dir}/daily_settlement_detail", tables)
        merged = _stored_days(merged, f"{out_dir}/daily_settlement_detail", first, last)
    else:
        merged = freeze(merged)

    summed = totals.settlement_totals(merged.withColumnRenamed("daily_settlement_id", "settlement_id"))
    refreshed = H.apply_totals(range_headers, summed, first, last)
    if out_dir:
        _store(refreshed, f"{out_dir}/daily_settlement", tables)
        refreshed = _stored_days(refreshed, f"{out_dir}/daily_settlement", first, last)

    run = SettlementRun(first, last, refreshed.select(*HEADER_COLUMNS), merged, lines_new, out_dir=out_dir)
    run.stage_frames = {
        "confirm": (candidates, new),
        "headers": (seller_lines, missing),
        "sales": (sale_lines, booked.where(F.col("settlement_status") == SALE)),
        "refunds": (refund_in, booked.where(F.col("settlement_status") == REFUND)),
        "totals": (merged, summed),
    }
    if out_dir:
        _finish(run, tables, new, lines_new, out_dir, line_writes, run_ts)
    return run


def stage_counts(run: SettlementRun) -> DataFrame:
    """Rows entering and leaving each stage per day, zeros where nothing ran.

    Every stage's input and output rows are reduced to (day, stage, side)
    tags and counted by a single aggregate, then laid over the full grid of
    days × stages (a small table: one row per day and stage).
    """
    spark = run.headers.sparkSession
    tagged = None
    for stage in STAGES:
        for side, frame in zip((True, False), run.stage_frames[stage]):
            part = frame.select("settlement_date", F.lit(stage).alias("stage"), F.lit(side).alias("is_in"))
            tagged = part if tagged is None else tagged.unionByName(part)
    measured = tagged.groupBy("settlement_date", "stage").agg(
        F.count_if(F.col("is_in")).alias("rows_in"), F.count_if(~F.col("is_in")).alias("rows_out"))
    days = spark.range(1).select(F.explode(F.sequence(date_lit(run.first), date_lit(run.last)))
                                 .alias("settlement_date"))
    grid = days.select("settlement_date", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    return (grid.join(measured, ["settlement_date", "stage"], "left")
                .select("settlement_date", "stage",
                        F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
                        F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out")))
