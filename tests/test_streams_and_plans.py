"""Streaming jobs over split inputs and restarts, paging, and plan shape."""

import os

from pyspark.sql import functions as F

from dayclose.operators import totals
from dayclose.operators.ledger import day_ledger, ordered_lines
from dayclose.plans.settle import settle_days
from dayclose.sources.tables import Tables
from dayclose.streaming import running_totals


def _split(df, path, parts):
    """Write ``df`` as ``parts`` files in ``path`` (one file per part)."""
    df.repartition(parts).write.mode("overwrite").parquet(path)
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_running_totals_equal_batch_totals_across_batches_restart_and_replay(spark, sf001, scratch):
    t = Tables(spark, sf001)
    details, headers = t["daily_settlement_detail"], t["daily_settlement"]
    landing = f"{scratch}/landing"
    _split(details, landing, 4)
    out = f"{scratch}/totals"
    got = running_totals.run_to_end(spark, landing, headers, out, lateness="60 days", max_files_per_trigger=1)
    ledger = day_ledger(details, headers, "2000-01-01", "2100-01-01").withColumnRenamed(
        "daily_settlement_id", "settlement_id")
    expected = totals.settlement_totals(ledger).drop("settlement_id")
    cols = running_totals.TOTAL_COLUMNS
    assert _rows(got, cols) == _rows(expected, cols)
    # Restart from the checkpoint with nothing new: unchanged.
    assert _rows(running_totals.run_to_end(spark, landing, headers, out, lateness="60 days"), cols) == \
        _rows(expected, cols)
    # A replayed file of details already counted changes nothing.
    details.limit(50).write.mode("overwrite").parquet(f"{scratch}/replay")
    for name in os.listdir(f"{scratch}/replay"):
        if name.endswith(".parquet"):
            os.replace(f"{scratch}/replay/{name}", f"{landing}/replayed-{name}")
    assert _rows(running_totals.run_to_end(spark, landing, headers, out, lateness="60 days"), cols) == \
        _rows(expected, cols)


def test_pages_cover_every_line_once(spark, sf001):
    lines = Tables(spark, sf001)["order_product"]
    seen, after = [], None
    while True:
        page = [r["order_product_id"] for r in ordered_lines(lines, after_id=after, limit=300)
                .orderBy("position").collect()]
        if not page:
            break
        seen += page
        after = page[-1]
    everything = [r[0] for r in lines.select("order_product_id").collect()]
    assert seen == sorted(everything)
    numbered = ordered_lines(lines).orderBy("position").collect()
    assert [r["position"] for r in numbered] == list(range(1, len(everything) + 1))
    assert [r["order_product_id"] for r in numbered] == sorted(everything)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_plan_stays_in_the_jvm_and_pushes_day_filters(spark, sf001):
    run = settle_days(Tables(spark, sf001), "2025-02-01", "2025-02-28")
    plan = _plan(run.details) + _plan(run.headers)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    claims_scan = _plan(Tables(spark, sf001)["claim"].where(F.col("completed_at") >= F.lit("2025-02-01").cast(
        "timestamp_ntz")))
    assert "PushedFilters: [IsNotNull(completed_at), GreaterThanOrEqual(completed_at" in claims_scan


def test_large_fact_scans_are_pruned_by_the_day_lines_at_cluster_scale(spark, sf001):
    # Cluster-sized settings: no broadcast, and every scan counts as large enough
    # for a runtime bloom filter. The day's lines then filter the snapshot,
    # order and product scans before their shuffles, so a daily run does not
    # shuffle whole fact tables to meet one day of lines.
    from dayclose.operators import sales

    t = Tables(spark, sf001)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1KB"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        day_lines = sales.confirmed_for_sale(t["order_product"], "2025-02-01", "2025-02-01")
        inputs = sales.sale_inputs(day_lines, t["order_product_snapshot"], t["shop_orders"],
                                   t["products"], t["seller"])
        plan = inputs._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    pruned = [line for line in plan.splitlines() if "might_contain" in line]
    assert any("order_product_snapshot_id" in line for line in pruned)
    assert any("order_id" in line for line in pruned)


def test_refund_collapse_combines_before_its_shuffle_and_empty_frames_stay_in_the_jvm(spark, sf001):
    from dayclose.operators import refunds
    from dayclose.session import empty_frame

    t = Tables(spark, sf001)
    inputs = refunds.refund_inputs(t["claim_refund_history"],
                                   refunds.completed_refunds(t["claim"], "2025-01-01", "2025-12-31"),
                                   t["order_product"], t["order_product_snapshot"], keep_amounts=True)
    attached = refunds.attach_refund_header(inputs, t["daily_settlement"])
    plan = refunds.latest_refund_per_line(attached)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "partial_max" in plan
    empty = empty_frame(spark, "settlement_id bigint, note string")
    assert empty.columns == ["settlement_id", "note"] and empty.count() == 0
    assert "Python" not in empty._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    cols = ["seller_id", "settlement_date", "total_order_count", "total_quantity", "total_settlement_amount"]
    outs = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            outs.append(_rows(settle_days(Tables(spark, sf001), "2025-01-01", "2025-04-30").headers, cols))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[1] and len(outs[0]) > 0


def test_rows_later_than_the_allowed_lateness_are_dropped(spark, sf001, scratch):
    t = Tables(spark, sf001)
    headers = t["daily_settlement"]
    details = t["daily_settlement_detail"].join(
        headers.select(F.col("settlement_id").alias("daily_settlement_id"), "settlement_date"), "daily_settlement_id")
    last_day = details.agg(F.max("settlement_date")).first()[0]
    landing = f"{scratch}/late"
    cols = [c for c in t["daily_settlement_detail"].columns]
    details.where(F.col("settlement_date") == last_day).select(*cols).coalesce(1) \
        .write.mode("overwrite").parquet(f"{landing}/a")
    details.where(F.datediff(F.lit(last_day), F.col("settlement_date")) > 5).select(*cols).coalesce(1) \
        .write.mode("overwrite").parquet(f"{landing}/b")
    out = f"{scratch}/late-out"
    first = running_totals.run_to_end(spark, f"{landing}/a", headers, out, lateness="2 days")
    assert first.count() > 0
    # The second folder arrives in a later stream batch through the same checkpoint.
    for name in os.listdir(f"{landing}/b"):
        if name.endswith(".parquet"):
            os.replace(f"{landing}/b/{name}", f"{landing}/a/late-{name}")
    after = running_totals.run_to_end(spark, f"{landing}/a", headers, out, lateness="2 days")
    assert after.where(F.col("settlement_date") < last_day).count() == 0
