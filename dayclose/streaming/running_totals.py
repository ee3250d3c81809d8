"""Running seller-day totals over a stream of settlement details.

Each arriving detail is joined to its header (a static table) for seller and
day, deduplicated by detail id, and folded into per (seller, day) totals with
the same measure expressions as the batch netting, so the final state equals
the batch result over the same details.

Event time is the header's settlement day as a timestamp. The watermark bounds
both the deduplication state and the aggregation state: once the watermark
passes a day plus ``lateness``, its state is dropped and later rows for it are
ignored (corrections that late go through a rerun of the day instead).

Output goes through ``foreachBatch``: each micro-batch's updated totals are
written to their own ``batch_id=N`` folder with overwrite, so a batch replayed
after a restart rewrites the same folder instead of appending twice. The
current totals are the latest written row per key. Every ``COMPACT_EVERY``
batches these are written as one table, from which readers go on, so that
they read a bounded number of batches however long the stream has run.

Headers that arrive while the stream runs, possibly after their details, are
met by a stream of their own: ``start_matching`` joins both streams and
stores each detail with seller and day, which the totals then read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from dayclose.operators import totals
from dayclose.schemas import DETAIL_SCHEMA, HEADER_COLUMNS, HEADER_SCHEMA
from dayclose.sources.tables import is_complete

TOTAL_COLUMNS = ["seller_id", "settlement_date",
                 *[c for c in HEADER_COLUMNS if c not in ("settlement_id", "seller_id", "settlement_date")]]

# Details with the seller and day of their header, as a settlement run stores them.
KEYED_SCHEMA = StructType([*DETAIL_SCHEMA.fields, StructField("seller_id", LongType()), StructField("settlement_date", DateType())])

# Batches between two compactions.
COMPACT_EVERY = 50


def running_totals(details: DataFrame, headers: DataFrame | None, lateness: str = "2 days") -> DataFrame:
    """The streaming aggregate: per (seller, day) totals of the details seen so far.

    Details stored by a settlement run carry seller and day, so they need no ``headers`` and details of
    days that begin while the stream runs count too. Others take both from the headers there are
    when the stream starts.
    """
    keyed = details
    if headers is not None:
        keys = headers.select(F.col("settlement_id").alias("daily_settlement_id"), "seller_id", "settlement_date")
        keyed = details.join(keys, "daily_settlement_id", "inner")
    timed = keyed.withColumn("event_time", F.col("settlement_date").cast("timestamp"))
    unique = (timed.withWatermark("event_time", lateness)
                   .dropDuplicates(["daily_settlement_detail_id", "event_time"]))
    measures = totals.all_measures()
    return (unique.groupBy("seller_id", "settlement_date", "event_time")
                  .agg(*[col.alias(name) for name, col in measures.items()])
                  .select(*TOTAL_COLUMNS))


def start(spark: SparkSession, details_path: str, headers: DataFrame | None, out_dir: str,
          lateness: str = "2 days", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the job reading detail files from ``details_path``.

    Without ``headers`` the details are those a settlement run stores, partitioned by day.
    ``out_dir`` holds the checkpoint and the written totals; restarting with
    the same ``out_dir`` resumes from the checkpoint.
    """
    reader = spark.readStream.schema(DETAIL_SCHEMA if headers is not None else KEYED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(details_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").parquet(_batch(out_dir, batch_id)))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, out_dir, batch_id)

    writer = (running_totals(stream, headers, lateness).writeStream
              .outputMode("update")
              .option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/totals/batch_id={batch_id}"


def _compacted(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/compacted/batch_id={batch_id}"


def current_parts(spark: SparkSession, out_dir: str, before: int | None = None) -> list[str]:
    """The folders that hold the current totals: the last complete compaction and the batches after it.

    With ``before`` only what was written before that batch counts. Batches are numbered without gaps, so
    the last compaction is found by doubling steps and halving, without listing any folder.
    """
    def there(number: int) -> bool:
        last = number * COMPACT_EVERY - 1
        return (before is None or last < before) and is_complete(spark, _compacted(out_dir, last))

    low, high = 0, 1
    while there(high):
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if there(middle) else (low, middle)
    parts = [_compacted(out_dir, low * COMPACT_EVERY - 1)] if low else []
    batch_id = low * COMPACT_EVERY
    while (before is None or batch_id < before) and is_complete(spark, _batch(out_dir, batch_id)):
        parts.append(_batch(out_dir, batch_id))
        batch_id += 1
    return parts


def _latest(spark: SparkSession, parts: list[str]) -> DataFrame:
    """The last written row per (seller, day) in ``parts``, with its batch."""
    keys = ["seller_id", "settlement_date"]
    latest = F.max_by(F.struct(*[c for c in TOTAL_COLUMNS if c not in keys]), "batch_id")
    return (spark.read.parquet(*parts).groupBy(*keys).agg(latest.alias("_t"), F.max("batch_id").alias("batch_id"))
                 .select(*keys, "_t.*", "batch_id"))


def compact(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Write the totals as they stand after a batch as one table.

    It is made from the compaction before it and the batches since, which stay as they are. A batch that is
    repeated after a restart thus makes the same table again, and until that is complete readers use the one before.
    """
    parts = [*current_parts(spark, out_dir, before=batch_id), _batch(out_dir, batch_id)]
    _latest(spark, parts).write.mode("overwrite").parquet(_compacted(out_dir, batch_id))


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest written totals per (seller, day); no rows before the first batch."""
    parts = current_parts(spark, out_dir)
    if not parts:
        return spark.range(0).select(*[F.lit(None).cast(HEADER_SCHEMA[c].dataType).alias(c) for c in TOTAL_COLUMNS])
    return _latest(spark, parts).select(*TOTAL_COLUMNS)


def with_arriving_headers(details: DataFrame, headers: DataFrame, header_delay: str = "2 days", header_age: str = "60 days") -> DataFrame:
    """Each detail of one stream with the seller and day of its header from another, whichever comes first.

    A detail waits for a header created up to ``header_delay`` after it; a header is kept for details
    created up to ``header_age`` after it, as reruns add to old days. Both bounds let Spark drop what can
    no longer meet. Rows without a creation time count as created when they arrive.
    """
    created = F.coalesce(F.col("created_at").cast("timestamp"), F.current_timestamp())
    waiting = details.withColumn("_booked", created).withWatermark("_booked", header_delay)
    keys = (headers.select(F.col("settlement_id").alias("_header"), "seller_id", "settlement_date", created.alias("_opened"))
                   .withWatermark("_opened", header_delay))
    meet = (F.col("daily_settlement_id") == F.col("_header")) \
        & (F.col("_opened") <= F.col("_booked") + F.expr(f"INTERVAL {header_delay}")) \
        & (F.col("_opened") >= F.col("_booked") - F.expr(f"INTERVAL {header_age}"))
    return waiting.join(keys, meet).select(*KEYED_SCHEMA.names)


def start_matching(spark: SparkSession, details_path: str, headers_path: str, out_dir: str, header_delay: str = "2 days",
                   header_age: str = "60 days", available_now: bool = True) -> StreamingQuery:
    """Start storing arriving details with the seller and day of arriving headers in ``<out_dir>/details``.

    Totals of that folder need no headers: ``start(spark, f"{out_dir}/details", None, ...)``.
    """
    details = spark.readStream.schema(DETAIL_SCHEMA).parquet(details_path)
    headers = spark.readStream.schema(HEADER_SCHEMA).parquet(headers_path)
    writer = (with_arriving_headers(details, headers, header_delay, header_age).writeStream.format("parquet")
              .option("path", f"{out_dir}/details").option("checkpointLocation", f"{out_dir}/matching"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_to_end(spark: SparkSession, details_path: str, headers: DataFrame | None, out_dir: str,
               lateness: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every detail file available now, then return the current totals."""
    query = start(spark, details_path, headers, out_dir, lateness, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_totals(spark, out_dir)
