"""Shards of near-equal size by K-d tree partitioning of document metadata.

The corpus is split at the weighted median along its widest metadata dimension, each half again
along its own, until there are as many leaves as shards. Similar documents thus share shards,
and every shard gets the same number of bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents
from dayclose.numbering import number_rows
from dayclose.session import freeze

# A median is searched by narrowing its range to one of so many bins at a time.
BINS = 1024

# A cut may miss its share by this part of a shard.
TOLERANCE = 0.001

SCALE = 2**31 - 1

DIMENSIONS = ("n_chars", "source", "lang")


@dataclass
class Node:
    """A part of the corpus that becomes ``leaves`` shards, the first of them ``first``."""

    first: int
    leaves: int
    dim: int = 0
    low: int = 0
    high: int = 2**63 - 1
    below: int = 0
    wanted: float = 0.0
    done: bool = False
    width: int = 1  # of a bin in the search
    step: int = 0  # shards in the lower half


def positions(docs: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """Each dimension as a whole number from 0 to SCALE: numbers by value, texts by hash, nulls 0."""
    kinds = dict(docs.dtypes)
    numeric = [d for d in dimensions if kinds[d] not in ("string", "date", "timestamp", "boolean")]
    ends = docs.agg(F.count("*"), *[f(d).cast("double") for d in numeric for f in (F.min, F.max)]).first()[1:]
    scaled = {d: F.lit(0) if low is None or low == high else (F.col(d) - low) / (high - low) * SCALE
              for d, low, high in zip(numeric, ends[::2], ends[1::2])}
    return [F.coalesce(scaled.get(d, F.shiftrightunsigned(F.xxhash64(d), 33)).cast("long"), F.lit(0)) for d in dimensions]


def table(spark: SparkSession, nodes: list[Node], *fields: str) -> DataFrame:
    """The nodes as a small frame, one row each."""
    rows = F.array(*[F.struct(F.lit(n.first).alias("shard"), *[F.lit(getattr(n, f)).cast("long").alias(f"_{f}") for f in fields]) for n in nodes])
    return F.broadcast(spark.range(1).select(F.inline(rows)))


def find_cuts(placed: DataFrame, nodes: list[Node], bytes_per_shard: float) -> None:
    """Narrow each node's range until its upper end is the weighted median of its rows."""
    while open_nodes := [n for n in nodes if not n.done]:
        for n in open_nodes:
            n.width = max(1, ceil((n.high - n.low + 1) / BINS))
        key = F.get("keys", F.col("_dim").cast("int"))
        inside = placed.join(table(placed.sparkSession, open_nodes, "dim", "low", "high", "width"), "shard").where(key.between(F.col("_low"), F.col("_high")))
        sums = inside.groupBy("shard", F.floor((key - F.col("_low")) / F.col("_width")).cast("int").alias("bin")).agg(F.sum("size")).collect()
        for n in open_nodes:
            start, below = n.low, n.below
            for _, at, weight in sorted(row for row in sums if row[0] == n.first):
                n.low, n.high, n.below = start + at * n.width, start + (at + 1) * n.width - 1, below
                below += weight
                if below >= n.wanted:
                    break
            n.done = n.width == 1 or below - n.wanted <= TOLERANCE * bytes_per_shard or below == n.below
            if n.done and n.wanted - n.below < below - n.wanted:
                n.high = n.low - 1


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, id_col: str = "doc_id",
                    text_col: str = "text", dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Put each row into one of ``shards`` shards, or as many as ``target_bytes`` for each needs.

    Returns the id, ``size`` (UTF-8 bytes of the text and 1; a null text has none), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard in id order. Equal texts stay together
    unless a cut goes through them. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows of equal metadata are told apart by a hash of the text, copies of a text by one of the id.
    tie = F.shiftleft(F.pmod(F.xxhash64(text), F.lit(65536)), 16) + F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(65536))
    keys = F.array(*[F.shiftleft(p, 32) + tie for p in positions(docs, dimensions)])
    placed = freeze(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"), keys.alias("keys")), "shard-keys")
    total = placed.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, ceil(total / target_bytes))
    placed, nodes = placed.withColumn("shard", F.lit(0)), [Node(0, shards)]
    while split := [n for n in nodes if n.leaves > 1]:
        spread = [F.stddev_pop(F.shiftright(F.get("keys", F.lit(d)), 32)) for d in range(len(dimensions))]
        stats = {row[0]: row[1:] for row in placed.groupBy("shard").agg(F.sum("size"), *spread).collect()}
        cut = [Node(n.first, n.leaves, dim=max(range(len(dimensions)), key=lambda d: stats[n.first][1 + d] or 0),
                    wanted=stats[n.first][0] * (n.leaves // 2) / n.leaves) for n in split if n.first in stats]
        find_cuts(placed, cut, total / shards)
        for n in cut:
            n.step = n.leaves // 2
        if cut:
            cuts = table(placed.sparkSession, cut, "dim", "high", "step")
            over = F.get("keys", F.col("_dim").cast("int")) > F.col("_high")
            placed = placed.join(cuts, "shard", "left").select("id", "size", "text_crc32", "keys", (
                F.col("shard") + F.when(over, F.col("_step")).otherwise(0)).cast("int").alias("shard"))
        nodes = [part for n in nodes for part in ([n] if n.leaves == 1 else
                                                  [Node(n.first, n.leaves // 2), Node(n.first + n.leaves // 2, n.leaves - n.leaves // 2)])]
    return number_rows(placed.drop("keys"), ("id", "text_crc32"), ("shard",)).withColumnRenamed("id", id_col)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes."""
    return shard_documents(read_documents(spark, sf_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
