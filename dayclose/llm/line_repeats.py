"""Drop lines that many documents share, but for one of them.

Lines are compared by two hashes. Their rows are put in ranges of hashes, each sorted by document and
position, so that the first occurrence of a line comes first in its stream. Documents don't travel:
what comes back for each is a bitmap that says which lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclose.llm.frames import SPACES, lower_ascii, read_documents, with_key
from dayclose.session import freeze

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5

LINE = ["hash", "check"]
ROW = ["_id", "_text_hash"]

# Lines that are frequent in a sample of this size are counted apart, so that no task gets all their rows.
SAMPLED = 200_000
FREQUENT = 50


def lines_of(text: Column) -> Column:
    """The lines of a text, always one at least."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(keyed: DataFrame, least_chars: int) -> DataFrame:
    """(_id, _text_hash, line, hash, check) of each line long enough to be compared; ``line`` counts from 0."""
    lines = keyed.select(*ROW, F.posexplode(lines_of(F.col("text"))).alias("line", "content"))
    keys = lines.select(*ROW, "line", lower_ascii(F.btrim("content", F.lit(SPACES))).alias("key")).where(F.length("key") >= least_chars)
    return keys.select(*ROW, "line", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))


def repeats_of_frequent(rows: DataFrame, frequent: DataFrame, least_documents: int) -> DataFrame:
    """Lines to drop among the frequent ones, of which there are at most ``SAMPLED / FREQUENT``: small enough to broadcast."""
    own = rows.join(F.broadcast(frequent), LINE)
    last = own.groupBy(*LINE).agg(F.max("_id").alias("last"), F.count_distinct("_id").alias("documents"))
    return own.join(F.broadcast(last.where(F.col("documents") >= least_documents)), LINE).where("_id < last").select(*ROW, "line")


def repeats_of_others(rows: DataFrame, frequent: DataFrame, least_documents: int) -> DataFrame:
    """Lines to drop among all others, read in order of hash, document and position."""
    same = Window.partitionBy(*LINE)
    ordered = rows.join(F.broadcast(frequent), LINE, "left_anti").repartitionByRange(*LINE)
    ranked = ordered.withColumn("rank", F.dense_rank().over(same.orderBy(F.col("_id").desc())))
    return ranked.withColumn("documents", F.max("rank").over(same)).where(
        (F.col("rank") > 1) & (F.col("documents") >= least_documents)).select(*ROW, "line")


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """For each row that loses lines ``_keep``: 64 lines a number, lowest bit first, up to the last number with a dropped line."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line") % 64)
    numbers = dropped.groupBy(*ROW, F.floor(F.col("line") / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    listed = numbers.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("numbers"))
    gap = lambda x, i: x["at"] - F.coalesce(F.get(F.col("numbers"), i - 1)["at"], F.lit(-1)) - 1
    filled = F.transform("numbers", lambda x, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap(x, i)), F.array(F.bitwise_not(x["bits"]))))
    return listed.select(*ROW, F.flatten(filled).alias("_keep"))


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines that stay, for each document that loses any: ``_id``, ``_text_hash`` (see ``with_key``) and ``_keep``.

    Lines are equal if they are so without white space at both ends and with A-Z in lower case. One of at least
    ``least_chars`` characters in at least ``least_documents`` documents stays only in the one with the largest
    id, there as often as it occurs. Rows of one id are one document; a null id is the smallest.
    """
    rows = freeze(long_lines(with_key(docs.select("doc_id", "text")), least_chars), "lines")
    share = min(1.0, SAMPLED / max(1, rows.count()))
    frequent = freeze(rows.sample(share, seed=1).groupBy(*LINE).count().where(F.col("count") >= FREQUENT).select(*LINE), "frequent-lines")
    return keep_bitmaps(repeats_of_frequent(rows, frequent, least_documents).union(repeats_of_others(rows, frequent, least_documents)))


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``_lines`` and ``_kept``, the lines of each text before and after dropping. A null text has one empty line."""
    joined = with_key(docs).join(bitmaps, ROW, "left").withColumn("_lines", lines_of(F.col("text")))
    stays = lambda i: F.coalesce(F.getbit(F.get("_keep", F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))
    kept = F.when(F.col("_keep").isNull(), F.col("_lines")).otherwise(F.filter("_lines", lambda line, i: stays(i)))
    return joined.withColumn("_kept", kept)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; all other columns, and texts that lose none, stay as they were."""
    text = F.when(F.size("_kept") < F.size("_lines"), F.array_join("_kept", "\n")).otherwise(F.col("text"))
    return with_kept_lines(docs, repeated_lines(docs)).withColumn("text", text).select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop repeated lines from all documents, count them and digest what stays."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    lines, kept = F.size("_lines").cast("long"), F.size("_kept").cast("long")
    return with_kept_lines(docs, repeated_lines(docs)).select(
        "doc_id", lines.alias("n_lines"), (lines - kept).alias("n_dropped"), F.sha2(F.array_join("_kept", "\n"), 256).alias("kept_sha256"))
