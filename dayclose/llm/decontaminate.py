"""Benchmark decontamination: find test items inside documents, however long.

Size-partitioned MinHash containment search. A document that holds 80% of an item's shingles can lack
only 20% of them, so it holds at least one of any larger set: the item's sketch is that many of its
smallest shingle hashes, more of them the larger the item. Documents that hold a hash of a sketch are
candidates, and the exact share of the item's shingles in the text decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents, with_key, words_of
from dayclose.session import freeze

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def each_shingle(words: Column, make, size: int | Column = SHINGLE_WORDS) -> Column:
    """``make`` applied to every run of ``size`` words; none in a shorter text. ``words`` must be a plain column."""
    last = F.size(words) - size + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: make(F.slice(words, i, size)))).otherwise(F.array())


def leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, item_id: str = "item_id") -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment`` of the distinct shingles.

    Shingles are five words in lower case; an item of fewer words is one shingle as a whole. Returns ``_id``
    and ``_text_hash`` (see ``with_key``), the document's ``doc_id``, the item's id, ``n_shingles``,
    ``n_shared`` and ``containment``, one row for each pair. Null or empty texts match nothing; repeated rows
    count once; items without an id are found like others.
    """
    words = items.select(F.col(item_id).alias("item_id"), words_of(F.lower("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sized = words.select("item_id", size.alias("size"), F.array_distinct(each_shingle(F.col("words"), lambda w: F.array_join(w, " "), size)).alias("item_shingles"),
                         F.array_distinct(each_shingle(F.col("words"), lambda w: F.xxhash64(w), size)).alias("hashes"))
    # Items are told apart by their content too, as an id may be null. Should two of these hashes be equal, both items are compared.
    known = freeze(sized.distinct().withColumn("_item", F.xxhash64("item_id", "hashes")), "items")
    n = F.size("hashes")
    sketch = known.select("_item", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), (n - F.ceil(n * containment) + 1).cast("int"))).alias("hash")).distinct()
    sizes = sorted({SHINGLE_WORDS} | {row["size"] for row in known.select("size").distinct().collect()})
    shingles_of = lambda make: F.concat(*[each_shingle(F.col("words"), make, k) for k in sizes])

    texts = with_key(docs.select("doc_id", "text")).withColumn("words", words_of(F.lower("text")))
    shingles = texts.select("_id", "_text_hash", F.explode(shingles_of(lambda w: F.xxhash64(w))).alias("hash"))
    candidates = freeze(shingles.join(sketch, "hash").select("_id", "_text_hash", "_item").distinct(), "candidates")

    held = texts.join(candidates.select("_id", "_text_hash").distinct(), ["_id", "_text_hash"], "left_semi").dropDuplicates(["_id", "_text_hash"]).select(
        "doc_id", "_id", "_text_hash", F.array_distinct(shingles_of(lambda w: F.array_join(w, " "))).alias("doc_shingles"))
    pairs = held.join(candidates, ["_id", "_text_hash"]).join(known.drop("hashes", "size"), "_item")
    counted = pairs.select("_id", "_text_hash", "doc_id", "item_id", F.size("item_shingles").alias("n_shingles"),
                           F.size(F.array_intersect("item_shingles", "doc_shingles")).alias("n_shared"))
    return counted.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= containment)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with their columns as they were."""
    found = freeze(leaks(docs, items).select("_id", "_text_hash").distinct(), "leaks")
    return with_key(docs).join(found, ["_id", "_text_hash"], "left_anti").select(*docs.columns)


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return leaks(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("_id", "_text_hash")
