"""From raw documents to training tokens.

Each stage works on all that the one before it kept: poor texts go, one document of each group of near
copies stays, documents that hold benchmark items go, personal data is masked, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm import bpe, decontaminate, frames, personal_data, quality_rules, simhash
from dayclose.session import freeze


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted quality rules keep."""
    return quality_rules.keep_good(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_copies(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind and ``n_chars`` brought up to date."""
    out = personal_data.redact(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents: ``doc_id``, ``token_ids`` (packed 32-bit integers) and ``n_tokens``."""
    tokens = bpe.encode_documents(docs, bpe.tokenizer_file("word_bpe_49k.json"))
    return tokens.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", good_texts),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("personal data", masked),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to the stored result of the one before."""
    docs = frames.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
