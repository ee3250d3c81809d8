"""BPE encoding and decoding of whole documents.

Frequent words of the corpus are compiled with their ids into a minimal acyclic
transducer (``lexicon``), which every worker maps into memory. Words it doesn't
hold are merged by the tokenizer, so the result equals the tokenizer's own.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents, slices, texts_of
from dayclose.llm.lexicon import compile_lexicon
from dayclose.llm.word_encoder import WordEncoder, shared_encoder
from dayclose.session import freeze, new_work_dir

# Frequent words in the transducer. All others are merged when they occur.
LEXICON_WORDS = 131_072

# Distinct words a task counts before it passes its counts on.
COUNTED_AT_ONCE = 500_000


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_counts(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """How often each word that the tokenizer merges occurs in all texts: ``word``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, words = shared_encoder(tokenizer_json), Counter(), Counter()

        def out() -> pa.RecordBatch:
            for piece, n in pieces.items():
                for word in encoder.piece_words(piece):
                    words[word] += n
            return pa.record_batch({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

        for batch in slices(batches):
            encoder.count(texts_of(batch.column(0)), pieces, words)
            if len(pieces) + len(words) > COUNTED_AT_ONCE:
                yield out()
                pieces.clear()
                words.clear()
        yield out()

    return docs.select(F.col(text_col)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(spark: SparkSession, entries: dict[str, bytes]) -> str:
    """Store a lexicon in the shared folder and have Spark copy it to each executor; returns its file name."""
    name = f"lexicon-{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'lexicon')}/{name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(compile_lexicon(entries)))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def frequent_words(docs: DataFrame, tokenizer_json: str, text_col: str = "text", size: int = LEXICON_WORDS) -> dict[str, bytes]:
    """The most frequent words of all texts, at most ``size``, with their packed ids.

    A few hundred frequency classes tell from which count on words are taken, so no more than those
    words ever reach the driver.
    """
    counts = freeze(word_counts(docs, tokenizer_json, text_col), "word-counts").withColumn("class", F.floor(F.log2("n") * 16))
    least, words = None, 0
    for row in sorted(counts.groupBy("class").count().collect(), reverse=True):
        words += row["count"]
        if words > size:
            break
        least = row["class"]
    merge = WordEncoder(tokenizer_json).word_ids
    taken = [] if least is None else counts.where(F.col("class") >= least).select("word").collect()
    return {row["word"]: merge[row["word"]] for row in taken}


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, lexicon: str, decode: bool) -> Iterator[pa.RecordBatch]:
    """Encode the texts of (id, text) batches with the lexicon that Spark copied to this machine."""
    encoder = shared_encoder(tokenizer_json, SparkFiles.get(lexicon))
    for batch in slices(batches):
        ids = [encoder.encode(text) for text in texts_of(batch.column(1))]
        columns = [batch.column(0), pa.array(ids, pa.binary())]
        if decode:
            columns.append(pa.array(map(encoder.decode, ids), pa.string()))
        yield pa.record_batch(columns, ["id", "token_ids", "decoded"][:len(columns)])


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     decode: bool = False, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of each whole text, as the tokenizer gives them without added special tokens.

    Returns the id column, ``token_ids`` (little-endian unsigned 32-bit integers, packed) and, with
    ``decode``, ``decoded``: the text those ids stand for, special tokens kept. One row per input row,
    repeated and null ids included; a null text is the empty one and has no ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    lexicon = share_lexicon(docs.sparkSession, frequent_words(docs, tokenizer_json, text_col, lexicon_words))
    kind = docs.schema[id_col].dataType.simpleString()
    encoded = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(encode_batches, tokenizer_json=tokenizer_json, lexicon=lexicon, decode=decode),
        f"id {kind}, token_ids binary" + ", decoded string" * decode)
    return encoded.withColumnRenamed("id", id_col)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text decoded from them."""
    return encode_documents(docs, tokenizer_path, decode=True).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents with the word-level BPE tokenizer and digest both results."""
    return token_digests(read_documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))
