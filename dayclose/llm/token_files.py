"""Token ids of a corpus as ORC files that readers can prune.

Documents are written in id order. ORC stores the ids of a document as an integer
run-length encoded list, keeps minimum and maximum ids for each stripe and row group,
and a Bloom filter on the document id: a reader that looks for some documents skips
whole files, stripes and row groups, and many readers can take a stripe each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclose.llm.bpe import tokenizer_file
from dayclose.llm.frames import read_documents, slices, texts_of
from dayclose.llm.word_encoder import packed, shared_encoder
from dayclose.session import freeze, new_work_dir

# Row groups of 1,000 documents: a lookup by id reads one of them.
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "lz4",
}

# Ends each document in the files.
END_ID = 2


def token_lists(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode (doc_id, text) batches to (row, doc_id, ids), the end id last; ``row`` counts the task's documents from 0."""
    encoder, end, row = shared_encoder(tokenizer_json), packed([end_id]), 0
    for batch in slices(batches):
        ids = [encoder.encode(text) + end for text in texts_of(batch.column(1))]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("<i4")
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        rows = pa.array(np.arange(row, row + batch.num_rows))
        yield pa.record_batch([rows, batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["row", "doc_id", "ids"])
        row += batch.num_rows


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the token ids of each whole text to ORC files under ``path``, in ascending order of ``doc_id``.

    Columns: ``part`` (the order of the files), ``row`` (the document's place in its file), ``doc_id`` and ``ids``,
    which end with ``end_id``; a null or empty text has that one id. Rows of one id follow each other; null ids come first.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = ordered.mapInArrow(partial(token_lists, tokenizer_json=tokenizer_json, end_id=end_id), f"row long, doc_id {kind}, ids array<int>")
    tokens.select(F.spark_partition_id().alias("part"), "row", "doc_id", "ids").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; a filter on ``doc_id`` is answered from the files' indexes first."""
    return spark.read.orc(path)


def list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, row, doc_id, ids) batches to (part, row, doc_id, n_tokens, ids_crc32)."""
    for batch in batches:
        lists = batch.column(3)
        offsets = lists.offsets.to_numpy()
        data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
        crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.record_batch([*batch.columns[:3], pa.array(np.diff(offsets).astype("int64")), pa.array(crcs, pa.int64())],
                              ["part", "row", "doc_id", "n_tokens", "ids_crc32"])


def token_positions(stored: DataFrame) -> DataFrame:
    """Per stored document the number of ids before it (``start``), its own number and their CRC-32.

    Token counts are first summed for each file, so no task adds up more than one file's documents.
    """
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = freeze(stored.select("part", "row", "doc_id", "ids").mapInArrow(
        list_digests, f"part int, row long, doc_id {kind}, n_tokens long, ids_crc32 long"), "token-counts")
    before = F.coalesce(F.sum("in_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("in_part")).select("part", before.alias("before"))
    in_file = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row"))
    return rows.withColumn("up_to", in_file).join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("up_to") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files with the byte-level BPE tokenizer, read them back and locate each document."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, sf_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return token_positions(read_token_files(spark, path))
