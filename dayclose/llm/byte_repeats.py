"""Remove repeated byte strings by bucket-pointer refinement, as in building a suffix array.

Suffixes are first put in buckets by their next few bytes. A bucket is then refined by the buckets in
which the suffixes some places later lie, which doubles the depth each time without looking at the
text again. Bucket identifiers are hashes, so that all machines give the same ones. Only the smallest
bucket of depth 32 in each window goes on to other documents, and only buckets that several
stretches share are refined down to single suffixes of depth 100 (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents, slices, texts_of
from dayclose.llm.repeats import NOTHING, covered, in_one_text, joined, of_each_text, repeated_windows, with_repeats

LENGTH = 100


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of depth 100 of each suffix that is long enough, and the smallest one of depth 32 inside it."""
    encoded = [text.encode() for text in texts]
    whole, counts = in_one_text(np.array([len(e) for e in encoded]), LENGTH)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    n = len(data) - LENGTH + 1
    if n < 1:
        return NOTHING, NOTHING, counts
    wide = data.astype(np.uint64)
    buckets = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16) | wide[3:] << np.uint64(24)
    for level, depth in enumerate((4, 8, 16)):
        buckets = joined(buckets[:-depth], buckets[depth:], level)
    deep = joined(buckets[:-32], buckets[32:], 3)
    hashes = joined(deep[:n], deep[LENGTH - 64:][:n], 4)
    smallest = buckets
    for step in (1, 2, 4, 8, 16, 32):
        smallest = np.minimum(smallest[:-step], smallest[step:])
    return hashes[whole[:n]], np.minimum(smallest[:n], smallest[LENGTH - 32 - 63:][:n])[whole[:n]], counts


def repeated_inside(hashes: np.ndarray) -> np.ndarray:
    """Which windows of a text begin earlier in the same text."""
    later = np.zeros(len(hashes), bool)
    ordered = np.sort(hashes)
    if (ordered[1:] == ordered[:-1]).any():
        order = np.argsort(hashes, kind="stable")
        later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return later


def cut_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``with_repeats`` to the bytes that stay."""
    for batch in slices(batches):
        sizes, removed, spans, kept = [], [], [], []
        texts = texts_of(batch.column(1))
        for text, (hashes, keys), names, single in zip(texts, of_each_text(texts, byte_windows), batch.column(2), batch.column(3)):
            data = np.frombuffer(text.encode(), np.uint8)
            gone = covered(repeated_windows(hashes, keys, names, single) | repeated_inside(hashes), LENGTH, len(data))
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
            kept.append(data[~gone].tobytes())
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                               pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier is in a document with a smaller id, or in the same text before. Strings are judged on the
    texts as they come, and never cross documents. Returns for each row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining UTF-8 bytes, which may begin or
    end inside a character. Null texts are empty ones.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_repeats(docs, byte_windows).mapInArrow(
        cut_bytes, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated strings from all documents and digest what stays."""
    return remove_repeated_bytes(read_documents(spark, sf_dir)).withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")
