"""Near-duplicates by SimHash fingerprints and vantage-point trees.

Texts with almost the same shingles get 64-bit fingerprints that differ in few bits. Two that differ
in at most three bits agree on one of four 16-bit bands, so each band makes a first partition. Inside
it, fingerprints are dealt into shells by their Hamming distance to a vantage point. By the triangle
inequality, near fingerprints have nearly the same distance, so each shell also gets the
fingerprints just beyond its boundary and finds its pairs alone, again with vantage points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.components import connected_components
from dayclose.llm.frames import NULL_ID, join_spread, read_documents, slices, texts_of, with_key
from dayclose.session import freeze

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42

BANDS = 4
SHELL = 8

# Any fixed point does; this one has a random look.
VANTAGE = 0x5A3C_96E1_0F78_D2B4

# Up to so many fingerprints are compared directly.
DIRECT = 256

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is that of most of its shingles' hashes, 0 on a tie or without words."""
    words = text.encode().lower().split()  # for bytes, both know ASCII letters and white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, shingles)], "<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def add_fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """(_id, _text_hash, text) batches with the fingerprint in place of the text."""
    for batch in slices(batches):
        prints = pa.array([fingerprint(text, shingle_words) for text in texts_of(batch.column(2))], pa.int64())
        yield pa.record_batch([batch.column(0), batch.column(1), prints], ["_id", "_text_hash", "fingerprint"])


def near_pairs(points: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``points`` (distinct fingerprints) that differ in at most ``most_bits`` bits, in pieces.

    A vantage-point tree: points are halved by their distance to the first of them. Pairs across the
    boundary lie within ``most_bits`` of it, so only those points are looked at once more.
    """
    stack = [points]
    while stack:
        p = stack.pop()
        if len(p) > DIRECT:
            distance = np.bitwise_count(p ^ p[0]).astype(np.int64)
            radius = int(np.median(distance))
            inner = distance <= radius
            border = (distance > radius - most_bits) & (distance <= radius + most_bits)
            if 0 < inner.sum() < len(p) and border.sum() < 0.9 * len(p):
                stack += [p[inner], p[~inner], p[border]]
                continue
        for at in range(0, len(p), DIRECT):  # too few points, or too close together to be told apart
            i, j = np.nonzero(np.bitwise_count(p[at:at + DIRECT, None] ^ p[None, :]) <= most_bits)
            yield p[at + i[at + i < j]], p[j[at + i < j]]


def spanning_links(points: np.ndarray, most_bits: int) -> np.ndarray:
    """The near components of ``points`` as links from each member to one of them, at most one per point."""
    points = np.sort(points)
    root = np.arange(len(points))
    for a, b in near_pairs(points, most_bits):
        a, b = np.searchsorted(points, a), np.searchsorted(points, b)
        while len(a):
            a, b = root[a], root[b]
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    linked = root != np.arange(len(points))
    return np.stack([points[linked], points[root[linked]]])


def link_shards(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (band, shell) in sorted (shard, fingerprint) batches.

    Only the fingerprints of one shard, 8 bytes each, are held at a time.
    """
    rest_shard, rest = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(shard: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        found = []
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(shard)])
        small = np.repeat(sizes <= 16, sizes)
        for step in range(1, 16):  # small shards all at once: each row with the next ones of its shard
            near = small[step:] & (shard[step:] == shard[:-step]) & (np.bitwise_count(points[step:] ^ points[:-step]) <= most_bits)
            found.append(np.stack([points[step:][near], points[:-step][near]]))
        found += [spanning_links(points[at:at + n], most_bits) for at, n in zip(starts[sizes > 16], sizes[sizes > 16])]
        a, b = np.concatenate(found, axis=1).view(np.int64)
        return pa.record_batch({"a": a, "b": b})

    for batch in batches:
        shard = np.concatenate([rest_shard, batch.column(0).to_numpy()])
        points = np.concatenate([rest, batch.column(1).to_numpy().view(np.uint64)])
        whole = np.searchsorted(shard, shard[-1]) if len(shard) else 0
        yield links(shard[:whole], points[:whole])
        rest_shard, rest = shard[whole:], points[whole:]
    yield links(rest_shard, rest)


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``most_bits`` (at most 3) of each other."""
    if not 0 <= most_bits < BANDS:
        raise ValueError(f"most_bits must be under {BANDS}: fingerprints that differ more need not share a band")
    fp, width = F.col("fingerprint"), 64 // BANDS
    distance = F.bit_count(fp.bitwiseXOR(F.lit(VANTAGE)))
    shell = F.floor(distance / SHELL)
    # A point also belongs to the shell below it if it lies just beyond that shell's boundary.
    shells = F.when((distance % SHELL < most_bits) & (shell > 0), F.array(shell, shell - 1)).otherwise(F.array(shell))
    band = lambda i: F.shiftrightunsigned(fp, i * width).bitwiseAND((1 << width) - 1)
    placed = (prints.select(fp, F.explode(shells).alias("shell"))
              .select(fp, "shell", F.explode(F.array(*[band(i) * BANDS + i for i in range(BANDS)])).alias("band"))
              .select((F.col("band") * 16 + F.col("shell")).alias("shard"), "fingerprint"))
    return placed.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(
        partial(link_shards, most_bits=most_bits), "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, text_col: str = "text",
                id_col: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by ``most_bits`` differing bits.

    Returns ``_id`` and ``_text_hash`` (see ``with_key``) of each row, its ``fingerprint`` and ``root``, a
    fingerprint that names the group. Texts without words, nulls among them, share the fingerprint 0.
    """
    keyed = with_key(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    prints = freeze(keyed.select("_id", "_text_hash", "text").mapInArrow(
        partial(add_fingerprints, shingle_words=shingle_words), "_id long, _text_hash long, fingerprint long"), "fingerprints")
    known = prints.select("fingerprint").distinct()
    roots = known.join(connected_components(near_links(known, most_bits)), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    return join_spread(prints, roots, "fingerprint").select("_id", "_text_hash", "fingerprint", "root")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group, that with the smallest id, with its columns as they were."""
    groups = near_groups(docs, shingle_words, most_bits)
    first = groups.groupBy("root").agg(F.min(F.struct("_id", "_text_hash")).alias("first")).select("first.*")
    return with_key(docs).join(freeze(first, "kept"), ["_id", "_text_hash"], "left_semi").dropDuplicates(["_id", "_text_hash"]).select(*docs.columns)


def with_components(groups: DataFrame) -> DataFrame:
    """Each row of ``near_groups`` with ``component_id``, the smallest known document id of its group; null if all are."""
    stored, known_id = freeze(groups, "groups"), F.nullif(F.col("_id"), F.lit(NULL_ID))
    smallest = stored.groupBy("root").agg(F.min(known_id).alias("component_id"))
    return join_spread(stored, smallest, "root").select(known_id.alias("doc_id"), "fingerprint", "component_id")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return with_components(near_groups(read_documents(spark, sf_dir))).withColumn("fingerprint", fingerprint)
