"""Find passages that an earlier document has, without comparing documents or naming every passage.

A text is seen as windows of fixed length. Each window has a hash and a *key*, which depends only on
what is in the window, so equal windows have equal keys; neighbouring windows mostly share theirs. A
run of windows with one key is a *stretch*, named by all its windows in their order.

1. Only stretches are exchanged: key, name and document. Of equal stretches, all but those of the
   first document repeat it.
2. Where a key has several stretches, these may still overlap in part. The first document of each
   sends the single windows of just these stretches, which are compared in the same way.

Rows are sorted by key and streamed, so a task holds one batch however many documents share a passage.
Before that, each slice of documents settles what its own rows show: all but its first document with a
stretch repeat it. These rows are spread over all tasks, so a passage that a third of all documents
hold sends one row a slice to the task of its key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayclose.llm.frames import NULL_ID, slices, texts_of
from dayclose.session import freeze

# Texts to the hashes and keys of their windows, one text after the other, and how many each text has.
Windows = Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Texts are handled together up to so many characters, as numpy is slow on single short ones.
TOGETHER = 1 << 16

ODD = [np.uint64(0x9E3779B97F4A7C15 ^ (0x632BE59BD9B4E019 * i & 0xFFFFFFFFFFFFFFFE)) for i in range(8)]

NOTHING = np.empty(0, np.uint64)


def joined(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """The name of each pair of names; ``level`` keeps pairs of pairs from being confused."""
    name = a * ODD[level]
    name += b
    name ^= name >> np.uint64(32)
    name *= ODD[7]
    name ^= name >> np.uint64(29)
    return name


def groups(texts: list[str]) -> Iterator[list[str]]:
    """Cut a list of texts into short lists; a long text stands alone."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > TOGETHER:
            yield texts[start:at]
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def in_one_text(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts of ``sizes`` in a row: whether a window of ``length`` that begins at a place ends in the same text, and the count in each."""
    counts = np.maximum(sizes - length + 1, 0)
    return np.repeat(np.tile([True, False], len(sizes)), np.stack([counts, sizes - counts], axis=1).reshape(-1)), counts


def of_each_text(texts: list[str], windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes and keys of the windows of each text."""
    for group in groups(texts):
        hashes, keys, counts = windows(group)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            yield hashes[start:end], keys[start:end]


def stretches(hashes: np.ndarray, keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys begins, and its name. With ``counts``, no run goes on into the next text."""
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    if counts is not None:
        new[np.cumsum(counts)[:-1][np.cumsum(counts)[:-1] < len(keys)]] = True
    first = np.flatnonzero(new)
    if not len(keys):
        return first, NOTHING
    # Each window counts by its place in the stretch. Odd factors lose no bit of a hash.
    place = np.arange(len(keys)) - np.repeat(first, np.diff(np.r_[first, len(keys)]))
    return first, np.add.reduceat(hashes * (2 * place + 1).view(np.uint64), first)


def sent(keys: np.ndarray, names: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Rows of a slice, with ``known`` set where the slice itself has the name in a document with a smaller id."""
    order = np.argsort(names, kind="stable")
    ordered, own = names[order], ids[order]
    start = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(names) else np.empty(0, np.int64)
    known = np.zeros(len(names), bool)
    if 0 < len(start) < len(names):
        known[order] = own > np.repeat(np.minimum.reduceat(own, start), np.diff(np.r_[start, len(names)]))
    return pa.record_batch([keys.view(np.int64), names.view(np.int64), ids, pa.array(known)], ["key", "name", "_id", "known"])


def send_stretches(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """(_id, text) batches to the key and name of each stretch."""
    for batch in slices(batches):
        found, ids = [], batch.column(0).to_numpy()
        for texts in groups(texts_of(batch.column(1))):
            hashes, keys, counts = windows(texts)
            first, names = stretches(hashes, keys, counts)
            found.append((keys[first], names, np.repeat(ids[:len(texts)], counts)[first]))
            ids = ids[len(texts):]
        yield sent(*map(np.concatenate, zip(*found)))


def send_windows(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """(_id, text, names) batches to the hashes of the windows in the named stretches."""
    for batch in slices(batches):
        found = []
        for (hashes, keys), names in zip(of_each_text(texts_of(batch.column(1)), windows), batch.column(2)):
            found.append(np.unique(hashes[in_stretches(hashes, keys, values(names))]))
        ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
        hashes = np.concatenate([NOTHING, *found])
        yield sent(hashes, hashes, ids)


def values(names: pa.ListScalar) -> np.ndarray:
    return NOTHING if names.values is None else names.values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def in_stretches(hashes: np.ndarray, keys: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which windows lie in a stretch with one of ``names``."""
    first, own = stretches(hashes, keys)
    return np.repeat(np.isin(own, names), np.diff(np.r_[first, len(keys)]))


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (key, name, _id, known) batches to what the documents must know.

    ``repeated``: a document with a smaller id has this stretch. Otherwise its document is the first to
    have it, and the key has other stretches, with which it may share windows.
    """
    held = np.empty((4, 0), np.int64)  # first rows of the latest key and of the latest name
    told = False  # whether the first of them is already in the result
    for batch in batches:
        if not batch.num_rows:
            continue
        n_held = held.shape[1]
        fresh_rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64, copy=False) for c in batch.columns])
        key, name, ids, known = rows = np.concatenate([held, fresh_rows], axis=1)
        new_key = np.r_[True, key[1:] != key[:-1]]
        new_name = new_key | np.r_[True, name[1:] != name[:-1]]
        name_start = np.flatnonzero(new_name)[np.cumsum(new_name) - 1]
        key_start = np.flatnonzero(new_key)[np.cumsum(new_key) - 1]
        repeated = (ids > ids[name_start]) | known.astype(bool)
        several = new_name & ~new_key
        open_ = several.copy()
        open_[key_start[several]] = True
        fresh = np.arange(len(key)) >= n_held
        if n_held and not told:
            fresh[0] = True
        out = (repeated | open_) & fresh
        yield pa.record_batch([ids[out], name[out], key[out], repeated[out]], ["_id", "name", "key", "repeated"])
        told = bool(open_[key_start[-1]]) or told and key_start[-1] == 0
        held = rows[:, np.unique([key_start[-1], name_start[-1]])]


def compared(rows: DataFrame) -> DataFrame:
    place = F.when(F.col("known"), F.xxhash64("name", "_id")).otherwise(F.col("key"))
    return rows.repartition(place).sortWithinPartitions("key", "name", "_id").mapInArrow(
        compare, "_id long, name long, key long, repeated boolean")


def with_repeats(docs: DataFrame, windows: Windows) -> DataFrame:
    """Each row's ``doc_id``, ``text`` and what it repeats of documents with smaller ids.

    ``names`` are the stretches, ``hashes`` the single windows; ``repeated_windows`` reads them. A null id
    is smaller than any other; rows of one id don't repeat each other.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NULL_ID)).cast("long").alias("_id"), "text")
    row = "key long, name long, _id long, known boolean"
    found = freeze(compared(texts.select("_id", "text").mapInArrow(partial(send_stretches, windows=windows), row)), "stretches")
    shared = found.where(~F.col("repeated")).groupBy("_id").agg(F.collect_set("name").alias("names"))
    single = texts.select("_id", "text").join(shared, "_id").mapInArrow(partial(send_windows, windows=windows), row)
    partly = freeze(compared(single).where("repeated").select("_id", "key"), "windows")
    whole = found.where("repeated").select("_id", "name", F.lit(None).cast("long").alias("key"))
    repeats = whole.union(partly.select("_id", F.lit(None).cast("long"), "key")).groupBy("_id").agg(
        F.collect_set("name").alias("names"), F.collect_set("key").alias("hashes"))
    return texts.join(repeats, "_id", "left").select("doc_id", "text", "names", "hashes")


def repeated_windows(hashes: np.ndarray, keys: np.ndarray, names: pa.ListScalar, single: pa.ListScalar) -> np.ndarray:
    """Which windows of a text an earlier document has."""
    return in_stretches(hashes, keys, values(names)) | np.isin(hashes, values(single))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``length`` that begins where ``starts`` says."""
    edges = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(starts)
    edges[at] += 1
    edges[at + length] -= 1
    return np.cumsum(edges)[:n] > 0
