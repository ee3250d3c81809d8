"""Remove passages that an earlier document has, by recompression.

Recompression names equal parts of texts equally: runs of a token get a name, then pairs of neighbours,
then pairs of those names. Which neighbours pair depends on their names alone, so equal passages are cut
alike wherever they stand, but for their ends. Names are hashes and thus the same on all machines
without a dictionary. The interior names of a passage find its other copies (see ``repeats``), and
hashes of its whole windows verify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents, slices, texts_of
from dayclose.llm.repeats import NOTHING, covered, in_one_text, joined, of_each_text, repeated_windows, with_repeats

LENGTH = 13
PAIR_ROUNDS = 2

# Stands for a part of the text that no window can hold.
FAR = 1 << 40

NONE = np.uint64(2**64 - 1)


def symbols(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The names that recompression gives, and from where to where the tokens reach that decide each of them."""
    start = np.concatenate([[0], np.flatnonzero(tokens[1:] != tokens[:-1]) + 1])
    end = np.append(start[1:], len(tokens))
    names = joined(tokens[start], (end - start).astype(np.uint64), 5)
    # A run is known by the tokens before and after it.
    low, high = start - 1, end + 1
    low[0], high[-1] = -FAR, FAR
    for level in range(PAIR_ROUNDS):
        right = (names >> np.uint64(17 + level) & np.uint64(1)).astype(bool)
        first, second = np.zeros((2, len(names)), bool)
        np.logical_and(~right[:-1], right[1:], out=first[:-1])
        second[1:] = first[:-1]
        # A left name that stays alone is known by the next one, a right name by the one before.
        alone_right = right & ~second
        before, after = np.roll(low, 1), np.roll(high, -1)
        before[0], after[-1] = -FAR, FAR
        low, high = np.where(alone_right, before, low), np.where(right, high, after)
        names = np.where(first, joined(names, np.roll(names, -1), level), names)
        names, low, high = names[~second], low[~second], high[~second]
    return names, low, high


def word_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each 13 words in a row, and the smallest name that lies inside with all that decides it.

    Both depend on the window alone, so texts are named in one go and windows across two texts left out.
    """
    words = [text.encode().split() for text in texts]  # for bytes, white space is the six ASCII characters
    whole, counts = in_one_text(np.array([len(w) for w in words]), LENGTH)
    n = len(whole) - LENGTH + 1
    if n < 1:
        return NOTHING, NOTHING, counts
    tokens = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, len(whole))
    two = joined(tokens[:-1], tokens[1:], 0)
    four = joined(two[:-2], two[2:], 1)
    eight = joined(four[:-4], four[4:], 2)
    hashes = joined(eight[:n], eight[LENGTH - 8:][:n], 3)
    names, low, high = symbols(tokens)
    room = LENGTH - (high - low)
    inside = (room >= 0) & (high - low >= 4)
    names, low, high, room = names[inside], low[inside], high[inside], room[inside]
    names = joined(joined(four[low], four[high - 4], 4), names, 6)
    # best[r]: names that windows beginning up to r words before can hold.
    best = np.full((LENGTH, len(tokens)), NONE)
    np.minimum.at(best.reshape(-1), room * len(tokens) + low, names)
    keys = best[LENGTH - 1]
    for r in range(LENGTH - 2, -1, -1):
        np.minimum(keys[:-1], keys[1:], out=keys[:-1])
        np.minimum(keys, best[r], out=keys)
    return hashes[whole[:n]], np.where(keys[:n] == NONE, hashes, keys[:n])[whole[:n]], counts


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``with_repeats`` to the words that stay."""
    for batch in slices(batches):
        sizes, removed, kept = [], [], []
        texts = texts_of(batch.column(1))
        windows = of_each_text([text for text, names in zip(texts, batch.column(2)) if names.is_valid], word_windows)
        for text, names, single in zip(texts, batch.column(2), batch.column(3)):
            words = text.encode().split()
            sizes.append(len(words))
            if names.is_valid:
                gone = covered(repeated_windows(*next(windows), names, single), LENGTH, len(words)).tolist()
                words = [word for word, out in zip(words, gone) if not out]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                              ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word covered by 13 words in a row that a document with a smaller id also has.

    Passages are judged on the texts as they come. Returns for each row ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by blanks. Null texts are empty ones.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_repeats(docs, word_windows).mapInArrow(cut_words, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and digest what stays."""
    return remove_repeated_passages(read_documents(spark, sf_dir)).withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")
