"""Phrases whose words occur together more often than their parts would suggest.

Words are numbered, and so are the phrases of each length. A phrase is then two numbers: that of its
words but the last, and that of its words but the first. Both must be frequent, so only such pairs
are counted.

Pairs are counted in quotient filters. A permutation that can be undone mixes both numbers into a quotient
and a remainder. Sorted by quotient, a filter keeps small steps, whole remainders and counts, so it is
compact and loses nothing. Each chunk of texts makes one for every range of quotients; the filters of a
range are merged in one task, which sends each chunk the numbers of its frequent phrases.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents, slices
from dayclose.session import freeze

MOST_WORDS = 5
LEAST_COUNT = 100
LISTED = 2000
NO_LANGUAGE = "und"

# Characters of text in a chunk, about.
CHUNK = 24 << 20

# Words or pairs in a range, at most about so many.
RANGE = 1 << 20

# White space between words is a blank; what ends a piece is a byte that UTF-8 never has.
BREAK = b"\xff"
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)

FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Numbers(dict):
    """Numbers new words in the order in which they come; all languages of a chunk share one sequence."""

    def __init__(self, taken: list[int]):
        self.taken = taken

    def __missing__(self, word: bytes) -> int:
        self.taken[0] += 1
        self[word] = self.taken[0]
        return self.taken[0]


def compact(values: np.ndarray) -> bytes:
    """Non-negative integers, compressed: first the lowest byte of each, then the next, so that small numbers take little room."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The integers that ``compact`` packed."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.reshape(-1).view("<u8")


def squeezed(numbers: np.ndarray) -> np.ndarray:
    """``numbers`` with one 0 for each run of them."""
    return numbers[np.r_[True, (numbers[1:] > 0) | (numbers[:-1] > 0)][:len(numbers)]]


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) batches to chunks: id, words of each language with their counts, and the text as word numbers, 0 between pieces."""
    chunk = TaskContext.get().partitionId() << 32
    taken, known, parts, size = [0], {}, [], 0

    def out() -> pa.RecordBatch:
        numbers = np.concatenate(parts)
        counts = np.bincount(numbers, minlength=taken[0] + 1)
        words = []
        for lang, own in known.items():
            del own[BREAK]
            at = np.fromiter(own.values(), np.int64, len(own))
            words.append({"lang": lang, "words": [w.decode() for w in own], "numbers": compact(at), "counts": compact(counts[at]), "total": int(counts[at].sum())})
        return pa.record_batch([pa.array([chunk]), pa.array([words], WORDS), pa.array([len(numbers)]), pa.array([compact(numbers)])],
                               ["chunk", "words", "size", "numbers"])

    for batch in slices(batches, 64):
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            if lang not in known:
                known[lang] = Numbers(taken)
                known[lang][BREAK] = 0
            words = (text or "").encode().translate(CLEAN).replace(BREAK, b" \xff ").split(b" ")
            parts.append(np.array([known[lang][w] for w in words if w] + [0], np.int64))
            size += len(text or "")
            if size > CHUNK:
                yield out()
                chunk += 1
                taken, known, parts, size = [0], {}, [], 0
    if parts:
        yield out()


WORDS = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.list_(pa.string())), ("numbers", pa.binary()), ("counts", pa.binary()), ("total", pa.int64())]))
CHUNKS = "chunk long, words array<struct<lang: string, words: array<string>, numbers: binary, counts: binary, total: long>>, size long, numbers binary"


def send_words(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """(chunk, lang, words, numbers, counts) batches, a language each row, dealt to ranges by a checksum of the word."""
    for batch in slices(batches, 1):
        words = batch.column(2)[0].values
        part = np.fromiter((zlib.crc32(w.encode()) for w in words.to_pylist()), np.int64, len(words)) * ranges >> 32
        order = np.argsort(part, kind="stable")
        numbers, counts = (unpacked(batch.column(i)[0].as_py())[order] for i in (3, 4))
        words, edges = words.take(pa.array(order)), np.searchsorted(part[order], np.arange(ranges + 1))
        for i in np.flatnonzero(np.diff(edges)):
            own = slice(edges[i], edges[i + 1])
            yield pa.record_batch([pa.array([i], pa.int32()), batch.column(0), batch.column(1), pa.array([words[own].to_pylist()], pa.list_(pa.string())),
                                   pa.array([compact(numbers[own])]), pa.array([compact(counts[own])])], ["part", "chunk", "lang", "words", "numbers", "counts"])


def merge_words(batches: Iterator[pa.RecordBatch], ranges: int, least_count: int) -> Iterator[pa.RecordBatch]:
    """Sorted (part, lang, ...) batches of ``send_words``: frequent words as (lang, word, number, n), and their numbers for each chunk."""
    names = ["lang", "word", "number", "n", "chunk", "own", "found"]
    taken = Counter()
    for (part, lang), rows in groupby(each_row(batches), key=lambda row: (row["part"], row["lang"])):
        rows = list(rows)
        words = pa.chunked_array([row["words"] for row in rows], pa.string()).combine_chunks().dictionary_encode()
        place, sizes = words.indices.to_numpy(), [len(row["words"]) for row in rows]
        n = np.zeros(len(words.dictionary), np.int64)
        np.add.at(n, place, np.concatenate([unpacked(row["counts"]) for row in rows]).astype(np.int64))
        frequent = np.flatnonzero(n >= least_count)
        frequent = frequent[np.argsort(-n[frequent], kind="stable")]  # the most frequent get the smallest numbers
        number = np.zeros(len(n), np.int64)
        number[frequent] = (np.arange(len(frequent)) + taken[part]) * ranges + part + 1
        taken[part] += len(frequent)
        blank = lambda kind: pa.nulls(len(frequent), kind)
        yield pa.record_batch([pa.array([lang] * len(frequent), pa.string()), words.dictionary.take(pa.array(frequent)), pa.array(number[frequent]),
                               pa.array(n[frequent]), blank(pa.int64()), blank(pa.binary()), blank(pa.binary())], names)
        for row, found in zip(rows, np.split(number[place], np.cumsum(sizes)[:-1])):
            own = unpacked(row["numbers"])[found > 0]
            yield pa.record_batch([pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                   pa.array([row["chunk"]], pa.int64()), pa.array([compact(own)]), pa.array([compact(found[found > 0])])], names)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def translate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, size, numbers, answers) batches from a chunk's word numbers to those of the collection, 0 for rare words."""
    for batch in slices(batches, 1):
        numbers = unpacked(batch.column(2)[0].as_py())
        table = np.zeros(int(numbers.max(initial=0)) + 1, np.int64)
        for answer in batch.column(3)[0].as_py():
            table[unpacked(answer["own"])] = unpacked(answer["found"])
        yield numbered(batch.column(0), table[numbers])


def numbered(chunk: pa.Array, numbers: np.ndarray) -> pa.RecordBatch:
    numbers = squeezed(numbers)
    return pa.record_batch([chunk, pa.array([len(numbers)]), pa.array([compact(numbers)])], ["chunk", "size", "numbers"])


def permuted(a: np.ndarray, b: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Mix pairs of numbers of ``bits`` bits into a quotient and a remainder of as many; ``restored`` undoes it."""
    mask = np.uint64((1 << bits) - 1)
    quotient = a + mixed(b, 0) & mask
    return quotient, b + mixed(quotient, 1) & mask


def restored(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that ``permuted`` mixed."""
    mask = np.uint64((1 << bits) - 1)
    b = remainder - mixed(quotient, 1) & mask
    return quotient - mixed(b, 0) & mask, b


def mixed(x: np.ndarray, which: int) -> np.ndarray:
    x = x * np.uint64(FACTORS[which])
    return x ^ x >> np.uint64(32)


def sums(quotient: np.ndarray, remainder: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by quotient and remainder and add up equal ones; also says which sum each given entry is part of."""
    order = np.lexsort((remainder, quotient))
    q, r = quotient[order], remainder[order]
    new = np.r_[True, (q[1:] != q[:-1]) | (r[1:] != r[:-1])][:len(q)]
    first = np.flatnonzero(new)
    place = np.empty(len(q), np.int64)
    place[order] = np.cumsum(new) - 1
    return q[first], r[first], np.add.reduceat(n[order], first) if len(q) else n, place


def pairs_of(numbers: np.ndarray, bits: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Where two numbers follow each other in a chunk, and the sums of these pairs."""
    at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    return at, sums(*permuted(numbers[at], numbers[at + 1], bits), np.ones(len(at), np.int64))


def range_edges(quotient: np.ndarray, bits: int, ranges: int) -> np.ndarray:
    """Where each range of quotients begins and ends among sorted ones."""
    return np.searchsorted(quotient, np.array([(i << bits) // ranges for i in range(ranges)] + [1 << bits], np.uint64))


def send_filters(batches: Iterator[pa.RecordBatch], bits: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """(chunk, numbers) batches to a filter for each chunk and range of quotients."""
    for batch in slices(batches, 1):
        _, (q, r, n, _) = pairs_of(unpacked(batch.column(1)[0].as_py()), bits)
        edges = range_edges(q, bits, ranges)
        for part in np.flatnonzero(np.diff(edges)):
            own = slice(edges[part], edges[part + 1])
            steps = np.diff(q[own], prepend=q[own][:1])
            yield pa.record_batch([pa.array([part], pa.int32()), batch.column(0), pa.array([int(q[own][0])], pa.int64()), *[
                pa.array([compact(x)], pa.binary()) for x in (steps, r[own], n[own])]], ["part", "chunk", "first", "steps", "remainders", "counts"])


FILTERS = "part int, chunk long, first long, steps binary, remainders binary, counts binary"


def merge_filters(batches: Iterator[pa.RecordBatch], bits: int, ranges: int, least_count: int) -> Iterator[pa.RecordBatch]:
    """Merge sorted (part, chunk, filter) batches: frequent pairs as (left, right, number, n), and their numbers for each chunk.

    Numbers of different ranges are different, and hardly larger than there are frequent pairs.
    """
    def merged(part: int, rows: list[dict]) -> Iterator[pa.RecordBatch]:
        entries = []
        for row in rows:
            steps = unpacked(row["steps"])
            entries.append((np.cumsum(steps, dtype=np.uint64) + np.uint64(row["first"]), unpacked(row["remainders"]), unpacked(row["counts"]).astype(np.int64)))
        sizes = [len(q) for q, _, _ in entries]
        q, r, n, place = sums(*map(np.concatenate, zip(*entries)))
        frequent = n >= least_count
        number = np.where(frequent, (np.cumsum(frequent) - 1) * ranges + part + 1, 0)
        left, right = restored(q[frequent], r[frequent], bits)
        blank = lambda kind: pa.nulls(len(left), kind)
        yield pa.record_batch([pa.array(left.astype(np.int64)), pa.array(right.astype(np.int64)), pa.array(number[frequent]), pa.array(n[frequent]),
                               blank(pa.int64()), blank(pa.int32()), blank(pa.binary())], MERGED_NAMES)
        none = pa.nulls(1, pa.int64())
        for row, found in zip(rows, np.split(number[place], np.cumsum(sizes)[:-1])):
            yield pa.record_batch([none, none, none, none, pa.array([row["chunk"]]), pa.array([part], pa.int32()), pa.array([compact(found)], pa.binary())], MERGED_NAMES)

    for part, rows in groupby(each_row(batches), key=lambda row: row["part"]):
        yield from merged(part, list(rows))


MERGED = "left long, right long, number long, n long, chunk long, part int, found binary"
MERGED_NAMES = [x.split()[0] for x in MERGED.split(", ")]


def renumber(batches: Iterator[pa.RecordBatch], bits: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """(chunk, size, numbers, answers) batches to the numbers of the frequent pairs, 0 where there is none."""
    for batch in slices(batches, 1):
        numbers = unpacked(batch.column(2)[0].as_py())
        at, (q, _, _, place) = pairs_of(numbers, bits)
        found, edges = np.zeros(len(q), np.int64), range_edges(q, bits, ranges)
        for answer in batch.column(3)[0].as_py():
            found[edges[answer["part"]]:edges[answer["part"] + 1]] = unpacked(answer["found"])
        longer = np.zeros(len(numbers), np.int64)
        longer[at] = found[place]
        yield numbered(batch.column(0), longer)


NUMBERS = "chunk long, size long, numbers binary"


def answered(texts: DataFrame, merged: DataFrame, *columns: str) -> DataFrame:
    """Chunks with all that the merged ranges answered them."""
    answers = merged.where(F.col("chunk").isNotNull()).groupBy("chunk").agg(F.collect_list(F.struct(*columns)).alias("answers"))
    return texts.select("chunk", "size", "numbers").join(answers, "chunk")


def dealt(filters: DataFrame, ranges: int, *order: str) -> DataFrame:
    return filters.repartition(ranges, "part").sortWithinPartitions("part", *order)


def number_of_ranges(texts: DataFrame) -> int:
    return 1 + (texts.agg(F.sum("size")).first()[0] or 0) // RANGE


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to ``most_words`` words that occur at least ``least_count`` times in a language.

    Returns these as ``lang``, ``size``, ``number``, ``left`` and ``right`` (the numbers of the phrases of one word
    less at its start and end), ``phrase`` and ``n``; and the number of all words of each language: ``lang``, ``total``.
    """
    texts = freeze(docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(number_words, CHUNKS), "chunks")
    words = texts.select("chunk", F.explode("words").alias("own")).select("chunk", "own.*")
    totals = words.groupBy("lang").agg(F.sum("total").alias("total"))
    ranges = number_of_ranges(texts)
    sent = words.select("chunk", "lang", "words", "numbers", "counts").mapInArrow(
        partial(send_words, ranges=ranges), "part int, chunk long, lang string, words array<string>, numbers binary, counts binary")
    merged = freeze(dealt(sent, ranges, "lang").mapInArrow(partial(merge_words, ranges=ranges, least_count=least_count),
                                                           "lang string, word string, number long, n long, chunk long, own binary, found binary"), "merged")
    none = F.lit(None).cast("long")
    found = [merged.where(F.col("chunk").isNull()).select("lang", F.lit(1).alias("size"), "number", none.alias("left"), none.alias("right"),
                                                          F.col("word").alias("phrase"), "n")]
    texts = freeze(answered(texts, merged, "own", "found").mapInArrow(translate_words, NUMBERS), "numbers")
    for size in range(2, most_words + 1):
        largest = found[-1].agg(F.max("number")).first()[0] or 1
        how = {"bits": largest.bit_length(), "ranges": number_of_ranges(texts)}
        filters = texts.select("chunk", "numbers").mapInArrow(partial(send_filters, **how), FILTERS)
        merged = freeze(dealt(filters, how["ranges"]).mapInArrow(partial(merge_filters, **how, least_count=least_count), MERGED), "merged")
        start = found[-1].select(F.col("number").alias("left"), "lang", F.col("phrase").alias("start"))
        end = found[-1].select(F.col("number").alias("right"), F.substring_index("phrase", " ", -1).alias("end"))
        pairs = merged.where(F.col("chunk").isNull()).select("left", "right", "number", "n")
        found.append(freeze(pairs.join(start, "left").join(end, "right").select(
            "lang", F.lit(size).alias("size"), "number", "left", "right", F.concat_ws(" ", "start", "end").alias("phrase"), "n"), "phrases"))
        if size < most_words:
            texts = freeze(answered(texts, merged, "part", "found").mapInArrow(partial(renumber, **how), NUMBERS), "numbers")
    return reduce(DataFrame.union, found), totals


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of several words with ``l`` and ``r``, the counts of both parts at their weakest cut, and ``score``: 1000 * n * total / (l * r)."""
    part = lambda start, n: F.array_join(F.slice(F.split("phrase", " "), start, n), " ")
    cuts = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "size", "number", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("start"),
        part(F.col("k") + 1, F.col("size")).alias("end"))
    count = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    counted = cuts.join(count("start", "l"), ["lang", "start"]).join(count("end", "r"), ["lang", "end"]).join(totals, "lang")
    big = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", big("a") * big("total") * 1000, big("l") * big("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return counted.groupBy("lang", "size", "number", "phrase", "a", "total").agg(weakest.alias("cut")).select(
        "lang", "size", "number", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def collocations(docs: DataFrame, listed: int = LISTED) -> DataFrame:
    """The ``listed`` phrases of each language (null: "und") that stick together most: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have two to five words, don't cross punctuation or line ends, and occur ``a`` >= 100 times. Of phrases
    inside longer ones that are as frequent, only the longest counts. Equal scores are ordered by ``a``, then by phrase.
    A null text is empty.
    """
    phrases, totals = frequent_phrases(docs)
    stored = freeze(phrases, "phrases")
    longer = stored.where("size > 2").select((F.col("size") - 1).alias("size"), F.explode(F.array("left", "right")).alias("number"), F.col("n").alias("a"))
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    # First within parts of a language, so that no task orders all its phrases.
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = scored(stored, totals).join(longer, ["size", "number", "a"], "left_anti").withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= listed)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_documents(spark, sf_dir))
