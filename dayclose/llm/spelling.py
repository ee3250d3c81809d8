"""Group spelling variants: words that differ by one letter.

If one word turns into another by a single edit, either its first or its second half is unchanged. The
vocabulary is cut into groups of words that share a half, and each group gets a full-text (FM) index. A
search matches the shared half exactly and goes on across the other half with one error allowed,
narrowing an interval of suffix ranks with each letter. Halves are matched from their outer end inwards:
from the last letter, or, for a shared first half, in an index of the reversed words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclose.llm.frames import lower_ascii
from dayclose.session import freeze

LEAST_CHARS = 5
LEAST_COUNT = 3

# A form must be so many times as frequent as its variant.
FORM_RATIO = 2

# Words in one index, about. Larger groups get several.
INDEXED = 50_000

# Ends of words as written, and of words turned round.
FORWARD, BACKWARD = "<", ">"

Intervals = tuple[np.ndarray, np.ndarray]


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) of each run of letters (A-Z, a-z, U+00C0 to U+00FF) in all texts, with A-Z in lower case."""
    runs = F.split(lower_ascii(F.col(text_col)), "[^a-zÀ-ÿ]+")
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).where("word != ''")


class Index:
    """An FM-index over ``words``, which must be sorted and distinct. Symbol 0 stands before and after each word."""

    def __init__(self, words: list[str]):
        self.words = words
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.letters, symbols = np.unique(codes, return_inverse=True)
        n = len(codes) + len(words) + 1
        text, letter = np.zeros(n, np.int64), np.ones(n, bool)
        letter[np.r_[0, np.cumsum(sizes + 1)]] = False
        text[letter] = symbols + 1
        last_letters = self.symbol_before_each(text, letter)
        # Rows by symbol, then rank: the place of (symbol, row) is the rank of the suffix that begins one symbol earlier.
        self.n = n + 1
        self.last = last_letters
        places = last_letters * self.n + np.arange(n)
        places[0] = n  # nothing stands before the first suffix; this sorts behind all real ends of words
        self.places = np.sort(places)

    @staticmethod
    def symbol_before_each(text: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The symbol before each suffix, in the order of suffixes. Ranks by prefixes double their length each time."""
        n = len(text)
        rank = np.where(letter, text + n, np.cumsum(~letter) - 1)
        width = 1
        while True:
            order = np.argsort(rank, kind="stable")
            new = np.r_[False, np.diff(rank[order]) != 0]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new)
            if new[1:].all():
                return text[order - 1]
            rank = rank * n + np.r_[rank[width:], np.zeros(min(width, n), np.int64)]
            width *= 2

    def before(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> Intervals:
        """The suffixes that begin with ``symbol`` and go on as one in [low, high)."""
        return np.searchsorted(self.places, symbol * self.n + low), np.searchsorted(self.places, symbol * self.n + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an interval's number and a letter that stands before one of its suffixes."""
        size, n = high - low, len(self.letters)
        small = np.flatnonzero(size <= n)
        at = np.repeat(small, size[small])
        rows = np.arange(len(at)) - np.repeat(np.cumsum(size[small]) - size[small], size[small]) + low[at]
        found = np.unique(at * (n + 1) + self.last[rows])
        large = np.flatnonzero(size > n)
        found = np.r_[found[found % (n + 1) > 0], (large[:, None] * (n + 1) + np.arange(1, n + 1)).reshape(-1)]
        return found // (n + 1), found % (n + 1)

    def one_edit_away(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of word numbers: each of ``asked``, and those that have one other or one more letter before its last ``exact``."""
        sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        symbols = np.searchsorted(self.letters, np.frombuffer("".join(self.words).encode("utf-32-le"), np.uint32)) + 1
        start = (np.cumsum(sizes) - sizes)[asked]
        left = sizes[asked]  # letters still to be matched
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.words) + 1)
        whole = np.arange(len(asked))
        out = []
        # With one error: word, letters left and interval.
        edited = [np.empty(0, np.int64)] * 4
        inner = left - exact
        while len(whole) or len(edited[0]):
            query, rest, a, b = edited
            done = rest == 0
            first, end = self.before(np.zeros(done.sum(), np.int64), a[done], b[done])
            hit = end > first
            out.append(np.stack([asked[query[done]][hit], first[hit]]))
            query, rest, a, b = query[~done], rest[~done] - 1, a[~done], b[~done]
            a, b = self.before(symbols[start[query] + rest], a, b)
            edited = [x[b > a] for x in (query, rest, a, b)]

            free = left[whole] <= inner[whole]
            at, letter = self.letters_before(low[free], high[free])
            query = whole[free][at]
            a, b = self.before(letter, low[free][at], high[free][at])
            there, more = b > a, left[query] > 0
            other = there & more
            other[more] &= symbols[start[query[more]] + left[query[more]] - 1] != letter[more]
            edited = [np.concatenate(x) for x in zip(edited, (query[there], left[query[there]], a[there], b[there]),
                                                     (query[other], left[query[other]] - 1, a[other], b[other]))]

            goes_on = left[whole] > 0
            whole, low, high = whole[goes_on], low[goes_on], high[goes_on]
            left[whole] -= 1
            low, high = self.before(symbols[start[whole] + left[whole]], low, high)
            alive = high > low
            whole, low, high = whole[alive], low[alive], high[alive]
        return tuple(np.concatenate(out, axis=1))


def near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs within each group of sorted (half, part, word, n, exact, asked, listed) batches, several small groups at a time."""
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        word, n, exact, asked, listed = (rows.column(i).combine_chunks() for i in range(2, 7))
        texts = word.to_pylist()
        # A word that isn't listed in this part of its group is only looked for; it gets a place too, and its finds count.
        known = sorted(set(texts))
        number = {w: i for i, w in enumerate(known)}
        places = np.fromiter(map(number.__getitem__, texts), np.int64, len(texts))
        counts, here = np.zeros(len(known), np.int64), np.zeros(len(known), bool)
        counts[places] = n.to_numpy()
        here[places[listed.to_numpy(zero_copy_only=False)]] = True
        ask = asked.to_numpy(zero_copy_only=False)
        a, b = Index(known).one_edit_away(places[ask], exact.to_numpy()[ask])
        a, b = a[here[b]], b[here[b]]
        names = pa.array(known, pa.string())
        return pa.record_batch([names.take(pa.array(a)), pa.array(counts[a]), names.take(pa.array(b)), pa.array(counts[b])], ["a", "n_a", "b", "n_b"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= INDEXED:
            rows = pa.Table.from_batches(held).combine_chunks()
            half, part = rows.column(0), rows.column(1)
            same = np.logical_and(half.to_numpy() == half[-1].as_py(), part.to_numpy() == part[-1].as_py())
            whole = int(np.argmax(same))
            if whole:
                yield pairs(rows.slice(0, whole))
                held, size = rows.slice(whole).to_batches(), size - whole
    if size:
        yield pairs(pa.Table.from_batches(held))


def halves(words: DataFrame) -> DataFrame:
    """Each word once for each half by which it can be found: that of its own length and that of a word one letter shorter."""
    size, word = F.length("word"), F.col("word")

    def rows(text: Column, half_of) -> Column:
        own, shorter = half_of(size), half_of(size - 1)
        as_row = lambda exact, asked: F.struct(text.alias("word"), exact.cast("int").alias("exact"), F.lit(asked).alias("asked"))
        return F.when(own == shorter, F.array(as_row(own, True))).otherwise(F.array(as_row(own, True), as_row(shorter, False)))

    first = rows(F.concat(F.reverse(word), F.lit(BACKWARD)), lambda n: F.floor(n / 2) + 1)
    second = rows(F.concat(word, F.lit(FORWARD)), lambda n: F.ceil(n / 2) + 1)
    out = words.select("n", F.explode(F.concat(first, second)).alias("row")).select("n", "row.*")
    return out.withColumn("half", F.xxhash64(F.right(F.col("word"), F.col("exact"))))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct; ``word``, ``n``) that differ by one inserted, deleted or replaced character, in both orders.

    Returns ``word``, ``near`` and ``n``, the count of ``near``.
    """
    rows = halves(words)
    large = rows.groupBy("half").count().where(F.col("count") > INDEXED).select("half", F.ceil(F.col("count") / INDEXED).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = (rows.join(large, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("listed", F.col("part") == own).where("asked or listed"))
    found = (dealt.select("half", "part", "word", "n", "exact", "asked", "listed").repartition("half", "part").sortWithinPartitions("half", "part")
             .mapInArrow(near_in_groups, "a string, n_a long, b string, n_b long"))
    turned = F.col("a").endswith(BACKWARD)
    plain = lambda c: F.when(turned, F.reverse(F.rtrim(F.col(c), F.lit(BACKWARD)))).otherwise(F.rtrim(F.col(c), F.lit(FORWARD)))
    named = found.select(plain("a").alias("a"), "n_a", plain("b").alias("b"), "n_b")
    pair = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("n"))
    both = F.array(pair("a", "b", "n_b"), pair("b", "a", "n_a"))
    return named.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """For each (word, form) the last of its forms' forms: ``word``, ``root``.

    Each round doubles the number of steps taken. Forms are at least twice as frequent as their variants, so
    no chain has more than 63 steps.
    """
    roots = freeze(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = freeze(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if stepped.where("moved").isEmpty():
            return stepped.select("word", "root")
        roots = stepped.drop("moved")


def spelling_groups(runs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Group the words of a text collection, given one row for each occurrence in column ``word``.

    Only words of ``least_chars`` characters and ``least_count`` occurrences take part. A word's ``form`` is the
    most frequent of the words one edit away (the smallest of equals) if that is at least twice as frequent.
    Returns ``word``, ``form``, ``root`` (the last form of its form and so on; the word itself if it has none),
    ``n``, ``n_near`` (words one edit away) and ``form_n``. Null words are left out.
    """
    words = freeze(runs.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    stored = freeze(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(stored.where(F.col("form").isNotNull()))
    return stored.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
