"""Text quality by weak supervision.

Simple rules vote that a text is good or bad, or abstain. No rule decides alone: expectation
maximisation estimates from all documents how often each rule votes so on good and on bad texts,
and a text stays if its votes make it more likely good than bad.
"""

from __future__ import annotations

from functools import reduce
from math import exp, inf, log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import SPACES, read_documents, words_of
from dayclose.session import freeze

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_letters", "n_small", "n_unbroken")

# Rule: a measure, what it is divided by, and the ranges that speak for running prose and against it. Elsewhere
# the rule abstains. The rules look at different things but overlap: a text in capitals, say, has hardly a word
# that begins with a small letter, and a table of symbols few letters.
RULES = (
    ("n_symbols", "word_chars", None, (0.05, inf)),
    ("n_letters", "word_chars", None, (0.0, 0.7)),
    ("n_capitals", "word_chars", None, (0.25, inf)),
    ("n_small", "n_words", (0.5, 1.0), (0.0, 0.5)),
    ("n_dup_lines", "n_lines", None, (0.35, inf)),
    ("n_repeat_words", "n_words", None, (0.15, inf)),
    ("n_unbroken", "word_chars", None, (0.2, inf)),
    ("word_chars", "n_words", (3.5, 8.0), None),
)

EM_ROUNDS = 100

# Where learning begins: the share of good texts, and how often a rule approves, abstains and objects on good and
# on bad ones. These rates count half as much as the texts of the corpus, so that a rule which objects where
# others do gains weight, and one that objects alone loses it.
PRIOR_GOOD = 0.93
PRIOR_WEIGHT = 2.0
VOTES_ON_GOOD = {1: 0.7, 0: 0.25, -1: 0.05}
VOTES_ON_BAD = {1: 0.25, 0: 0.55, -1: 0.2}


def with_measures(docs: DataFrame, text_col: str = "text", prefix: str = "_q_") -> DataFrame:
    """Add the measures of each whole text, their names prefixed. Null counts as the empty text, whose measures are 0."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    name = lambda x: F.col(prefix + x)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    removed = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    out = docs.withColumns({prefix + "words": words_of(F.col(text_col)), prefix + "lines": lines})
    n = F.size(name("words"))
    windows = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(name("words"), i, WINDOW))))
    out = out.withColumns({
        prefix + "windows": windows,
        prefix + "n_words": n.cast("long"),
        prefix + "word_chars": F.length(F.array_join(name("words"), "")).cast("long"),
        prefix + "n_symbols": removed("[#*$%&|<>]+"),
        prefix + "n_capitals": removed(r"\p{Lu}+"),
        prefix + "n_letters": removed(r"\p{L}+"),
        prefix + "n_small": F.regexp_count(text, F.lit(r"(?<!\S)[\p{Ll}\p{Lo}]")).cast("long"),  # letters without case count as small
        prefix + "n_unbroken": removed("[!-~]{41,}"),
        prefix + "n_lines": F.size(name("lines")).cast("long"),
        prefix + "n_dup_lines": (F.size(name("lines")) - F.size(F.array_distinct(name("lines")))).cast("long"),
    })
    # Equal windows are neighbours once sorted; texts without any skip the sort.
    repeats = F.size(F.array_distinct(name("windows"))) < F.size(name("windows"))
    placed = F.sort_array(F.transform(name("windows"), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn(prefix + "sorted", F.when(repeats, placed))
    same = lambda x, i: (x["h"] == F.get(name("sorted"), i - 1)["h"]) | (x["h"] == F.get(name("sorted"), i + 1)["h"])
    starts = F.sort_array(F.transform(F.filter(name("sorted"), lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda acc, i: F.struct(
        (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")), lambda acc: acc["n"])
    out = out.withColumn(prefix + "n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return out.drop(*[prefix + x for x in ("words", "lines", "windows", "sorted")])


def votes(prefix: str = "_q_") -> list[Column]:
    """Each rule's vote: 1 good, -1 bad, 0 if it abstains, as every rule does on a text without words."""
    out = []
    for measure, per, good, bad in RULES:
        share = F.col(prefix + measure) / F.nullif(F.col(prefix + per), F.lit(0))
        within = lambda limits: share.between(*limits) if limits else F.lit(False)
        out.append(F.when(within(good), 1).when(within(bad), -1).otherwise(0))
    return out


def learn_rules(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Estimate rule accuracies from counts of vote patterns by expectation maximisation.

    Returns the log-odds of a good text before any vote, and for each rule what each vote, abstentions too, adds to them.
    """
    good, bad = [VOTES_ON_GOOD] * len(RULES), [VOTES_ON_BAD] * len(RULES)
    odds = log(PRIOR_GOOD / (1 - PRIOR_GOOD))
    total = sum(n for _, n in patterns)
    for _ in range(EM_ROUNDS):
        adds = [{vote: log(g[vote] / b[vote]) for vote in g} for g, b in zip(good, bad)]
        likely = [(pattern, n, 1 / (1 + exp(-odds - sum(a[v] for a, v in zip(adds, pattern))))) for pattern, n in patterns]
        n_good = sum(n * p for _, n, p in likely)

        def shares(before: dict[int, float], rule: int, texts: float, good_ones: bool) -> dict[int, float]:
            seen = {v: sum(n * (p if good_ones else 1 - p) for pattern, n, p in likely if pattern[rule] == v) for v in before}
            known = PRIOR_WEIGHT * texts + 1
            return {v: (seen[v] + known * before[v]) / (texts + known) for v in before}

        good = [shares(VOTES_ON_GOOD, i, n_good, True) for i in range(len(RULES))]
        bad = [shares(VOTES_ON_BAD, i, total - n_good, False) for i in range(len(RULES))]
    return odds, adds


def judge(docs: DataFrame, text_col: str = "text", prefix: str = "_q_", keep_text: bool = True) -> DataFrame:
    """Add to each row its measures, ``quality`` (probability that the text is good), ``base_failed`` and ``kept``.

    All new names are prefixed. Texts under 20 words, or with over 30% of their words in repeated
    passages, fail whatever the rules say. ``keep_text`` says whether the text stays in the result. The measures are stored once; only counts of vote
    patterns, at most three to the number of rules, reach the driver.
    """
    measured = with_measures(docs, text_col, prefix)
    if not keep_text:
        measured = measured.drop(text_col)
    rule_votes = [prefix + f"vote{i}" for i in range(len(RULES))]
    stored = freeze(measured.withColumns(dict(zip(rule_votes, votes(prefix)))), "quality")
    counts = stored.groupBy(*rule_votes).count().collect()
    prior, adds = learn_rules([(tuple(row[:-1]), row[-1]) for row in counts])
    odds = reduce(add, [F.when(F.col(v) == 1, a[1]).when(F.col(v) == -1, a[-1]).otherwise(a[0]) for v, a in zip(rule_votes, adds)], F.lit(prior))
    n, repeated = F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words")
    failed = (n < LEAST_WORDS) | (repeated * 100 > n * int(MOST_REPEATED * 100))
    quality = 1 / (1 + F.exp(-odds))
    return stored.withColumns({prefix + "quality": quality, prefix + "base_failed": failed,
                               prefix + "kept": ~failed & (quality >= 0.5)}).drop(*rule_votes)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text is kept, with their columns as they were."""
    return judge(docs, text_col).where(F.col("_q_kept")).select(*docs.columns)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents: their measures, the fixed limits and the verdict of the weighted rules."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return judge(docs, keep_text=False).select("doc_id", *[F.col("_q_" + x).alias(x) for x in (*MEASURES[:5], "base_failed", "kept", "quality")])
