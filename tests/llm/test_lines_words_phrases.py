"""Repeated lines, spelling variants and phrases against plain versions, on small documents with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import texts as T

from dayclose.llm import line_repeats, phrases, spelling

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(CAPITALS, CAPITALS.lower())


def shared_lines(spark):
    """Texts of lines from a small stock, written in several ways; one line is in most documents."""
    rng = random.Random(8)
    stock = [T.prose(rng, 12).replace("\n", " ")[:rng.choice([30, 39, 40, 41, 90])] for _ in range(40)]
    hot = "this line stands in nearly every document, often twice"
    texts = []
    for _ in range(300):
        lines = [rng.choice([str, str.upper, lambda x: f"\t {x}\r"])(rng.choice(stock)) for _ in range(rng.randint(0, 9))] + [hot] * rng.randint(0, 2)
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", "\n" * 5000 + hot + "\n" * 70 + hot]
    rows = [(i, t, "keep", i) for i, t in enumerate(texts)] + [(7, texts[7], "keep", 7), (7, hot + "\nother", None, 0), (None, hot, "keep", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, _kept string, hash long")


def plain_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    order = lambda i: -1 if i is None else i
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    stays = lambda i, line: len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == order(i)
    return [(i, "\n".join(line for line in (text or "").split("\n") if stays(i, line))) for i, text in rows]


def test_lines_stay_in_the_last_document_only(spark):
    docs = shared_lines(spark)
    out = line_repeats.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    by_text = lambda r: (r[0] is not None, r[0] or 0, r[1])
    want = plain_lines([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(((r.doc_id, r.text or "") for r in out.collect()), key=by_text) == sorted(want, key=by_text)
    assert out.where("text is null").count() == 1


def plain_groups(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())


@pytest.mark.parametrize("indexed", [50_000, 40])
def test_words_one_edit_apart_are_found(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)  # small ones make groups of several indexes
    rng = random.Random(2)
    words = ["".join(rng.choices("abÿ", k=rng.randint(4, 8))) for _ in range(500)] + ["a" * 700, "a" * 701, "abcdefghij", "bcdefghij", "abcdefghijk"]
    counts = Counter({w: rng.choice([2, 3, 4, 7, 15, 40]) for w in words})
    runs = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_groups(runs).collect())
    assert got == plain_groups(counts)


def test_runs_of_letters(spark):
    rows = [(1, "Don't ÉTÉ-été x2y İa\n"), (2, None), (3, "42"), (None, "ok")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in spelling.letter_runs(docs.where("doc_id > 0")).collect()) == sorted(
        (i, w.translate(LOWER)) for i, t in rows[:3] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def plain_collocations(rows, listed):
    n, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            n.update((lang or "und", *words[i:i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    found = {p: a for p, a in n.items() if len(p) > 2 and a >= 100}
    inside = {(p[0], *p[i:j]) for p in found for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and n[(p[0], *p[i:j])] <= found[p]}
    out = defaultdict(list)
    for p, a in found.items():
        if p not in inside:
            score, k = min((1000 * a * total[p[0]] // (n[p[:k]] * n[(p[0], *p[k:])]), k) for k in range(2, len(p)))
            out[p[0]].append((-score, -a, " ".join(p[1:]).encode(), n[p[:k]], n[(p[0], *p[k:])]))
    return sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, all_ in out.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(all_)[:listed], 1))


def test_phrases_that_stick_together(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 20_000)
    monkeypatch.setattr(phrases, "RANGE", 3_000)
    rng = random.Random(3)
    idioms = ["by and large", "once upon a time there was", "São Paulo", "a a a a"]
    some = lambda: " ".join(rng.choice([*idioms, "The", "cat", "sat\ton", "and, well", "x.", "\x1f  y", "été"]) for _ in range(rng.randint(1, 30)))
    rows = [(rng.choice(["en", "en", "fr", None]), some(), i) for i in range(900)] + [("en", None, 0), ("de", "", 0), ("en", "a " * 5000, 0)]
    docs = spark.createDataFrame(rows, "lang string, text string, number int")
    want = plain_collocations([r[:2] for r in rows], 40)
    assert sorted(tuple(r) for r in phrases.collocations(docs, 40).collect()) == want and len(want) > 20


@pytest.mark.parametrize("bits", [1, 7, 33, 63])
def test_no_pair_is_lost_in_a_filter(bits):
    a, b = np.random.default_rng(bits).integers(0, 2**bits, (2, 1000), dtype=np.uint64)
    quotient, remainder = phrases.permuted(a, b, bits)
    assert max(quotient.max(), remainder.max()) < 2**bits
    again = phrases.restored(quotient, remainder, bits)
    assert (again[0] == a).all() and (again[1] == b).all()
    assert (phrases.unpacked(phrases.compact(a)) == a).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert line_repeats.drop_repeated_lines(none).count() == 0
    assert spelling.spelling_groups(spelling.letter_runs(none)).count() == 0
    assert phrases.collocations(none).count() == 0
