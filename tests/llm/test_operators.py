"""Each text operator against a plain version of itself, on small documents with odd rows."""

import random
import re
import zlib

import numpy as np
import pytest
import texts as T
import xxhash
from tokenizers import Tokenizer

from dayclose.llm import (bpe, byte_classifier, byte_repeats, decontaminate, lexicon, personal_data, quality_rules, shards, simhash,
                          token_files, word_repeats)


@pytest.fixture(scope="module")
def docs(spark):
    return T.documents(spark).cache()


def test_a_lexicon_finds_its_words_and_no_others(tmp_path):
    words = {w: w.encode()[::-1] for w in ["a", "ab", "abc", "bc", "xbc", "tion", "nation", "été"]}
    (tmp_path / "lexicon").write_bytes(lexicon.compile_lexicon(words))
    found = lexicon.Lexicon(str(tmp_path / "lexicon"))
    assert {w: found.find(w) for w in words} == words
    assert [found.find(w) for w in ("", "b", "nat", "abcd", "ét")] == [None] * 5


@pytest.mark.parametrize("lexicon_words", [0, 50])
def test_ids_and_decoded_texts_are_the_tokenizers_own(docs, lexicon_words):
    path = bpe.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = [(i, ids := tokenizer.encode(t, add_special_tokens=False).ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, t in T.rows_of(docs)]
    rows = bpe.encode_documents(docs, path, decode=True, lexicon_words=lexicon_words).collect()
    got = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in rows]
    key = lambda r: (r[0] is not None, r[0] or 0, r[2])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_token_files_hold_all_ids_in_order(spark, docs, scratch):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    tokenizer, at, want = Tokenizer.from_file(path), 0, []
    for i, text in sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    token_files.write_token_files(docs, f"{scratch}/ids", path)
    stored = token_files.read_token_files(spark, f"{scratch}/ids")
    got = [tuple(r) for r in token_files.token_positions(stored).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    assert stored.where("doc_id = 7").count() == 1


def test_positions_hold_when_a_file_is_read_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setitem(token_files.ORC_OPTIONS, "orc.stripe.size", "10000")
    rows = spark.range(60_000).selectExpr("cast(null as long) as doc_id", "if(id % 3 = 0, concat('number ', id * id), null) as text")
    token_files.write_token_files(rows, f"{scratch}/ids", bpe.tokenizer_file("byte_bpe_50k.json"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        stored = token_files.read_token_files(spark, f"{scratch}/ids")
        assert stored.rdd.getNumPartitions() > stored.select("part").distinct().count()
        found = sorted((r.start, r.n_tokens) for r in token_files.token_positions(stored).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [start for start, _ in found] == np.cumsum([0] + [n for _, n in found[:-1]]).tolist()


def plain_personal_data(text):
    def luhn(number):
        twice = [2 * int(d) for d in number[-2::-2]]
        return (sum(map(int, number[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15))
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if valid(m[0]))


def test_personal_data_is_found_and_masked(docs):
    found = personal_data.with_spans(docs).collect()
    for r in found:
        assert [(s.start, s.rank, s.kind, s.end) for s in r.spans if s.rank < 4] == plain_personal_data(r.text or "")
    assert {s.kind for r in found for s in r.spans} == {"email", "ip", "card", "phone", "iban"}
    masked = personal_data.redact(docs)
    assert masked.columns == docs.columns
    for r in masked.where("text like 'write to%'").collect():
        assert r.text == "write to [email] or [email][email], card [card], not 4111 1111 1111 1112"


def test_very_many_matches_in_one_text(spark):
    # Addresses and numbers made up for the test; some overlap.
    parts = [f"a{i}@b.org" if i % 3 else f"é 10.0.{i % 300}.1 ssn 123-45-{1000 + i}, 123-45-{2000 + i % 7000}" for i in range(1000)]
    text = " ".join(parts) + " a+49123456789@b.org end"
    docs = spark.createDataFrame([(1, text), (2, " ".join(f"m{i}@b.org" for i in range(20_000)))], "doc_id long, text string").cache()
    spans = personal_data.with_spans(docs).where("doc_id = 1").first().spans
    assert [(s.start, s.rank, s.kind, s.end) for s in spans if s.rank < 4] == plain_personal_data(text)
    want, at = "", 0
    for s in spans:
        if s.start >= at:
            want += text[at:s.start] + f"[{s.kind}]"
        at = max(at, s.end)
    masked = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert masked == {1: want + text[at:], 2: " ".join(["[email]"] * 20_000)}


def test_account_numbers_end_before_the_next_word(spark):
    # Specimen numbers, in sentences made up for the test.
    texts = {"ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": "[iban] BIC CAIXESBB", "BE68 5390 0754 7034 BIC X": "[iban] BIC X",
             "AT61 1904 3002 3457 3201 SWIFT": "[iban] SWIFT", "to NO9386011117947 NOW": "to [iban] NOW",
             "BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32 OK": "[iban] [iban] OK", "NR12 3456 7890 BE68 5390 0754 7034": "NR12 3456 7890 [iban]",
             "BE68 5390 0754 7035 BIC": "BE68 5390 0754 7035 BIC"}
    masked = personal_data.redact(spark.createDataFrame([(t, w) for t, w in texts.items()], "text string, want string"))
    assert [r.text for r in masked.collect()] == [r.want for r in masked.collect()]


def test_repeated_bytes_go(docs):
    want = [(i, len(p), sum(g), sum(a and not b for a, b in zip(g, [False, *g])), bytes(c for c, out in zip(p, g) if not out))
            for i, p, g in T.repeated(T.rows_of(docs), str.encode, 100, inside=True)]
    got = [(r[0], *r[1:4], bytes(r[4])) for r in byte_repeats.remove_repeated_bytes(docs).collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_repeated_passages_go(docs):
    want = [(i, len(p), sum(g), " ".join(w for w, out in zip(p, g) if not out)) for i, p, g in T.repeated(T.rows_of(docs), T.WORD.findall, 13, inside=False)]
    got = [tuple(r) for r in word_repeats.remove_repeated_passages(docs).collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_a_change_inside_a_recurring_phrase_stays(spark):
    # Made-up forms: one line over and over, in the second document of each pair with another value in the middle.
    rng, rows = random.Random(4), []
    for i in range(150):
        line = T.prose(rng, rng.randint(4, 9)).replace("\n", " ")
        lines = [f"{line} {i}"] * 20
        rows += [(2 * i, "\n".join(lines)), (2 * i + 1, "\n".join([*lines[:10], f"{line} changed{i}", *lines[11:]]))]
    forms = spark.createDataFrame(rows, "doc_id long, text string")
    want = {i: bytes(c for c, out in zip(p, g) if not out) for i, p, g in T.repeated(rows, str.encode, 100, inside=True)}
    assert {r.doc_id: bytes(r.kept) for r in byte_repeats.remove_repeated_bytes(forms).collect()} == want
    want = {i: " ".join(w for w, out in zip(p, g) if not out) for i, p, g in T.repeated(rows, T.WORD.findall, 13, inside=False)}
    assert {r.doc_id: r.kept for r in word_repeats.remove_repeated_passages(forms).collect()} == want


def plain_fingerprint(text):
    words = T.WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    groups = simhash.near_groups(docs).collect()
    prints = sorted(plain_fingerprint(text) for _, text in T.rows_of(docs))
    assert sorted(r.fingerprint % 2**64 for r in groups) == prints
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.root for r in groups})


def test_components_have_the_smallest_known_id(spark, docs):
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(None, "one text with a copy"), (901, "one text with a copy"), (None, "some other words twice"), (900, "some other words twice"),
         (None, "alone without any id")] + [(i, "very many copies of this") for i in range(2000, 2900)], "doc_id long, text string"))
    texts = [(r.doc_id, plain_fingerprint(r.text or "")) for r in rows.collect()]
    groups = []
    for number in {p for _, p in texts}:
        near = [g for g in groups if any((number ^ p).bit_count() <= 3 for p in g)]
        groups = [g for g in groups if g not in near] + [{number}.union(*near)]
    component = {p: min((i for i, q in texts if q in g and i is not None), default=None) for g in groups for p in g}
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.with_components(simhash.near_groups(rows)).collect()]
    assert sorted(got, key=str) == sorted(((i, p, component[p]) for i, p in texts), key=str)


@pytest.mark.parametrize("n", [5, 40, 3000])
def test_all_near_fingerprints_are_linked(spark, n):
    rng = random.Random(n)
    centres = [rng.getrandbits(64) for _ in range(max(1, n // 20))]
    points = np.unique(np.array([rng.choice(centres) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for _ in range(n)], np.uint64))
    root = {int(p): int(p) for p in points}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in points:
        for b in points[np.bitwise_count(points ^ a) <= 3]:
            root[find(int(a))] = find(int(b))
    groups = {}
    for p in root:
        groups.setdefault(find(p), set()).add(p)
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    got = {}
    for r in simhash.connected_components(simhash.near_links(frame)).collect():
        got.setdefault(r.root, {r.root % 2**64}).add(r.node % 2**64)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_quality_measures_and_verdicts(spark, docs):
    def plain(text):
        words = T.WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if T.WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    small = docs.where("length(text) < 4000 or text is null")
    for r in quality_rules.with_measures(small).collect():
        assert tuple(r["_q_" + m] for m in quality_rules.MEASURES[:5]) == plain(r.text or "")
    rng = random.Random(3)
    good = [T.prose(rng, 60) for _ in range(30)]
    bad = [" ".join(w + "%%%" for w in T.prose(rng, 60).split()), T.prose(rng, 60).upper(), "again and again " * 30, "few words"]
    rows = [(i, t, None, None, "w", 1) for i, t in enumerate(good + bad)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, T.SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30)) and kept.columns == docs.columns


@pytest.mark.parametrize("n_bad", [1, 50, 150])
def test_verdicts_do_not_depend_on_how_common_a_defect_is(spark, n_bad):
    rng = random.Random(6)
    good = [T.prose(rng, 60) for _ in range(95)]
    good += [" ".join(w if i % 3 else w.upper() for i, w in enumerate(T.prose(rng, 60).split())) for _ in range(5)]  # one objection: many capitals
    bad = [T.prose(rng, 60).upper() for _ in range(n_bad)]
    kept = quality_rules.keep_good(spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(100))


def test_learned_accuracies_decide(spark):
    """One text with some capitals and symbols, in two collections: there, such texts are junk in one, and often harmless in the other."""
    rng = random.Random(12)
    prose = lambda: T.prose(rng, 60).split()
    capitals = lambda words: [w if i % 3 else w.upper() for i, w in enumerate(words)]
    symbols = lambda words: [w + "#" * (i % 2) for i, w in enumerate(words)]
    the_text, good = capitals(symbols(prose())), [prose() for _ in range(500)]
    junk = [[w.upper() for w in prose()] for _ in range(70)] + [[w + "%%%" for w in prose()] for _ in range(70)]
    harmless = [capitals(prose()) for _ in range(250)] + [symbols(prose()) for _ in range(250)]

    def kept(others):
        texts = [" ".join(words) for words in [the_text, *good, *others]]
        return quality_rules.keep_good(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 0").count()

    assert (kept(junk), kept(harmless)) == (0, 1)


def test_prose_without_blanks_is_not_dropped_for_long_words(spark):
    rng = random.Random(13)
    # Made up: lines of 60 ideographs, a blank after each.
    texts = ["。 ".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(60)) for _ in range(30)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts + [T.prose(rng, 60) for _ in range(100)])), "doc_id long, text string")
    assert quality_rules.keep_good(docs).count() == 120


def test_items_are_found_in_documents(spark, docs):
    text = next(t for _, t in T.rows_of(docs) if len(T.WORD.findall(t)) > 1000)
    words = text.split()
    other = words[300:320] + ["changed"] + words[320:321]
    items = spark.createDataFrame([(1, " ".join(words[200:240])), (2, " ".join(other).upper()), (3, "a b c d e f g"), (4, "not there"), (5, None), (6, " "),
                                   (7, "same words same"), (8, " ".join(words[10:12])), (9, "x"), (None, " ".join(words[50:60])), (None, " ".join(words[70:73])),
                                   (1, " ".join(words[200:240]))], "item_id long, text string")

    def shingles(text, size=5):
        words = T.WORD.findall(text.lower())
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    want = []
    for item in set(items.collect()):
        size = min(5, len(T.WORD.findall(item.text or "")))
        own = shingles(item.text, size) if size else set()
        want += {(i, t, item.item_id) for i, t in T.rows_of(docs) if own and len(own & shingles(t, size)) >= 0.8 * len(own)}
    want = sorted((str(i), str(item)) for i, _, item in want)
    assert sorted((str(r.doc_id), str(r.item_id)) for r in decontaminate.leaks(docs, items).collect()) == want
    assert {item for _, item in want} == {"1", "2", "7", "8", "9", "None"}
    assert decontaminate.drop_leaks(docs, items.where("item_id < 3")).count() == docs.count() - 1


@pytest.mark.parametrize("n", [1, 3, 8])
def test_shards_have_equal_bytes_and_gapless_slots(spark, n):
    rng = random.Random(5)
    rows = [(i, "copy of one text" if i % 3 == 0 else T.prose(rng, rng.randint(1, 9)), rng.randint(1, 99), f"s{rng.randint(0, 4)}", "w", 1) for i in range(4000)]
    out = shards.shard_documents(spark.createDataFrame(rows, T.SCHEMA), shards=n, dimensions=("n_chars", "source")).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in out) == [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t, *_ in rows]
    total = sum(r.size for r in out)
    for shard in range(n):
        own = sorted((r.slot, r.doc_id) for r in out if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own))) and own == sorted(own, key=lambda r: r[1])
        assert abs(sum(r.size for r in out if r.shard == shard) - total / n) < 0.03 * total / n


def test_the_classifier_learns_and_scores_whole_texts(spark):
    rng = random.Random(9)
    texts = [T.prose(rng, 80) if i % 2 else " | ".join(T.prose(rng, 60).split()) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None), (900, ""), (901, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    net = byte_classifier.fit_on_labels(docs, labels)
    scores = {r.doc_id: r.score for r in byte_classifier.score_documents(docs, net).collect()}
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in held) >= 0.95 * len(held)
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    long = np.frombuffer(("y" * 200_000 + "|" * 5).encode(), np.uint8)
    values, places = net.chunks(long)
    assert len(values) == -(-(-(-len(long) // 64) - 8) // 7) + 1 and places.max() < len(long)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    path = bpe.tokenizer_file("word_bpe_49k.json")
    for out in (bpe.encode_documents(none, path), personal_data.redact(none), byte_repeats.remove_repeated_bytes(none),
                word_repeats.remove_repeated_passages(none), simhash.drop_near_copies(none), quality_rules.keep_good(none),
                decontaminate.drop_leaks(none, items), shards.shard_documents(none, shards=8, dimensions=("n_chars", "source"))):
        assert out.count() == 0
    assert decontaminate.drop_leaks(docs, items.limit(0)).count() == docs.count()  # nothing to look for
