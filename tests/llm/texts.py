"""Made-up documents for tests, odd rows included, and plain versions of what the operators compute."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ta", "ren", "mo", "lis", "ke", "dor", "una", "el", "Éto", "ñas", "vi", "grü"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


def documents(spark, seed=1):
    """(doc_id, text, n_chars, source, word, root): the last two clash with names that operators might use."""
    rng = random.Random(seed)
    passage = prose(rng, 40)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(25)]
    texts += [prose(rng, 30) + " " + passage + " " + prose(rng, 25) for _ in range(4)]
    texts += [texts[3]] * 3 + [texts[5] + " el", None, "", " \n\t ", "x", "a" * 3000, "same words " * 60, prose(rng, 4000)]
    # Personal data and special tokens here are invented for the test.
    texts += ["write to ana.b+c@mail.example.org or a@b.c+d@e.f, card 4111 1111 1111 1111, not 4111 1111 1111 1112",
              "call +49 (30) 1234-5678 from 10.0.0.255 not 10.0.0.256; account GB82 WEST 1234 5698 7654 32 " + "7" * 3000,
              "<|endoftext|> İstanbul ́ 日本 <|startoftext|>don't  two\r\nlines\t\x0b end "]
    rows = [(i, t, len(t or ""), f"s{i % 3}", "w", 1) for i, t in enumerate(texts)]
    rows += [rows[2], (2, "other text under a known id " + passage, 5, None, "w", 1), (None, passage, None, "s1", "w", 1)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


SCHEMA = "doc_id long, text string, n_chars long, source string, word string, root int"


def rows_of(docs):
    """(id, text) of each row, null ids first and null texts empty."""
    return sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def repeated(rows, parts_of, length, inside):
    """Per row, which parts lie in a run of ``length`` that starts earlier: in a smaller id or, with ``inside``, before in the text."""
    order = lambda i: -1 if i is None else i
    first = {}
    for i, text in rows:
        parts = parts_of(text)
        for at in range(len(parts) - length + 1):
            key = tuple(parts[at:at + length])
            first[key] = min(first.get(key, 10**9), order(i))
    out = []
    for i, text in rows:
        parts, seen = parts_of(text), set()
        gone = [False] * len(parts)
        for at in range(len(parts) - length + 1):
            key = tuple(parts[at:at + length])
            if first[key] < order(i) or inside and key in seen:
                gone[at:at + length] = [True] * length
            seen.add(key)
        out.append((i, parts, gone))
    return out
