"""Exact tokenizer output at the speed of a word cache.

A BPE tokenizer first cuts a text into words, then merges each word on its own.
Most words repeat, so the ids of a word are kept once they are known. Texts are first
split at white space, which no word crosses, and the ids of such a piece are kept too:
encoding a usual text is one split and one lookup for each piece.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import regex
import tiktoken

from dayclose.llm.lexicon import Lexicon

# The word pattern that byte-level tokenizers apply when their file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters whose class, case and normal form are the same in every Unicode version. A text with any
# other character is encoded whole by the tokenizers library.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7E\xA1-įı-ɀ‐-‧€]")

# Control characters on which libraries differ about white space.
CONTROLS = re.compile(r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]")

# White space that isn't one blank or one line feed between words.
WIDE_GAPS = ("  ", " \n", "\n ", "\n\n", "\t", "\r")

# Entries of each cache of a Python worker; a full cache starts again, which costs time and changes no result.
CACHED = 500_000


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if out.itemsize != 4 or sys.byteorder != "little":
        return b"".join(i.to_bytes(4, "little") for i in ids)
    return out.tobytes()


class Learned(dict):
    """A dictionary that works out what it doesn't hold yet."""

    def __init__(self, learn: Callable[[str], bytes]) -> None:
        super().__init__()
        self.learn = learn

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.learn(key)
        return value


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def word_merges(spec: dict) -> tuple[tiktoken.Encoding, str] | None:
    """Merges for single words, as ranks of byte strings, and the mark that ends a word.

    Ranks merge several times faster than the library's own model. They say the same only if ids
    follow the order of the merges; for any other tokenizer file this returns None. A word end
    is written as a zero byte, which no word that comes here has.
    """
    model, suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
    vocab, special = model["vocab"], {t["content"] for t in spec["added_tokens"]}
    made = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    plain = not (model.get("dropout") or model.get("byte_fallback") or model.get("ignore_merges") or model.get("continuing_subword_prefix"))
    if not plain or any(a >= b for a, b in zip(made, made[1:])) or len(vocab) - len(made) - len(special & vocab.keys()) != 256 * (1 + bool(suffix)):
        return None
    byte_of, ranks = byte_symbols(), {}
    for token, i in vocab.items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix) and token != suffix
            ranks[bytes(map(byte_of.__getitem__, token.removesuffix(suffix) if ends else token)) + b"\0" * ends] = i
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}), "\0" * bool(suffix)


class WordEncoder:
    """Encodes texts as the tokenizers library does with ``add_special_tokens=False``.

    ``lexicon``, when given, answers for frequent words (``lexicon.find(word) -> bytes | None``);
    words it doesn't hold are merged by the library.
    """

    def __init__(self, tokenizer_json: str, lexicon=None) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lexicon = lexicon
        self.pattern, self.lower = self._cut(spec)
        self.special = {t["content"]: packed([t["id"]]) for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.merges = word_merges(spec)
        self.word_ids = Learned(self.merge)
        self.word_ids.update(self.special)
        self.pieces = Learned(lambda piece: b"".join(map(self.word_ids.__getitem__, self.piece_words(piece))))
        # Without a decoder in its file, a tokenizer joins the texts of the tokens by blanks.
        self.tokens = None if spec.get("decoder") else [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    @staticmethod
    def _cut(spec: dict) -> tuple[regex.Pattern | None, bool]:
        """The word pattern and whether texts are lower-cased; no pattern if the file's rules are others."""
        steps = (spec.get("normalizer") or {}).get("normalizers", [spec["normalizer"]] if spec.get("normalizer") else [])
        kinds = [s["type"] for s in steps]
        plain_tokens = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in spec["added_tokens"])
        cut = spec.get("pre_tokenizer") or {}
        if not plain_tokens:
            return None, False
        if not kinds and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]:
            return regex.compile(BYTE_LEVEL_PATTERN), False
        first = (cut.get("pretokenizers") or [{}])[0]
        if (kinds == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"} and first.get("type") == "Split"
                and first["behavior"] == "Removed" and first["invert"]):
            return regex.compile(first["pattern"]["Regex"]), True
        return None, False

    def cut(self, text: str) -> tuple[bool, list[str]] | None:
        """The pieces (True) or the words (False) of a text; None if the library must cut it."""
        if self.pattern is None or not text.isascii() and UNUSUAL.search(text) or text.isascii() and CONTROLS.search(text):
            return None
        if self.split_special and self.split_special.search(text):
            parts = self.split_special.split(text)
            return False, list(chain.from_iterable([part] if part in self.special else self._words(part) for part in parts))
        if self.lower:
            return True, text.lower().split()
        if not text or any(gap in text for gap in WIDE_GAPS) or text[0].isspace() or text[-1].isspace():
            return False, self._words(text)
        return True, ("\r" + text.replace("\n", " \n")).split(" ")

    def _words(self, text: str) -> list[str]:
        return self.pattern.findall(text.lower() if self.lower else text)

    def piece_words(self, piece: str) -> list[str]:
        """The words of a piece. Where blanks count, a piece has one before it unless it starts with a line or the text."""
        if not self.lower:
            piece = piece[1:] if piece[0] == "\r" else piece if piece[0] == "\n" else " " + piece
        return self.pattern.findall(piece)

    def count(self, texts: list[str], pieces: Counter, words: Counter) -> None:
        """Count the pieces of ``texts``, or their words where they have no pieces.

        A text that the library must cut counts by an approximate cut.
        """
        for text in texts:
            whole, keys = self.cut(text) or (False, self._words(unicodedata.normalize("NFC", text)) if self.pattern else [])
            (pieces if whole else words).update(keys)

    def merge(self, word: str) -> bytes:
        """The packed ids of a single word: from the lexicon if it holds the word, else by merging."""
        if self.lexicon is not None and (ids := self.lexicon.find(word)) is not None:
            return ids
        if self.merges is None:
            return packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        encoding, end = self.merges
        return packed(encoding.encode_ordinary(word + end))

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens kept."""
        if self.tokens is None:
            return self.tokenizer.decode(memoryview(ids).cast("I").tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed as little-endian unsigned 32-bit integers."""
        cut = self.cut(text)
        if cut is None:
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        whole, keys = cut
        ids = b"".join(map((self.pieces if whole else self.word_ids).__getitem__, keys))
        if len(self.pieces) > CACHED:
            self.pieces.clear()
        if len(self.word_ids) > CACHED:
            self.word_ids.clear()
            self.word_ids.update(self.special)
        return ids


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str, lexicon_path: str | None = None) -> WordEncoder:
    """The encoder of this Python worker: the tasks that the worker runs one after another keep its caches."""
    return WordEncoder(tokenizer_json, Lexicon(lexicon_path) if lexicon_path else None)
