"""A minimal acyclic transducer from words to token ids.

Words are compiled in sorted order into an automaton whose equal suffixes are
shared. Each arc carries how many words leave its state by smaller labels, so the
sum along a path is the word's rank, and the rank finds the word's ids. The
whole lexicon is one flat file that readers map into memory: the workers of a
machine share its pages, and opening it costs nothing.
"""

from __future__ import annotations

import mmap

import numpy as np

# Start of a file: counts of states, arcs, words and ids.
HEADER = np.dtype("<i8")


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """The file of a lexicon that maps each word to its packed token ids."""
    words = sorted((word.encode(), ids) for word, ids in entries.items() if word)
    register: dict[tuple, int] = {}
    states: list[tuple[int, tuple]] = []  # per state: words ending here (0 or 1), arcs as (label, target)
    size: list[int] = []  # words reachable from a state

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The state with these arcs: an equal one if there is any."""
        key = (final, tuple(arcs))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            size.append(int(final) + sum(size[target] for _, target in arcs))
        return register[key]

    # The path of the latest word: its states may still get arcs, all others are settled.
    path: list[list] = [[False, []]]
    last = b""

    def fold(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, arcs)))

    for word, _ in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        fold(common)
        path.extend([False, []] for _ in word[common:])
        path[-1][0] = True
        last = word
    fold(0)
    root = settle(*path[0])

    first = np.zeros(len(states) + 1, "<i4")
    first[1:] = np.cumsum([len(arcs) for _, arcs in states])
    labels = bytes(label for _, arcs in states for label, _ in arcs)
    target = np.array([t for _, arcs in states for _, t in arcs], "<i4")
    skipped = np.array([sum(size[t] for _, t in arcs[:i]) + int(final) for final, arcs in states for i in range(len(arcs))], "<i4")
    final = np.array([final for final, _ in states], "<i4")
    lengths = np.array([0] + [len(ids) for _, ids in words], "<i4")
    head = np.array([len(states), len(labels), len(words), root], HEADER)
    return b"".join([head.tobytes(), first.tobytes(), final.tobytes(), target.tobytes(), skipped.tobytes(),
                     np.cumsum(lengths, dtype="<i4").tobytes(), labels, *(ids for _, ids in words)])


class Lexicon:
    """Reads a compiled lexicon from a memory-mapped file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, arcs, words, self.root = (int(x) for x in np.frombuffer(self.data, HEADER, 4))
        at = 4 * HEADER.itemsize
        views = []
        for count in (states + 1, states, arcs, arcs, words + 1):
            views.append(memoryview(self.data)[at:at + 4 * count].cast("i"))
            at += 4 * count
        self.first, self.final, self.target, self.skipped, self.offsets = views
        self.labels, self.ids = at, at + arcs

    def find(self, word: str) -> bytes | None:
        """The packed ids of ``word``, or None if the lexicon doesn't hold it."""
        state, rank, data, labels = self.root, 0, self.data, self.labels
        for byte in word.encode():
            arc = data.find(bytes((byte,)), labels + self.first[state], labels + self.first[state + 1]) - labels
            if arc < 0:
                return None
            rank += self.skipped[arc]
            state = self.target[arc]
        if not self.final[state]:
            return None
        return data[self.ids + self.offsets[rank]:self.ids + self.offsets[rank + 1]]
