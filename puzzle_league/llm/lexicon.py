"""A read-only lexicon: words and their token ids in a minimal acyclic automaton.

Words share their beginnings and their endings. Each arc counts the words that sort before
it, so a walk from the root adds up to the word's number, which names its ids. The whole
lexicon is one run of bytes that tasks map into memory.
"""

from __future__ import annotations

import mmap
import struct
import tempfile
from collections.abc import Iterable
from itertools import accumulate

import numpy as np

_HEAD = struct.Struct("<5I")


class _Builder:
    """States by content: (final, arcs), where an arc is (byte, state)."""

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.sizes: list[int] = []

    def state(self, final: bool, arcs: list[tuple[int, int]]) -> int:
        content = (final, tuple(arcs))
        if content not in self.known:
            self.known[content] = len(self.states)
            self.states.append(content)
            self.sizes.append(final + sum(self.sizes[target] for _, target in arcs))
        return self.known[content]


def build_lexicon(entries: dict[bytes, Iterable[int]]) -> bytes:
    """The lexicon of `entries` (a word's bytes: its token ids)."""
    words = sorted(entries)
    builder = _Builder()
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    before = b""

    def close(depth: int) -> None:
        """States below `depth` get no more arcs: share them with equal ones."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((before[len(path) - 1], builder.state(final, arcs)))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word, strict=False)) if a != b), min(len(before), len(word)))
        close(shared)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        before = word
    close(0)
    root = builder.state(*path[0])

    labels, targets, skipped, firsts = bytearray(), [], [], [0]
    for final, arcs in builder.states:
        number = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target * 2 + builder.states[target][0])
            skipped.append(number)
            number += builder.sizes[target]
        firsts.append(len(labels))
    ids = [list(entries[word]) for word in words]
    bounds = [0, *accumulate(map(len, ids))]
    numbers = [*firsts, *targets, *skipped, *bounds, *(i for word in ids for i in word)]
    head = _HEAD.pack(root, len(firsts), len(targets), len(bounds), bounds[-1])
    return head + struct.pack(f"<{len(numbers)}I", *numbers) + bytes(labels)


class Lexicon:
    """A built lexicon, mapped into memory from a temporary file of its own."""

    def __init__(self, data: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *sizes = _HEAD.unpack(self.file[:_HEAD.size])
        n_firsts, n_arcs, n_bounds, n_ids = sizes
        bounds = list(accumulate([n_firsts, n_arcs, n_arcs, n_bounds, n_ids]))
        numbers = np.frombuffer(self.file, dtype="<u4", count=bounds[-1], offset=_HEAD.size)
        firsts, targets, self.skipped, self.bounds, self.ids = np.split(numbers, bounds[:-1])
        labels = np.frombuffer(self.file, dtype=np.uint8, offset=_HEAD.size + 4 * bounds[-1])
        self.targets, self.final = targets >> 1, targets & 1
        # Arcs go by state, then byte, so one search finds the arc of any state and byte.
        self.arcs = np.repeat(np.arange(n_firsts - 1), np.diff(firsts.astype(np.int64))) << 8 | labels

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The numbers of the words data[offsets[i]:offsets[i + 1]], -1 for those the lexicon lacks.
        All words walk the automaton together, a byte a step; most unknown ones leave early."""
        found = np.full(len(offsets) - 1, -1, dtype=np.int64)
        words = np.flatnonzero(np.diff(offsets) > 0) if len(self.arcs) else found[:0]
        state, number = np.full(len(words), self.root, dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        at = offsets[words]
        while len(words):
            key = state << 8 | data[at]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[arc] == key
            words, arc = words[known], arc[known]
            number, at = number[known] + self.skipped[arc], at[known] + 1
            over = at == offsets[words + 1]
            whole = over & (self.final[arc] == 1)
            found[words[whole]] = number[whole]
            words, number, at, state = words[~over], number[~over], at[~over], self.targets[arc[~over]].astype(np.int64)
        return found

    def get(self, word: bytes) -> list[int] | None:
        """The word's token ids, or None when the lexicon lacks it."""
        number = int(self.find(np.frombuffer(word, dtype=np.uint8), np.array([0, len(word)]))[0])
        return None if number < 0 else self.ids[self.bounds[number]:self.bounds[number + 1]].tolist()
