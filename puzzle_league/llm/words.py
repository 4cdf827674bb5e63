"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Arrow hands a task its texts as one run of bytes. Finding word bounds, hashing words and
hashing runs of words are then a few array operations each, whatever the texts' lengths.
Batches are worked through in slices of a few megabytes, so a task's memory is bounded
by the slice size or by its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# One odd 64-bit code per byte value; A-Z share the codes of a-z.
_CODES = np.random.default_rng(20240501).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_powers = np.ones((2, 1), dtype=np.uint64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes of the inclusive `ranges`."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Digits, letters and everything beyond ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F] once A-Z is lower-case.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but spaces and the control characters that break lines or columns.
NON_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
        grown = np.repeat(steps, max(n, SLICE_BYTES + 1), axis=1)
        grown[:, 0] = 1
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers[0, :n], _powers[1, :n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over the whole key."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


@dataclass
class Texts:
    """Some rows of a batch, with their texts' bytes end to end."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The batch in slices of at most `size` text bytes, or of one longer text. A null
    text reads as an empty one."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield Texts(batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                    offsets[start:end + 1] - offsets[start])
        start = end


def runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `values` that begin at `starts`, end to end, after their bounds there."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return bounds, values[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]


@dataclass
class Words:
    """The words of `texts`: byte bounds, and for text i the word numbers first[i]..first[i+1]."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word, the same for A-Z and a-z."""
        data = self.texts.data
        power, inverse = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * power[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def phrase(self, start: int, n: int) -> bytes:
        """Words start..start+n in lower case (A-Z only), joined by spaces."""
        data = self.texts.data
        return b" ".join(data[a:b].tobytes() for a, b in
                         zip(self.starts[start:start + n], self.ends[start:start + n], strict=True)).lower()


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Longest runs of `word_bytes`; no word spans two texts."""
    inside = word_bytes[texts.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(texts, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def run_keys(keys: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of n consecutive word keys, by its first word."""
    count = len(keys) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = keys[:count].copy()
    for i in range(1, n):
        out *= np.uint64(_BASE)
        out += keys[i:i + count]
    return mix(out)


class PhraseIndex:
    """Phrases (words in lower case, joined by spaces) found in texts wherever their words
    stand consecutively. Runs of words are filtered by hash; each hit is then compared word
    by word, so the result is exact. Memory: some 200 bytes a phrase."""

    def __init__(self, phrases: dict[bytes, object]) -> None:
        self.phrases = phrases
        by_length: dict[int, list[bytes]] = {}
        for phrase in phrases:
            by_length.setdefault(phrase.count(b" ") + 1, []).append(phrase)
        self.filters = {}
        for n, members in sorted(by_length.items()):
            joined = b" ".join(members)
            texts = Texts(None, np.frombuffer(joined, dtype=np.uint8), np.array([0, len(joined)]))
            keys = np.unique(run_keys(find_words(texts, NON_SPACE).keys(), n)[::n])
            seen = np.zeros(1 << 20, dtype=bool)
            seen[keys >> np.uint64(44)] = True
            self.filters[n] = (seen, keys)

    def find(self, words: Words, keys: np.ndarray) -> list[tuple[int, int, object]]:
        """(first word, number of words, the phrase's value) of every occurrence."""
        found = []
        last = np.repeat(words.first[1:], words.counts)
        for n, (seen, known) in self.filters.items():
            runs = run_keys(keys, n)
            maybe = np.flatnonzero(seen[runs >> np.uint64(44)])
            maybe = maybe[maybe + n <= last[maybe]]
            at = np.minimum(np.searchsorted(known, runs[maybe]), len(known) - 1)
            for start in maybe[known[at] == runs[maybe]].tolist():
                value = self.phrases.get(words.phrase(start, n))
                if value is not None:
                    found.append((start, n, value))
        return found
