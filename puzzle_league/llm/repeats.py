"""Repeated passages: bytes covered by a 50-byte string that an earlier document holds too.

The suffixes of all texts are sorted by their first 50 bytes and no further. Equal neighbours
are the repeated windows. Two steps keep this sort small:

1. Each window is filed under a 20-byte string inside it, the one with the smallest hash. Equal
   windows are filed alike, and neighbouring windows mostly share that string, so they form
   one run. Runs filed under a string that no other document has cannot repeat and drop out.
2. The text of the other runs goes to the task of its file range. There a radix sort orders its
   windows by eight bytes at a time, the leading ones first. Only windows that are still tied
   stay in the sort.

Documents travel in compressed blocks of about 2 MB. A block sends equal runs once, for their
earliest document, so a passage in very many documents costs one entry a block. A short phrase
that stands in very many different contexts would still crowd one range: beyond `BUSY_RUNS`
different runs, its windows are filed one by one under all of their 50 bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.llm.words import mix, powers, runs, text_slices
from puzzle_league.sources.storage import new_scratch_dir, write_table

WINDOW_BYTES = 50
FILED_BYTES = 20
RANGES, RANGE_BYTES = 256, 16 << 20
BUSY_RUNS = 1 << 16
SORTED_AT_ONCE = 1 << 19

# One code per byte value, to hash strings.
_CODES = np.random.default_rng(31).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PARTS = "block bigint, step int, range int, head binary, data binary"
_ALONE, _SHARED, _BUSY = 0, 1, 2
_NO_ID = 2**63 - 1


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of one length, byte plane by byte plane, as sorted numbers compress well so."""
    planes = b"".join(np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T).tobytes() for a in arrays)
    return len(arrays[0]).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, *types: type) -> list[np.ndarray]:
    n, widths = int.from_bytes(data[:8], "little"), [np.dtype(t).itemsize for t in types]
    planes = np.frombuffer(pa.decompress(data[8:], n * sum(widths), codec="zstd", asbytes=True), dtype=np.uint8)
    ends = np.cumsum([0, *widths]) * n
    return [np.ascontiguousarray(planes[a:b].reshape(w, n).T).view(t).reshape(n)
            for a, b, w, t in zip(ends, ends[1:], widths, types, strict=False)]


def _pack_text(data: np.ndarray) -> bytes:
    return pa.compress(data.tobytes(), codec="zstd", asbytes=True) if len(data) else b""


def _unpack_text(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True) if size else b"", dtype=np.uint8)


def _rows(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["block", "step", "range", "head", "data"])


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for texts in text_slices(batch):
            ids = texts.rows.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            yield from _rows([(number, 0, 0, _pack(ids, np.diff(texts.offsets)), _pack_text(texts.data))]).to_batches()
            number += 1


def _new(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before."""
    new = np.ones(len(sorted_columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return new


def _count_up(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every start, `counts` (at least one) of each."""
    if not len(starts):
        return starts
    last = starts + counts - 1
    steps = np.ones(counts.sum(), dtype=np.int32 if last.max() < 2**31 else np.int64)
    steps[np.cumsum(counts) - counts] = np.append(starts[:1], starts[1:] - last[:-1])
    return np.cumsum(steps, out=steps, dtype=steps.dtype)


def sort_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows at `starts` by their bytes, and where in it a new string begins.

    A radix sort from the leading bytes on. Each pass takes eight more bytes (the last one some
    of them again) and sorts only the groups of tied windows that differ in these."""
    digits = np.ndarray(max(0, len(data) - 7), dtype=">u8", buffer=data, strides=(1,)) if len(data) > 7 else data
    word = digits[starts].astype(np.uint64)
    order = np.argsort(word)
    new = _new(word[order])
    for depth in [*range(8, WINDOW_BYTES - 8, 8), WINDOW_BYTES - 8]:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        windows, first = order[tied], new[tied]
        word = digits[starts[windows] + depth].astype(np.uint64)
        heads, group = np.flatnonzero(first), np.cumsum(first) - 1
        mixed = np.flatnonzero(np.logical_or.reduceat(word != word[heads][group], heads)[group])
        again = mixed[np.lexsort((word[mixed], group[mixed]))]
        order[tied[mixed]], word[mixed] = windows[again], word[again]
        new[tied] = first | _new(word)
    return order, new


def _earliest(docs: np.ndarray, order: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest document of every distinct string, and each window's string."""
    strings = np.empty(len(order), dtype=np.int64)
    strings[order] = np.cumsum(new) - 1
    return np.minimum.reduceat(docs[order], np.flatnonzero(new)) if len(order) else docs, strings


def _count_range(table: pa.Table, busy_runs: int) -> pa.Table:
    """Which filed strings of a range several blocks have, and which of them have too many runs."""
    parts = [_unpack(data, np.uint32, np.uint32) for data in table.column("data").to_pylist()]
    keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys)
    new = _new(keys[order])
    heads = np.flatnonzero(new)
    blocks, total = np.diff(np.append(heads, len(keys))), np.add.reduceat(counts[order].astype(np.int64), heads)
    states = np.empty(len(keys), dtype=np.uint8)
    states[order] = np.where(blocks == 1, _ALONE, np.where(total > busy_runs, _BUSY, _SHARED))[np.cumsum(new) - 1]
    return _answer(table, states, [len(part[0]) for part in parts])


def repeats_earlier(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows an earlier document holds, given each window's run and each run's document.
    The two leading bytes cut the windows into parts, which are sorted one after another."""
    lead = np.ndarray(len(data) - 1, dtype=">u2", buffer=data, strides=(1,))[starts].astype(np.uint16)
    order, ends = np.argsort(lead, kind="stable"), np.unique(np.cumsum(np.bincount(lead)))
    repeated, begin = np.empty(len(starts), dtype=bool), 0
    while begin < len(order):
        fits, least = np.searchsorted(ends, [begin + SORTED_AT_ONCE, begin], "right")
        end = int(ends[max(fits - 1, least)])
        part = order[begin:end]
        part_docs = docs[owners[part]]
        earliest, strings = _earliest(part_docs, *sort_windows(data, starts[part]))
        repeated[part] = part_docs > earliest[strings]
        begin = end
    return repeated


def _sort_range(table: pa.Table) -> pa.Table:
    """Which windows of a range an earlier document holds."""
    parts = [_unpack(head, np.uint32, np.int64) for head in table.column("head").to_pylist()]
    counts, docs = (np.concatenate(column) for column in zip(*parts, strict=True))
    sizes = [int(part[0].sum()) + (WINDOW_BYTES - 1) * len(part[0]) for part in parts]
    data = np.concatenate([_unpack_text(text, size) for text, size in zip(table.column("data").to_pylist(), sizes, strict=True)])
    counts = counts.astype(np.int64)
    lengths = counts + WINDOW_BYTES - 1
    starts, owners = _count_up(np.cumsum(lengths) - lengths, counts), np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return _answer(table, repeats_earlier(data, starts, owners, docs).view(np.uint8), [int(part[0].sum()) for part in parts])


def _answer(table: pa.Table, states: np.ndarray, counts: list[int]) -> pa.Table:
    """The states, cut into an answer to every row of `table`."""
    ends = np.cumsum([0, *counts])
    where = zip(*(table.column(name).to_pylist() for name in ("block", "step", "range")), strict=True)
    return _rows([(*at, None, _pack(states[a:b])) for at, a, b in zip(where, ends, ends[1:], strict=False)])


class Block:
    """Some documents' texts end to end, with their runs of windows that are filed together.

    Runs are in order of their key (range and 32 bits of the filed string's hash), their text
    and their document, so equal runs are neighbours and the earliest comes first."""

    def __init__(self, head: bytes, text: bytes, ranges: int) -> None:
        self.ids, lengths = _unpack(head, np.int64, np.int64)
        self.ranges = ranges
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        size = int(self.offsets[-1])
        self.data = _unpack_text(text, size)
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        power, self.inverse = powers(size + 1)
        self.sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[self.data] * power[:-1], out=self.sums[1:])
        count = max(0, size - WINDOW_BYTES + 1)
        whole = np.arange(count) + WINDOW_BYTES <= self.offsets[1:][self.owner[:count]]
        filed = self._lowest(self._hashes(np.arange(max(0, size - FILED_BYTES + 1)), FILED_BYTES), WINDOW_BYTES - FILED_BYTES + 1)[:count]
        same = whole[1:] & whole[:-1] & (filed[1:] == filed[:-1])
        first = np.flatnonzero(whole & ~np.concatenate([[False], same])[:count])
        counts = np.flatnonzero(whole & ~np.concatenate([same, [False]])[:count]) - first + 1
        filed = mix(filed[first])  # the smallest hashes are all low; mixed again, they fill the ranges evenly
        keys = self._range(filed) << np.uint64(32) | filed & np.uint64(2**32 - 1)
        texts, docs = self._hashes(first, counts + WINDOW_BYTES - 1), self.ids[self.owner[first]]
        order = np.lexsort((docs, texts, counts, keys))
        self.first, self.counts, self.docs, self.keys = first[order], counts[order], docs[order], keys[order]
        self.new_key = _new(self.keys)
        self.new_text = _new(self.keys, self.counts, texts[order])

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])

    def _range(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.ranges)) >> np.uint64(32)

    @staticmethod
    def _lowest(values: np.ndarray, width: int) -> np.ndarray:
        """The smallest of every `width` neighbouring values."""
        count, span = len(values) - width + 1, 1
        if count <= 0:
            return values[:0]
        while span * 2 <= width:
            values = np.minimum(values[:-span], values[span:])
            span *= 2
        return np.minimum(values[:count], values[width - span:width - span + count])

    def keys_to_count(self, number: int) -> list[tuple]:
        """The distinct keys, each with its number of different runs, by range."""
        heads = np.flatnonzero(self.new_key)
        keys, counts = self.keys[heads], np.add.reduceat(self.new_text.astype(np.uint32), heads) if len(heads) else heads.astype(np.uint32)
        cuts = np.flatnonzero(_new(keys >> np.uint64(32)))
        return [(number, 1, int(keys[a] >> np.uint64(32)), None, _pack(keys[a:b].astype(np.uint32), counts[a:b].astype(np.uint32)))
                for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)]


class Pieces:
    """The distinct runs of a block that may repeat, as texts to sort. A run with a busy key is
    cut into its windows, and equal ones become a single piece."""

    def __init__(self, block: Block, states: np.ndarray) -> None:
        heads = np.flatnonzero(block.new_key)
        if len(heads):
            several = np.minimum.reduceat(block.docs, heads) < np.maximum.reduceat(block.docs, heads)
            states = np.where((states == _ALONE) & several, _SHARED, states)[np.cumsum(block.new_key) - 1]
        self.block = block
        shared, busy = (np.flatnonzero(block.new_text & (states == state)) for state in (_SHARED, _BUSY))
        self.runs = np.concatenate([shared, busy])
        windows = _count_up(block.first[busy], block.counts[busy])
        self.window_docs = np.repeat(block.docs[busy], block.counts[busy])
        order, new = sort_windows(block.data, windows)
        self.earliest, self.strings = _earliest(self.window_docs, order, new)
        single = windows[order[new]]
        self.starts = np.concatenate([block.first[shared], single])
        self.counts = np.concatenate([block.counts[shared], np.ones(len(single), dtype=np.int64)])
        self.docs = np.concatenate([block.docs[shared], self.earliest])
        self.ranges = np.concatenate([block.keys[shared] >> np.uint64(32), block._range(block._hashes(single, WINDOW_BYTES))])
        self.order = np.argsort(self.ranges, kind="stable")

    def to_sort(self, number: int) -> list[tuple]:
        ranges = self.ranges[self.order]
        cuts = np.flatnonzero(_new(ranges))
        out = []
        for a, b in zip(cuts, [*cuts[1:], len(ranges)], strict=True):
            part = self.order[a:b]
            text = runs(self.block.data, self.starts[part], self.counts[part] + WINDOW_BYTES - 1)[1]
            out.append((number, 2, int(ranges[a]), _pack(self.counts[part].astype(np.uint32), self.docs[part]), _pack_text(text)))
        return out

    def repeated(self, answers: np.ndarray) -> np.ndarray:
        """The bytes of the block that repeat an earlier document."""
        block, begin = self.block, np.cumsum(self.counts) - self.counts
        found = np.empty(len(answers), dtype=bool)
        found[_count_up(begin[self.order], self.counts[self.order])] = answers
        whole = len(found) - len(self.earliest)
        found = np.concatenate([found[:whole], found[whole:][self.strings] | (self.window_docs > self.earliest[self.strings])])

        text = np.cumsum(block.new_text) - 1
        heads = np.flatnonzero(block.new_text)
        later = np.flatnonzero(block.docs > block.docs[heads][text])
        at = np.full(len(heads), -1)
        at[text[self.runs]] = np.cumsum(block.counts[self.runs]) - block.counts[self.runs]
        sorted_runs = np.flatnonzero((at[text] >= 0) & (block.docs == block.docs[heads][text]))
        counts = block.counts[sorted_runs]
        windows = _count_up(block.first[sorted_runs], counts)[found[_count_up(at[text[sorted_runs]], counts)]]

        marks = np.zeros(len(block.data) + 1, dtype=np.int32)
        for starts, ends in ((windows, windows + WINDOW_BYTES), (block.first[later], block.first[later] + block.counts[later] + WINDOW_BYTES - 1)):
            marks[starts] += 1
            marks[ends] -= 1
        return np.cumsum(marks)[:-1] > 0


def _answers(table: pa.Table, step: int) -> np.ndarray:
    """What the ranges of a step returned to a block, in the order of the ranges."""
    found = sorted((r["range"], r["data"]) for r in table.select(["step", "range", "data"]).to_pylist() if r["step"] == step)
    return np.concatenate([np.zeros(0, dtype=np.uint8), *(_unpack(data, np.uint8)[0] for _, data in found)])


def _read(table: pa.Table, ranges: int) -> tuple[int, Block]:
    row = next(r for r in table.select(["block", "step", "head", "data"]).to_pylist() if r["step"] == 0)
    return row["block"], Block(row["head"], row["data"], ranges)


def _file_runs(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            number, block = _read(pa.Table.from_batches([batch.slice(i, 1)]), ranges)
            yield from _rows(block.keys_to_count(number)).to_batches()


def _send_runs(table: pa.Table, ranges: int) -> pa.Table:
    number, block = _read(table, ranges)
    return _rows(Pieces(block, _answers(table, 1)).to_sort(number))


def _clean(table: pa.Table, ranges: int) -> pa.Table:
    _, block = _read(table, ranges)
    gone = Pieces(block, _answers(table, 1)).repeated(_answers(table, 2).view(bool))
    begins = gone.copy()
    begins[1:] &= ~gone[:-1] | (block.owner[1:] != block.owner[:-1])
    count = lambda marked: np.bincount(block.owner[marked], minlength=len(block.ids))
    kept = block.data[~gone].tobytes()
    ends = np.cumsum(np.concatenate([[0], np.diff(block.offsets) - count(gone)])).tolist()
    return pa.table({
        "doc_id": pa.array(block.ids, mask=block.ids == _NO_ID), "n_bytes": pa.array(np.diff(block.offsets)),
        "n_removed": pa.array(count(gone)), "n_spans": pa.array(count(begins)),
        "kept": pa.array([kept[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())})


def remove_repeats(docs: DataFrame, busy_runs: int = BUSY_RUNS) -> DataFrame:
    """Per row of `docs` (an integer doc_id, text): n_bytes of its text in UTF-8, n_removed and
    n_spans, the bytes and the unbroken runs that repeat an earlier document, and `kept`, the
    other bytes.

    Earlier means a smaller doc_id; a row without one comes last. A document's repeats of its
    own text stay, and so do those of rows with the same doc_id. Null and empty texts, and
    texts under 50 bytes, keep all they have. Other columns are ignored. `busy_runs` only
    divides the work: the result is the same for every value.
    """
    folder = new_scratch_dir(docs.sparkSession, "repeated_passages")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(RANGES, math.ceil(size / RANGE_BYTES))
    blocks = write_table(docs.select("doc_id", "text").mapInArrow(_to_blocks, _PARTS), f"{folder}/blocks")
    counted = write_table(blocks.mapInArrow(lambda b: _file_runs(b, ranges), _PARTS).groupBy("range").applyInArrow(
        lambda t: _count_range(t, busy_runs), _PARTS), f"{folder}/counted")
    found = write_table(blocks.union(counted).groupBy("block").applyInArrow(lambda t: _send_runs(t, ranges), _PARTS).groupBy(
        "range").applyInArrow(_sort_range, _PARTS), f"{folder}/found")
    return blocks.union(counted).union(found).groupBy("block").applyInArrow(
        lambda t: _clean(t, ranges), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
