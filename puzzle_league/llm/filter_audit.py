"""How document filters interact: what each of them removes after any of the others.

Every document becomes a truth table in one 32-bit word: bit s is set when the document
survives the set s of filters, written as a number with one bit a filter. Adding up those
words bit by bit gives the survivors of all 32 sets at once, and every order of the filters
is a walk through them. So the texts are read once, not once an order.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puzzle_league.sources.storage import materialize

# A: short, B: repetitive, C: many capitals, D: markup characters, E: a copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
MARKUP = b"#$%&*|"
PIECE_BYTES = 1 << 20
OPEN_COUNTS = 20_000

_CAPITALS = bytes(range(0x41, 0x5B))
_LATER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a character beyond ASCII
# The truth table of a document that fails the filters in `failed`.
TRUTH = np.array([sum(1 << s for s in range(32) if not s & failed) for failed in range(32)], dtype=np.uint32)


def failed_filters(text: bytes) -> int:
    """The filters among A to D that a UTF-8 text fails, one bit each. Words are runs of
    anything but spaces and the control characters \\x09 to \\x0D."""
    words, distinct, start = 0, set(), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        piece = text[start:end if end >= 0 else len(text)].split()
        words += len(piece)
        distinct.update(piece)
        start = end if end >= 0 else len(text)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (words < LEAST_WORDS)
        | (100 * len(distinct) < 50 * words) << 1
        | (100 * capitals > 3 * len(text.translate(None, _LATER_BYTES))) << 2
        | any(mark in text for mark in MARKUP) << 3
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for value in batch.column("text").cast(pa.large_binary()):
            text = value.as_py() or b""
            failed.append(failed_filters(text))
            digests.append(hashlib.sha256(text).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
            names=["doc_id", "part", "failed", "digest"])


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set. Three words of one weight add up to one of
    that weight and a carry of twice the weight, for all bits at once, until two are left."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    bits = np.arange(32, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> bits & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, np.ndarray] = {}

    def counted() -> pa.RecordBatch:
        keys = list(zip(*counts, strict=True)) or [(), (), ()]
        rows = pa.RecordBatch.from_arrays(
            [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.bool_()), pa.array(keys[2], pa.bool_()),
             pa.array([c.tolist() for c in counts.values()], pa.list_(pa.int64()))], names=["part", "good", "toxic", "survivors"])
        counts.clear()
        return rows

    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        labels = 2 * batch.column("good").to_numpy(zero_copy_only=False) + batch.column("toxic").to_numpy(zero_copy_only=False)
        group = 4 * parts.indices.to_numpy() + labels
        words = TRUTH[batch.column("failed").to_numpy()]
        order = np.argsort(group, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(rows):
                own = int(group[rows[0]])
                key = (parts.dictionary[own // 4].as_py(), bool(own & 2), bool(own & 1))
                counts[key] = counts.get(key, 0) + positional_counts(words[rows])
        if len(counts) > OPEN_COUNTS:
            yield counted()
    yield counted()


def surviving_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part of `docs` (doc_id, part, text) and set of filters, as a number with one bit a
    filter: the documents that survive the whole set (`n`), and those of them that `labels`
    (doc_id, quality, toxic) calls good or toxic.

    A null part or text reads as an empty one. Filter E fails a document when a smaller doc_id
    has the same text; rows without a doc_id have no smaller one. Repeated rows count each, and
    repeated labels count as set if one of them is.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = materialize(docs.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), "text").mapInArrow(
        _read, f"doc_id {kind}, part string, failed int, digest binary"))
    # The join is on doc_id as well, so the copies of a frequent text are spread over all tasks.
    firsts = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    words = read.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.col("failed").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("failed"))
    counted = words.mapInArrow(_survivors, "part string, good boolean, toxic boolean, survivors array<bigint>")
    return counted.select("part", "good", "toxic", F.posexplode("survivors").alias("filters", "n")).groupBy("part", "filters").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def _steps() -> list[dict]:
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "own": own, "before": before, "after": before | own})
            before |= own
    return steps


def filter_interactions(survivors: DataFrame) -> DataFrame:
    """What every filter does in every order of the filters, from `surviving_sets`. Per part,
    filter_order and step, for the filter of that step: documents kept after it, removed by it,
    redundant (failing it, but removed earlier), unique_fails (failing it alone), good_lost and
    toxic_lost among the removed, and shapley, what it removes summed over all orders."""
    everything = 2 ** len(FILTERS) - 1
    parts = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("filters", "n", "good", "toxic"))).alias("left"))
    steps = F.from_json(F.lit(json.dumps(_steps())), "array<struct<filter_order string, step int, own int, before int, after int>>")
    at = lambda filters, count="n": F.get("left", filters)[count]
    lost = lambda count: at(F.col("before"), count) - at(F.col("after"), count)
    removed = parts.select("part", "left", F.inline(steps)).withColumn("removed", lost("n"))
    return removed.select(
        "part", "filter_order", "step",
        at(F.col("after")).alias("kept"),
        "removed",
        (at(F.lit(0)) - at(F.col("own")) - F.col("removed")).alias("redundant"),
        (at(F.lit(everything) - F.col("own")) - at(F.lit(everything))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all 120 orders."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return filter_interactions(surviving_sets(docs.select("doc_id", F.col("lang").alias("part"), "text"), labels))
