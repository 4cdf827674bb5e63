"""Benchmark decontamination: documents that repeat runs of words from test items.

Test items are cut into windows of consecutive words, normalised to lower case. A hash set
of the windows goes to every task, document words are scanned against it, and hits are
compared word by word. Documents are never shuffled.

The set of windows is broadcast only up to `part_bytes` of item text. A larger benchmark is
split into parts by a hash of its items; the documents are then scanned once for each part,
with the hits so far written to the shared folder in between.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.llm.words import ALPHANUMERIC, PhraseIndex, Texts, find_words, text_slices
from puzzle_league.sources.storage import materialize

WINDOW = 10
PART_BYTES = 4 << 20

_NO_RUNS = "cast(array() as array<struct<first:bigint,last:bigint>>)"


def item_windows(items: list[tuple[str | None, str | None]], window: int) -> dict[bytes, tuple[str, ...]]:
    """Each window's words with the ids of the items that hold it. An item of fewer words
    than a window is one window. An item without an id counts under the empty id."""
    found: dict[bytes, set[str]] = {}
    for item_id, text in items:
        data = (text or "").encode()
        words = find_words(Texts(None, np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)])), ALPHANUMERIC)
        count = len(words.starts)
        size = min(window, count)
        for start in range(count - size + 1 if count else 0):
            found.setdefault(words.phrase(start, size), set()).add(item_id or "")
    return {phrase: tuple(sorted(ids)) for phrase, ids in found.items()}


def _merged(runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words (first, one past the last) with overlapping and touching ones joined."""
    out: list[dict[str, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _scan(batches: Iterator[pa.RecordBatch], index: PhraseIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch):
            words = find_words(texts, ALPHANUMERIC)
            rows = texts.rows
            runs = rows.column("runs").to_pylist()
            items = rows.column("items").to_pylist()
            hit: dict[int, tuple[list, set]] = {}
            for start, n, ids in index.find(words, words.keys()):
                doc = int(np.searchsorted(words.first, start, "right")) - 1
                at = start - int(words.first[doc])
                own = hit.setdefault(doc, ([(r["first"], r["last"]) for r in runs[doc]], set(items[doc])))
                own[0].append((at, at + n))
                own[1].update(ids)
            for doc, (spans, ids) in hit.items():
                runs[doc], items[doc] = _merged(spans), sorted(ids)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text"), pa.array(words.counts, pa.int64()),
                 pa.array(runs, rows.schema.field("runs").type), pa.array(items, rows.schema.field("items").type)],
                names=["doc_id", "text", "n_words", "runs", "items"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """Per row of `docs` (doc_id, text): its text, n_words, `runs` of words that lie in a
    test window (first word, one past the last), and the `items` whose windows occur.

    A null or empty text has no words and no hits. Repeated rows each get their own result.
    Other columns of either table are ignored. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    out = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"),
                      F.expr(_NO_RUNS).alias("runs"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for part in range(parts):
        rows = tests.where(part_of == part).collect()
        index = spark.sparkContext.broadcast(PhraseIndex(item_windows([tuple(r) for r in rows], window)))
        out = out.mapInArrow(lambda batches, index=index: _scan(batches, index.value), out.schema)
        if part < parts - 1:
            out = materialize(out)
    return out


def _keep_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the hit words; what stood between two removed words goes with them."""
    for batch in batches:
        for texts in text_slices(batch):
            words = find_words(texts, ALPHANUMERIC)
            clean = []
            for i, runs in enumerate(texts.rows.column("runs").to_pylist()):
                at, kept, first = int(texts.offsets[i]), [], int(words.first[i])
                for run in runs:
                    kept.append(texts.data[at:words.starts[first + run["first"]]].tobytes())
                    at = int(words.ends[first + run["last"] - 1])
                kept.append(texts.data[at:texts.offsets[i + 1]].tobytes())
                clean.append(b"".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), pa.array(clean, pa.string()), texts.rows.column("items")],
                names=["doc_id", "text", "items"])


def remove_spans(hits: DataFrame) -> DataFrame:
    """The rows of `benchmark_hits` as (doc_id, text, items), with the hit words cut out."""
    return hits.select("doc_id", "text", "runs", "items").mapInArrow(
        _keep_clean, hits.select("doc_id", "text", "items").schema)


def remove_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` without the rows that repeat a test window; all columns stay. Null and empty texts
    repeat none, and repeated rows stay or go together. The other columns travel in one struct
    beside the text, so their names cannot clash with the scan's."""
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    clean = benchmark_hits(docs.select(row.alias("doc_id"), "text"), benchmark, window).where(F.size("items") == 0)
    return clean.select(*[F.col("text") if c == "text" else F.col("doc_id").getField(c).alias(c) for c in docs.columns])


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats test items: words, words inside a hit window, and
    the items hit (their number and a digest of their ids in order)."""
    hits = benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))
