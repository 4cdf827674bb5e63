"""Quality scores: random-indexing word vectors, a small network, calibrated probabilities.

1. Word vectors. Every word has a fixed sparse random vector. A word's meaning is the sum of
   the random vectors of its neighbours over all texts. A word also has a shape (capitals,
   marks, digits, whether it repeats the word before), and shapes get vectors the same way.
   Words share a table of fixed size by their hash, so it stays small on any corpus.
2. Document vectors. A text is the mean of its words' vectors, frequent words weighing less,
   beside the mean of its shapes' vectors.
3. A two-layer network learns the labels, and a temperature fitted on rows it has not seen
   turns its outputs into probabilities.

The word table covers all texts. The network is fitted on at most `TRAINING_ROWS` labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.llm.words import NON_SPACE, Texts, byte_table, find_words, mix, text_slices

TRAINING_ROWS = 20_000
ACCEPTED = 0.7
WORD_SLOTS, SHAPE_SLOTS, DIMENSIONS, NONZERO = 8192, 512, 32, 4
BLOCK_SLOTS = 512
NEIGHBOURS = 2
RARE = 1e-3  # words much more frequent than this share of all weigh less

_CAPITALS = byte_table((0x41, 0x5A))
_DIGITS = byte_table((0x30, 0x39))
_STOPS = byte_table((0x2C, 0x2C), (0x2E, 0x2E))
_MARKS = byte_table((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))

_random = np.random.default_rng(11)
_PLACES = _random.integers(0, DIMENSIONS, (WORD_SLOTS + SHAPE_SLOTS, NONZERO))
_SIGNS = _random.choice([-1.0, 1.0], (WORD_SLOTS + SHAPE_SLOTS, NONZERO))


def word_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word its text, its slot in the word table and its shape's slot."""
    words = find_words(texts, NON_SPACE)
    keys, owner = words.keys(), words.owner()

    def count(table: np.ndarray, most: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[texts.data], dtype=np.int64)])
        return np.minimum(sums[words.ends] - sums[words.starts], most)

    again = np.zeros(len(keys), dtype=np.int64)
    again[1:] = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
    long = (words.ends - words.starts > 3).astype(np.int64)
    shape = ((((count(_CAPITALS, 2) * 2 + count(_DIGITS, 1)) * 2 + count(_STOPS, 1)) * 4 + count(_MARKS, 3)) * 2 + again) * 2 + long
    return owner, (keys % np.uint64(WORD_SLOTS)).astype(np.int64), WORD_SLOTS + shape


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums: the neighbours' random vectors by slot, then the slot's count."""
    width = DIMENSIONS + 1
    sums = np.zeros((WORD_SLOTS + SHAPE_SLOTS) * width)
    for batch in batches:
        for texts in text_slices(batch):
            owner, *both = word_slots(texts)
            for slots in both:
                sums += np.bincount(slots * width + DIMENSIONS, minlength=len(sums))
                for step in range(1, NEIGHBOURS + 1):
                    near = owner[step:] == owner[:-step]
                    left, right = slots[:-step][near], slots[step:][near]
                    for word, other in ((left, right), (right, left)):
                        for i in range(NONZERO):
                            sums += np.bincount(word * width + _PLACES[other, i], _SIGNS[other, i], minlength=len(sums))
    blocks = sums.reshape(-1, BLOCK_SLOTS * width)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(blocks)), pa.int32()), pa.array([b.astype(np.float32).tobytes() for b in blocks], pa.binary())],
        names=["block", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, total = None, 0.0
    for batch in batches:
        for block, sums in zip(batch.column("block"), batch.column("sums"), strict=True):
            total = total + np.frombuffer(sums.as_py(), dtype=np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int32()), pa.array([total.tobytes()])], names=["block", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The weighted unit vector of every slot. Its size is fixed, whatever the corpus."""
    summed = docs.select("text").mapInArrow(_gather, "block int, sums binary").groupBy("block").applyInArrow(
        _add, "block int, sums binary").orderBy("block").collect()
    width = DIMENSIONS + 1
    if not summed:
        return np.zeros((WORD_SLOTS + SHAPE_SLOTS, DIMENSIONS), dtype=np.float32)
    table = np.concatenate([np.frombuffer(r["sums"]) for r in summed]).reshape(-1, width)
    vectors, counts = table[:, :DIMENSIONS], table[:, DIMENSIONS]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    weights = np.ones(len(table))
    weights[:WORD_SLOTS] = RARE / (RARE + counts[:WORD_SLOTS] / max(counts[:WORD_SLOTS].sum(), 1))
    return (vectors * weights[:, None]).astype(np.float32)


def document_vectors(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector beside its mean shape vector; zeros without words."""
    owner, *both = word_slots(texts)
    counts = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    out = np.zeros((len(texts), 2 * DIMENSIONS))
    if len(owner):
        full = np.unique(owner)
        starts = np.searchsorted(owner, full)
        for i, slots in enumerate(both):
            out[full, i * DIMENSIONS:(i + 1) * DIMENSIONS] = np.add.reduceat(vectors[slots], starts, axis=0, dtype=np.float64)
    return out / counts[:, None]


class Network:
    """Two layers over standardised document vectors, with a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 600) -> None:
        rng = np.random.default_rng(5)
        self.temperature, self.constant = 1.0, None
        if len(set(labels.tolist())) < 2:
            self.constant = float(labels.mean()) if len(labels) else 0.5
            return
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.weights = [rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        held = rng.random(len(labels)) < 0.2
        x, y = ((inputs - self.mean) / self.scale)[~held], labels[~held]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(y), min(512, len(y)))
            w1, _, w2, _ = self.weights
            middle, logits = self._forward(x[rows])
            slope = (1 / (1 + np.exp(-logits)) - y[rows]) / len(rows)
            back = slope[:, None] * w2 * (1 - middle ** 2)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), middle.T @ slope + 1e-4 * w2, slope.sum(keepdims=True)]
            for weight, gradient, (first, second) in zip(self.weights, slopes, moments, strict=True):
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                weight -= 0.01 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        if held.any():
            logits = self.logits(inputs[held])
            loss = lambda t: np.logaddexp(0, np.where(labels[held] > 0, -logits, logits) / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        middle = np.tanh(x @ w1 + b1)
        return middle, middle @ w2 + b2

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward((inputs - self.mean) / self.scale)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(inputs), self.constant)
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -500, 500)))


def _pool(batches: Iterator[pa.RecordBatch], vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch):
            pooled = pa.array(list(document_vectors(texts, vectors)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([texts.rows.column("label"), pooled], names=["label", "vector"])


def _score(batches: Iterator[pa.RecordBatch], vectors: np.ndarray, network: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch):
            scores = network.probabilities(document_vectors(texts, vectors))
            yield pa.RecordBatch.from_arrays([texts.rows.column("row"), texts.rows.column("text"), pa.array(scores)],
                                             names=["row", "text", "score"])


class QualityModel:
    """Word vectors and a network, fitted on all texts of `docs` and some rows of `labels`."""

    def __init__(self, docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> None:
        """`labels`: doc_id and quality (0 or 1). Of more than `rows` labelled documents, those
        with the lowest hash of their id are learned from. Null labels are left out."""
        spark = docs.sparkSession
        self.vectors = word_vectors(docs)
        known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
        chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)  # bounded, so every task can hold it
        shared = spark.sparkContext.broadcast(self.vectors)
        learned = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").select(
            "label", "text").mapInArrow(lambda b: _pool(b, shared.value), "label double, vector array<double>").toArrow()
        table = np.array(learned.column("vector").to_pylist()).reshape(len(learned), 2 * DIMENSIONS)
        answers = learned.column("label").to_numpy()
        order = np.lexsort([*table.T, answers])  # rows arrive in any order; the fit shall not depend on it
        self.network = Network(table[order], answers[order])

    def score(self, docs: DataFrame) -> DataFrame:
        """Per row of `docs`: its columns as the struct `row`, its text, and score, the
        probability of good quality. Null and empty texts get the score of a text without words."""
        row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
        shared = docs.sparkSession.sparkContext.broadcast((self.vectors, self.network))
        rows = docs.select(row.alias("row"), "text")
        return rows.mapInArrow(lambda b: _score(b, *shared.value), rows.withColumn("score", F.lit(None).cast("double")).schema)


def _held_out(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fitted_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model that has not seen the labels of the held-out quarter of all documents."""
    return QualityModel(docs, labels.where(~_held_out()))


def keep_good(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """`docs` without the rows that score below `accepted`; all columns stay. A null or empty text
    has a score like any other, and repeated rows stay or go together."""
    good = fitted_model(docs, labels).score(docs).where(F.col("score") >= accepted)
    return good.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, whether its label was held out, and the decision."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = fitted_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).score(docs.select("doc_id", "text"))
    return scored.select("row.doc_id", _held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
