"""Exact top-k search by inner product, branch and bound over ball trees.

1. Vectors are dealt to shards of equal size. Each shard becomes a tree of balls, stored once. No
   vector in a ball can score more than (query . centre) + |query| * radius.
2. Queries are packed into blocks, and every block meets every shard in a task of its own. Balls
   that cannot reach a query's current k-th score are left out with all they hold; the others are
   searched from the highest bound down, which raises that score early.
3. Shards are searched in waves, each with several times as many shards as all before it. A
   wave starts from the k-th scores that the earlier ones found, so most shards have little to
   search and return nothing for most queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puzzle_league.llm.vectors import matrices
from puzzle_league.sources.storage import materialize

K = 5
SCALE = 256
SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
LEAF_ROWS = 256
WAVE_GROWTH = 8
_PACKED = "shard int, block int, dim int, query boolean, ids array<bigint>, cells binary, floors array<double>, tree array<double>"


def _pack(cells: np.ndarray) -> bytes:
    """Whole numbers as bytes of the narrowest type that holds them all."""
    for kind in (np.int8, np.int16, np.int32):
        if cells.size == 0 or (cells.min() >= np.iinfo(kind).min and cells.max() <= np.iinfo(kind).max):
            return cells.astype(kind).tobytes()
    return cells.tobytes()


def _unpack(data: bytes, rows: int, dim: int) -> np.ndarray:
    kind = {1: np.int8, 2: np.int16, 4: np.int32, 8: np.float64}[len(data) // (rows * dim)]
    return np.frombuffer(data, dtype=kind).reshape(rows, dim).astype(np.float64)


def _vectors(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By dimension: row numbers of `table` (embedding), and components as floor(256 * x)."""
    found: dict[int, list] = {}
    base = 0
    for chunk in table.column("embedding").chunks:
        for rows, matrix in matrices(chunk):
            found.setdefault(matrix.shape[1], []).append((base + rows, np.floor(SCALE * matrix)))
        base += len(chunk)
    return {dim: tuple(map(np.concatenate, zip(*parts, strict=True))) for dim, parts in found.items()}


def _packed_rows(rows: list[tuple]) -> pa.Table:
    types = (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64()))
    names = [column.split(" ")[0] for column in _PACKED.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


class Best:
    """The k best candidates of every query so far; equal scores go by the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray | None = None) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.needed = np.full(len(ids), -np.inf) if floor is None else floor.copy()

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates, in order of their ids, for some of the queries."""
        scores = self.vectors[queries] @ vectors.T
        scores[self.ids[queries][:, None] == ids[None, :]] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :self.k]
        scores = np.concatenate([self.scores[queries], np.take_along_axis(scores, top, axis=1)], axis=1)
        found = np.concatenate([self.found[queries], ids[top]], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(found, order, axis=1)
        self.needed[queries] = np.maximum(self.needed[queries], self.scores[queries, -1])


class BallTree:
    """A shard's vectors, halved along the line between two far points until leaves are small.
    Leaves are runs of neighbouring vectors, in the order of their ids. `nodes` has a row for each
    ball: its radius, the first and the last vector of a leaf (or 0 and 0), the number of its second
    half (the first follows the ball itself), and its centre."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.radii, self.starts, self.ends, self.second = nodes[:, 0], *nodes[:, 1:4].astype(np.int64).T
        self.centres = nodes[:, 4:]
        self.leaves = np.flatnonzero(self.ends)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the vectors in the leaves, and the nodes."""
        nodes, order = [], []

        def ball(rows: np.ndarray) -> None:
            own = vectors[rows]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            node = np.concatenate([[away.max(), 0, 0, 0], centre])
            nodes.append(node)
            if len(rows) <= LEAF_ROWS:
                node[1] = sum(map(len, order))
                node[2] = node[1] + len(rows)
                order.append(rows)
                return
            first = own[away.argmax()]
            second = own[np.linalg.norm(own - first, axis=1).argmax()]
            side = np.zeros(len(rows), dtype=bool)
            side[np.argsort(own @ (second - first), kind="stable")[:len(rows) // 2]] = True
            ball(rows[side])
            node[3] = len(nodes)
            ball(rows[~side])

        ball(np.argsort(ids, kind="stable"))
        return np.concatenate(order), np.array(nodes)

    def search(self, best: Best) -> None:
        bounds = np.full((len(best.ids), len(self.radii)), -np.inf)
        waiting = [(0, np.arange(len(best.ids)))]
        while waiting:
            node, queries = waiting.pop()
            bound = best.vectors[queries] @ self.centres[node] + best.norms[queries] * self.radii[node]
            bound += 1e-9 * np.abs(bound) + 1e-3  # above any rounding of the sums
            within = bound >= best.needed[queries]
            queries, bound = queries[within], bound[within]
            if self.ends[node]:
                bounds[queries, node] = bound
            elif len(queries):
                waiting.extend([(node + 1, queries), (self.second[node], queries)])
        order = self.leaves[np.argsort(-bounds[:, self.leaves], axis=1)]
        every = np.arange(len(best.ids))
        for rank in range(len(self.leaves)):
            leaf = order[:, rank]
            bound = bounds[every, leaf]
            open_queries = np.flatnonzero((bound >= best.needed) & (bound > -np.inf))
            if not len(open_queries):
                break
            for number in np.unique(leaf[open_queries]):
                rows = slice(self.starts[number], self.ends[number])
                best.offer(open_queries[leaf[open_queries] == number], self.ids[rows], self.vectors[rows])


def _plant(key: tuple, table: pa.Table) -> pa.Table:
    """A shard's vectors as a ball tree for each dimension."""
    rows, ids = [], table.column("vec_id").to_numpy()
    for dim, (own, vectors) in _vectors(table).items():
        order, nodes = BallTree.build(ids[own], vectors)
        rows.append((key[0].as_py(), None, dim, False, ids[own][order], _pack(vectors[order]), None, nodes.ravel()))
    return _packed_rows(rows)


def _gather(key: tuple, table: pa.Table) -> pa.Table:
    """A block's queries, with the scores each one's k-th best certainly reaches."""
    ids, floors = table.column("vec_id").to_numpy(), table.column("floor").to_numpy()
    return _packed_rows([(None, key[0].as_py(), dim, True, ids[own], _pack(vectors), floors[own], None)
                         for dim, (own, vectors) in _vectors(table).items()])


def _search(table: pa.Table, k: int) -> pa.Table:
    """One block of queries in one shard."""
    sides: dict[bool, dict] = {True: {}, False: {}}
    for row in table.to_batches():
        for i in range(len(row)):
            value = lambda name, row=row, i=i: row.column(name)[i]
            ids, dim = value("ids").values.to_numpy(), value("dim").as_py()
            sides[value("query").as_py()][dim] = ids, _unpack(value("cells").as_py(), len(ids), dim), value
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    for dim, (ids, vectors, value) in sides[True].items():
        if dim in sides[False]:
            shard_ids, cells, shard = sides[False][dim]
            floors = value("floors").values.to_numpy()
            best = Best(ids, vectors, k, floors)
            BallTree(shard_ids, cells, shard("tree").values.to_numpy().reshape(-1, dim + 4)).search(best)
            kept = (best.scores >= floors[:, None]) & (best.scores > -np.inf)
            found.append((np.broadcast_to(ids[:, None], kept.shape)[kept], best.found[kept], best.scores[kept].astype(np.int64)))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """For every row of `queries` (vec_id, embedding) its k rows of `vectors` with the highest
    inner product of components floor(256 * x), as (query_id, rank, vec_id, score).

    Equal scores go by the smaller vec_id, a query never finds its own id, and a query with
    fewer candidates returns all. Rows without a vec_id, and vectors that are null, empty or hold a
    null or non-finite component, take no part, and vectors only meet queries of their own
    dimension. Products are exact up to 2**53. Repeated queries count once; repeated candidates
    count each.
    """
    known = F.col("vec_id").isNotNull()
    asked = materialize(queries.where(known).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").dropDuplicates(["vec_id"]))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    dealt = vectors.where(known).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding",
                                        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    trees = materialize(dealt.groupBy("shard").applyInArrow(_plant, _PACKED))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best, first = None, 0
    while first < shards:
        last = min(shards, max(1, first * WAVE_GROWTH)) - 1
        floored = asked.withColumn("floor", F.lit(float("-inf")))
        if best is not None:
            floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
            floored = asked.join(floors, "vec_id", "left").fillna(float("-inf"), ["floor"])
        packed = floored.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).applyInArrow(_gather, _PACKED)
        packed = packed.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        wave = trees.where(F.col("shard").between(first, last)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = wave.unionByName(packed).groupBy("shard", "block").applyInArrow(
            lambda table: _search(table, k), "query_id bigint, vec_id bigint, score bigint")
        every = found if best is None else best.drop("rank").unionByName(found)
        best = materialize(every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        first = last + 1
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector (vec_id divisible by 50)."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
