"""Near-duplicate embeddings, found through an inverted multi-index.

1. Equal vectors of one label form a class; one of each goes on.
2. Two codebooks, one for each half of a vector, span a grid of cells: a vector lives in the
   cell of its nearest centre in either half. Both are fitted on a bounded sample.
3. A near duplicate may live in another cell. The chance that it crossed the border to another
   centre follows from the distance to that border, separately for each half. Every vector
   visits cells in order of the product of both chances, until they hold its near duplicates
   with the wanted recall. It leaves out cells numbered below its own, whose vectors visit it.
4. The vectors that meet in a cell are compared exactly, in blocks, so no cell is too large for
   a task. A task returns a row for every vector, with the number of its links and one member of
   its group, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.llm.components import connected_components
from puzzle_league.llm.vectors import matrices
from puzzle_league.sources.storage import materialize

COSINE = 0.93
RECALL = 0.995
# Up to so many vectors, give or take chance, fit the codebooks; every vector is indexed.
SAMPLE_ROWS = 32_768
CELL_ROWS = 4096
CENTRES = 1024
ROUNDS = 10
# The cells at a task's hands hold this many vectors on either side, whatever their size.
BLOCK_ROWS = 4096
TILE_ROWS = 512


def units(matrix: np.ndarray) -> np.ndarray:
    """Rows divided by their length, in double precision; zero vectors stay zero."""
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), np.finfo(np.float64).tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(np.float64).tiny)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the length of each point, which is the same for all centres."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _codebook(points: np.ndarray, n: int) -> np.ndarray:
    """`n` centres among the points by k-means."""
    centres = points[np.random.default_rng(5).choice(len(points), n, replace=False)]
    for _ in range(ROUNDS):
        own = _distances(points, centres).argmin(axis=1)
        counts = np.bincount(own, minlength=n)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_codebooks(vectors: DataFrame, n_rows: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By dimension, the codebooks of the first and the second half of unit vectors. With them an
    average cell holds `CELL_ROWS` of all `n_rows` vectors, while `CENTRES` centres suffice."""
    share = max(1, math.ceil(n_rows / SAMPLE_ROWS))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).limit(2 * SAMPLE_ROWS).select("embedding").toArrow()
    found: dict[int, list[np.ndarray]] = {}
    for chunk in sample.column("embedding").chunks:
        for _, matrix in matrices(chunk):
            found.setdefault(matrix.shape[1], []).append(matrix)
    books = {}
    for dim, parts in found.items():
        points = np.unique(units(np.concatenate(parts)), axis=0)
        n = min(math.ceil(math.sqrt(n_rows / CELL_ROWS)), CENTRES, math.ceil(len(points) / 16))
        books[dim] = _codebook(points[:, :dim // 2], n), _codebook(points[:, dim // 2:], n)
    return books


def _chances(half: np.ndarray, centres: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Each point's centres by falling chance that a near duplicate of it is nearest to them, and
    those chances. A near duplicate strays by `spread` in every direction."""
    away = _distances(half, centres)
    nearest = away.argmin(axis=1)
    between = np.sqrt(np.maximum(((centres[nearest][:, None] - centres[None]) ** 2).sum(axis=2), 1e-30))
    border = (away - away.min(axis=1, keepdims=True)) / (2 * between)
    chance = 1 / (1 + np.exp(np.minimum(1.702 * border / spread, 700)))
    chance[np.arange(len(half)), nearest] = 1  # the own centre comes first
    order = np.argsort(-chance, axis=1, kind="stable")
    chance = np.take_along_axis(chance, order, axis=1)
    return order, chance / chance.sum(axis=1, keepdims=True)


def visited_cells(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> tuple[np.ndarray, ...]:
    """(row, cell) of every visit, the first of each row to its own cell. All rows walk their
    grids at once: the next cell is the likeliest among the next ones of every line."""
    spread = math.sqrt(max(2 - 2 * cosine, 1e-12) / points.shape[1])
    cut = points.shape[1] // 2
    lines, line_chance = _chances(points[:, :cut], books[0], spread)
    others, other_chance = _chances(points[:, cut:], books[1], spread)
    other_chance = np.concatenate([other_chance, np.zeros((len(points), 1))], axis=1)
    at = np.zeros(lines.shape, dtype=np.int64)
    held = np.zeros(len(points))
    rows, cells, open_rows = [], [], np.arange(len(points))
    for _ in range(lines.shape[1] * others.shape[1]):
        following = line_chance[open_rows] * np.take_along_axis(other_chance[open_rows], at[open_rows], axis=1)
        line = following.argmax(axis=1)
        place = at[open_rows, line]
        rows.append(open_rows)
        cells.append(lines[open_rows, line] * len(books[1]) + others[open_rows, place])
        held[open_rows] += following[np.arange(len(open_rows)), line]
        at[open_rows, line] += 1
        open_rows = open_rows[held[open_rows] < recall]
        if not len(open_rows):
            break
    return np.concatenate(rows), np.concatenate(cells)


def _placed(batches: Iterator[pa.RecordBatch], books: dict, cosine: float, recall: float) -> Iterator[pa.RecordBatch]:
    """The batch's vectors with the cells they visit, their own first. Dimensions without
    codebooks have one cell."""
    for batch in batches:
        for rows, matrix in matrices(batch.column("embedding")):
            visitor, cell = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
            if matrix.shape[1] in books:
                visitor, cell = visited_cells(units(matrix), books[matrix.shape[1]], cosine, recall)
            keep = cell >= cell[:len(rows)][visitor]
            visitor, cell = visitor[keep], cell[keep]
            order = np.argsort(visitor, kind="stable")
            bounds = np.searchsorted(visitor[order], np.arange(len(rows) + 1)).astype(np.int32)
            own = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(np.full(len(rows), matrix.shape[1], dtype=np.int32)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(cell[order]))], names=[*own.schema.names, "dim", "cells"])


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("embedding").combine_chunks()
    found = list(matrices(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column))
    return units(np.concatenate([matrix for _, matrix in found]))


def _groups(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The connected groups of a matrix of links between two sides, as the numbers of their rows
    and columns. Every row and column is read once."""
    across, open_rows = np.ascontiguousarray(linked.T), linked.any(axis=1)
    while open_rows.any():
        rows, columns = np.zeros(len(linked), dtype=bool), np.zeros(len(across), dtype=bool)
        new = np.array([open_rows.argmax()])
        while len(new):
            rows[new] = True
            reached = np.flatnonzero(linked[new].any(axis=0) & ~columns)
            columns[reached] = True
            new = np.flatnonzero(across[reached].any(axis=0) & ~rows) if len(reached) else reached
        open_rows &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def _compare(key: tuple, table: pa.Table, cosine: float) -> pa.Table:
    """Compare a block of a cell's residents with a block of all that visit it. Two residents meet
    twice, once from either side, and each is counted from its own; a visitor counts at once."""
    block, other = (k.as_py() for k in key[-2:])
    resident = table.column("resident").to_numpy()
    left = table.filter(pa.array(resident & (table.column("resident_block").to_numpy() == block)))
    right = table.filter(pa.array(table.column("block").to_numpy() == other))
    ids, other_ids = left.column("class_id").to_numpy(), right.column("class_id").to_numpy()
    found = [np.zeros(0, dtype=np.int64)] * 3
    if len(ids) and len(other_ids):
        points, others = _matrix(left), _matrix(right)
        linked = np.zeros((len(ids), len(other_ids)), dtype=bool)
        for start in range(0, len(ids), TILE_ROWS):
            tile = slice(start, start + TILE_ROWS)
            linked[tile] = (points[tile] @ others.T >= cosine) & (ids[tile, None] != other_ids)
        sizes, other_sizes = left.column("size").to_numpy(), right.column("size").to_numpy()
        visitor = ~right.column("resident").to_numpy()
        links = linked @ other_sizes
        other_links = np.where(visitor, sizes @ linked, 0)
        parts = []
        for rows, columns in _groups(linked):
            members = np.concatenate([ids[rows], other_ids[columns]])
            parts.append((members, np.full(len(members), members.min()), np.concatenate([links[rows], other_links[columns]])))
        found = [np.concatenate(part) for part in zip(*parts, strict=True)] if parts else found
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("a", "b", "links"), found, strict=True)})


def _met(placed: DataFrame, cosine: float) -> DataFrame:
    """(a, b, links) for every class that a task found linked: a member of the group, and how many
    vectors it is linked with there."""
    cell = ["label", "dim", "cell"]
    visits = placed.select("class_id", "size", "label", "dim", "embedding", F.posexplode("cells").alias("nth", "cell"))
    resident = F.col("nth") == 0
    counts = visits.groupBy(*cell).agg(F.count_if(resident).alias("residents"), F.count(F.lit(1)).alias("visits"))
    # A cell without residents, or with nobody to meet, needs no comparing.
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ROWS).cast("int")
    counts = counts.where("residents > 0 and visits > 1").select(*cell, blocks("residents").alias("_r"), blocks("visits").alias("_v"))
    place = lambda n: F.pmod(F.xxhash64("class_id"), F.col(n)).cast("int")
    met = visits.join(counts, cell).select(
        "class_id", "size", *cell, "embedding", resident.alias("resident"), place("_r").alias("resident_block"), place("_v").alias("block"), "_r", "_v")
    as_other = F.transform(F.sequence(F.lit(0), F.col("_r") - 1), lambda r: F.struct(r.alias("r"), F.col("block").alias("v")))
    as_resident = F.transform(F.sequence(F.lit(0), F.col("_v") - 1), lambda v: F.struct(F.col("resident_block").alias("r"), v.alias("v")))
    tasks = F.when(F.col("resident"), F.array_union(as_other, as_resident)).otherwise(as_other)
    dealt = met.select("class_id", "size", *cell, "embedding", "resident", "resident_block", "block", F.inline(tasks))
    return dealt.groupBy(*cell, "r", "v").applyInArrow(lambda key, table: _compare(key, table, cosine), "a bigint, b bigint, links bigint")


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): n_links, the number of other rows of its
    label whose vectors have at least this cosine with its own; component_id, the smallest vec_id
    reachable over such links; and kept, whether that is the row's own.

    No link is below the cosine. Links are found with about the given recall, and all links between
    equal vectors. Rows with a null label, and vectors that are null, empty, zero or hold a null or
    non-finite component, are linked with nothing, as are vectors of different dimensions. Repeated
    rows count each and are linked. Rows without a vec_id take no part and are kept.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    takes_part = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = ["label", "print1", "print2"]
    prints = [F.xxhash64("embedding").alias("print1"), F.xxhash64(F.lit(1), "embedding").alias("print2")]
    valid = vectors.where(takes_part).select("vec_id", "label", "embedding")
    classes = valid.select("*", *prints).groupBy(*same).agg(
        F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("size"), F.any_value("embedding").alias("embedding"))
    books = valid.sparkSession.sparkContext.broadcast(fit_codebooks(valid, vectors.count()))
    kind = {f.name: f.dataType.simpleString() for f in classes.schema.fields}
    placed = materialize(classes.mapInArrow(
        lambda b: _placed(b, books.value, cosine, recall), ", ".join(f"{c} {t}" for c, t in kind.items()) + ", dim int, cells array<bigint>"))
    met = materialize(_met(placed.withColumn("class_id", F.col("class_id").cast("bigint")), cosine))
    found = (placed.select(*same, "class_id", "size")
             .join(met.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "class_id"), "class_id", "left")
             .join(connected_components(met.select("a", "b")).withColumnRenamed("id", "class_id"), "class_id", "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component")))
    rows = vectors.select("vec_id", F.when(takes_part, F.col("label")).alias("label"), *prints)
    return rows.join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its near duplicates of the same label."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
