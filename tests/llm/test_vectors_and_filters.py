"""Near-duplicate vectors, filter interactions and whitening against plain versions."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from puzzle_league.llm import filter_audit, vector_dedup, whitening


def _groups_of(ids, links):
    """Smallest id reachable from each id."""
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("blocks", [40, 4096])
def test_near_vectors_equal_all_comparisons(spark, monkeypatch, tmp_path, blocks):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", blocks)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 100)
    rng = np.random.default_rng(2)
    rows = {i: (rng.normal(size=24), i % 3) for i in range(1200)}
    for i in range(1200, 1700):  # near and exact copies, in groups of very different sizes
        vector, label = rows[int(rng.integers(0, 1200)) if i % 2 else 7]
        rows[i] = (vector + rng.normal(size=24) * 0.2 * (i % 5 > 0), label)
    data = [(i, v.astype(np.float32).tolist(), label, "extra") for i, (v, label) in rows.items()]
    odd = [(3000, None, 1), (3001, [], 1), (3002, [1.0, None], 1), (3003, [float("nan")] * 24, 1), (3004, [0.0] * 24, 1),
           (3005, data[7][1], None), (3006, [3.0, 4.0], 1), (3007, [3.0, 4.1], 1), (None, data[7][1], 1)]
    table = spark.createDataFrame(data + [(*r, None) for r in odd], "vec_id long, embedding array<float>, label int, size string")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: tuple(r) for r in vector_dedup.vector_groups(spark, str(tmp_path)).collect()}

    matrix = np.array([d[1] for d in data], dtype=np.float64)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    labels = np.array([d[2] for d in data])
    near = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(data), dtype=bool)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True)] + [(3006, 3007), (3007, 3006)]
    ids = [*rows, *range(3000, 3008)]
    lowest = _groups_of(ids, links)
    counts = {i: sum(a == i for a, _ in links) for i in ids}
    assert got == {i: (i, counts[i], lowest[i], lowest[i] == i) for i in ids} | {None: (None, 0, None, True)}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_vectors(empty).collect() == []
    assert whitening.whiten(empty, whitening.fit(empty)).collect() == []


def _fails(text: str, copy: bool) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy}


def test_filter_orders_equal_applying_every_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "PIECE_BYTES", 50)
    rng = np.random.default_rng(4)
    texts = {}
    for i in range(150):
        n = int(rng.choice([0, 5, 199, 200, 900]))
        words = [f"wé{w}" + "X" * int(rng.random() < 0.1 * (i % 3)) for w in rng.integers(0, int(rng.choice([40, 3000])), n)]
        texts[i] = str(rng.choice([" ", "\n", "  \t"])).join(words) + ("$" if i % 7 == 0 else "")
    for i in range(150, 220):
        texts[i] = texts[i % 9]
    texts |= {300: None, 301: "", 302: "A" * 100_000, 303: "a b " * 60_000}
    lang = {i: ["en", "de", None][i % 3] for i in texts}
    labels = {i: (int(i % 4 == 0), int(i % 5 == 0)) for i in texts if i % 2 == 0}
    docs = [(i, t, lang[i], "x") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, part string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_orders(spark, str(tmp_path)).collect()}

    first = {}
    for i in sorted(texts):
        first.setdefault(texts[i] or "", i)
    fails = {i: _fails(t or "", first[t or ""] < i) for i, t in texts.items()}
    expected, removed_by = {}, {}
    for part in ("en", "de", ""):
        own = [i for i in texts if (lang[i] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                failing = sum(fails[i][name] for i in own)
                alone = sum(fails[i][name] and sum(fails[i].values()) == 1 for i in own)
                good, toxic = (sum(labels.get(i, (0, 0))[k] for i in out) for k in (0, 1))
                expected[part, "".join(order), step] = [len(left), len(out), failing - len(out), alone, good, toxic]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(out)
    assert got == {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_filter_orders_of_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, part string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.surviving_sets(empty, labels)).collect() == []


def test_whitened_vectors_equal_exact_sums(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = {i: (rng.normal(size=20) @ np.diag(np.linspace(1, 3, 20)) + 50).tolist() for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 600)} | {600: None, 601: [None] * 20, 602: [float("inf")] * 20, 603: []}
    spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], "vec_id long, embedding array<double>, n int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(got) == 600 * 16 and (got.n == 400).all() and got.identity_error.max() < 1e-9

    cells = {i: [int(np.floor(64 * c)) + 1_000_000 for c in v] for i, v in vectors.items() if i < 600}
    distinct = np.array(sorted(set(map(tuple, cells.values()))), dtype=object)
    n, sums = len(distinct), distinct.sum(axis=0)
    away = (distinct - sums / n).astype(np.float64)
    values, basis = np.linalg.eigh(away.T @ away / n)
    values, basis = values[::-1], basis[:, ::-1]
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(cells)].to_numpy()
    plain = (np.array(list(cells.values())) - (sums / n).astype(np.float64)) @ basis[:, :16] / np.sqrt(values[:16])
    np.testing.assert_allclose(np.abs(table), np.abs(plain), atol=1e-9)
    assert got.drop_duplicates("vec_id").set_index("vec_id").deviation.to_dict() == {
        i: sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for i, row in cells.items()}
    np.testing.assert_allclose(got[got.vec_id == 3].explained, values[:16] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("values", [[4, 3, 2, 1], [1, 1 + 1e-9, 1 + 2e-9, 0.5, 1e-8], [2, 2, 2, 1, 0, 0], [5]])
def test_eigenvectors_of_close_eigenvalues(values):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (3 * np.eye(len(values)) - basis.T @ basis) / 2
    matrix = (basis * np.array(values, dtype=np.longdouble)) @ basis.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    np.testing.assert_allclose(found, sorted(values, reverse=True), atol=1e-16 * max(values), rtol=1e-15)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-15)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * max(values)


def test_components_without_variance_are_null(spark):
    rows = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [1.0, 5.0])], "vec_id long, embedding array<double>")
    got = whitening.whiten(rows, whitening.fit(rows)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.whitened and abs(r.whitened)) for r in got] == [
        (1, 1, 1.0), (1, 2, None), (2, 1, 1.0), (2, 2, None), (3, 1, 1.0), (3, 2, None)]
    assert got[0].explained == 1.0 and got[0].identity_error < 1e-12
