"""Vector operators against direct calculations, over made-up vectors with odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.llm import top_scores, vector_codes, whitening
from pitchline.llm.vectors import exact

SCHEMA = "vec_id long, embedding array<float>, label int, row string, vector string, code string"
OPERATORS = {"codes": lambda t: vector_codes.encode_vectors(t)[0], "whitened": whitening.whiten,
             "scores": lambda t: top_scores.top_scores(t, F.col("vec_id") % 2 == 0)}


def made_up(seed, n, width=8):
    """Vectors in loose groups with copies, and unusable ones."""
    draw = np.random.default_rng(seed)
    points = (draw.standard_normal((n, width)) * 0.1 + draw.integers(-1, 2, (n, 1)) * np.linspace(0.1, 0.5, width)).astype(np.float32)
    points[n // 2:n // 2 + n // 4] = points[0]
    rows = [(int(i), p.tolist(), None if i % 7 == 0 else int(i % 3), "r", "v", "c") for i, p in enumerate(points)]
    bad = [None, [None] * width, [float("nan")] * width, [1.0] * (width - 1) + [float("-inf")], [1.0]]
    return rows, [*rows, *((n + i, b, 1, "r", "v", "c") for i, b in enumerate(bad))]


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    point = [0.5] * 8
    odd = spark.createDataFrame([(None, point, None, "", "", ""), (1, None, 1, "", "", ""), (2, point, 1, "", "", ""),
                                 (2, point, 1, "", "", ""), (4, [0.25] * 8, None, "", "", "")], SCHEMA)
    want = {"codes": 4, "whitened": 4, "scores": 6}
    assert len(OPERATORS[name](odd).collect()) == want[name]
    assert OPERATORS[name](odd.where("false")).count() == 0
    assert OPERATORS[name](odd.where("vec_id = 1")).count() == 0


@pytest.mark.parametrize("entries", [6, 500])
def test_codes_equal_full_rescans(spark, entries):
    rows, table = made_up(1, 300)
    points = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int).reshape(len(rows), 4, 2)
    books = points[:entries].transpose(1, 0, 2).copy()

    def assign():
        far = [((points[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(4)]
        return np.array([f.argmin(1) for f in far]).T, sum(f.min(1) for f in far)

    for _ in range(4):
        codes, _ = assign()
        for p in range(4):
            for entry in range(books.shape[1]):
                own = points[codes[:, p] == entry, p]
                if len(own):
                    books[p, entry] = own.sum(0) // len(own)
    codes, errors = assign()
    state, found = vector_codes.encode_vectors(spark.createDataFrame(table, SCHEMA).repartition(5), entries=entries)
    assert (found.entries == books).all()
    assert found.digest() == hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    got = {r.vec_id: (r.codes, sum(r.distances)) for r in state.collect()}
    assert got == {r[0]: (c.tolist(), e) for r, c, e in zip(rows, codes, errors, strict=True)}


def test_code_query_sums_errors_by_label(spark, scratch_dir):
    rows, table = made_up(2, 400)
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found, totals = vector_codes.vector_codes(spark, scratch_dir).collect(), defaultdict(int)
    label = {r[0]: r[2] for r in rows}
    for r in found:
        totals[label[r.vec_id]] += r.error
    assert len(found) == len(rows) and all(r.label_error == totals[label[r.vec_id]] and len(r.code) == 8 for r in found)


def test_scores_equal_brute_force(spark):
    rows, table = made_up(3, 500)
    points = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int)
    want = []
    for q in range(0, len(rows), 20):
        others = sorted((-int(points[q] @ points[i]), i) for i in range(len(rows)) if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(others, 1)]
    frame = spark.createDataFrame(table, SCHEMA).repartition(6)
    for block in (7, 1000):
        found = top_scores.top_scores(frame, F.col("vec_id") % 20 == 0, block_queries=block)
        assert sorted(map(tuple, found.collect())) == want


def test_large_components_stay_exact():
    a, b = exact(np.array([[2**26, 1]]), np.array([[2**26, 3]]))
    assert int((a @ b.T)[0, 0]) == 2**52 + 3


def test_eigenvalues_are_numbered_as_by_a_full_solver():
    draw = np.random.default_rng(5)
    for values in ([9, 5, 5, 5, 1, 0, 0, 0], [3, 2.9999999, 2.9999998, 1, 1, 1, 1, 1], [4, 0, 0, 0, 0, 0, 0, 0], [0] * 8,
                   [1e6, 2, 1e-3, 1e-4, 0, 0, 0, 0]):
        for turn in (np.eye(8), np.linalg.qr(draw.standard_normal((8, 8)))[0]):
            matrix = turn @ np.diag(np.array(values, float)) @ turn.T
            matrix = (matrix + matrix.T) / 2
            assert whitening.eigenvalues_above(matrix, 2.5) == sum(v > 2.5 for v in values)
            found, vectors = whitening.leading_eigenvectors(matrix, 4)
            want = [v for v in values[:4] if v > 0]
            assert np.allclose(found, want, rtol=1e-7, atol=1e-9)
            assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-9)
            assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values[0], 1))


def test_whitening_equals_a_full_solver(spark):
    rows, table = made_up(4, 300)
    points = np.floor(np.array([r[1] for r in rows], float) * 256).astype(int)
    fit = np.unique(points, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whitening.whiten(spark.createDataFrame(table, SCHEMA).repartition(3)).collect()
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        want = (points[r.vec_id] - sums / n) @ vectors[:, -r.component] / values[-r.component] ** 0.5
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(want - sign * r.whitened) < 1e-9 and r.n == n
        assert r.deviation == sum(int(d) ** 2 for d in n * points[r.vec_id] - sums)
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
