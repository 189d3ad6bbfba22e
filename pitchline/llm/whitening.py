"""Whitening of embedding vectors along the leading directions of their covariance.

The leading eigenvalues are found by slicing the spectrum. A symmetric matrix
less a shift has as many positive pivots as the matrix has eigenvalues above
the shift, so bisection on that count isolates each eigenvalue by its number.
Rayleigh quotient iteration then converges to it, and the counts just below
and above the result certify its number.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.vectors import as_matrix, embeddings, whole_vectors
from pitchline.session import materialize

SCALE, COMPONENTS = 256, 4
#: Eigenvalues closer than this share of the matrix's trace count as equal, and smaller ones as zero.
EQUAL = 1e-12
#: With a diagonal pivot at least this large beside the others, entries grow least (Bunch and Parlett, 1971).
PIVOT_RATIO = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDLᵀ factors."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        row, column = np.unravel_index(beside.argmax(), beside.shape)
        largest = int(diagonal.argmax())
        if not diagonal[largest] and not beside[row, column]:
            break
        if diagonal[largest] >= PIVOT_RATIO * beside[row, column]:
            pivot, above = [largest], above + int(rest[largest, largest] > 0)
        else:  # a block of two rows, which has one eigenvalue of each sign
            pivot, above = [int(row), int(column)], above + 1
        others = np.delete(np.arange(len(rest)), pivot)
        rest = rest[np.ix_(others, others)] - rest[np.ix_(others, pivot)] @ np.linalg.solve(
            rest[np.ix_(pivot, pivot)], rest[np.ix_(pivot, others)])
    return above


def rayleigh_iteration(matrix: np.ndarray, near: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue close to ``near`` and its unit vector, orthogonal to the columns of ``found``."""
    size, vector, value = np.trace(matrix), np.random.default_rng(len(found.T)).standard_normal(len(matrix)), near
    for step in range(30):
        vector = np.linalg.solve(matrix - (value + 4 * np.spacing(size)) * np.eye(len(matrix)), vector)
        vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # the first steps turn the vector towards the isolated eigenvalue
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 16 * np.spacing(size):
                break
    return value, vector


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their vectors as columns; zero ones are left out."""
    slack = EQUAL * float(np.trace(matrix))
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(count, eigenvalues_above(matrix, slack)) + 1):
        low, high = slack, (values[-1] if values else float(np.trace(matrix))) + 2 * slack
        while True:
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
            last = high - low <= slack
            if not last and (eigenvalues_above(matrix, low) > number or eigenvalues_above(matrix, high) < number - 1):
                continue
            value, vector = rayleigh_iteration(matrix, (low + high) / 2, vectors)
            if last or eigenvalues_above(matrix, value - slack) >= number > eigenvalues_above(matrix, value + slack):
                break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each component."""
    def add_up(batches):
        sums, n = np.zeros(0, np.int64), 0
        for batch in batches:
            points = as_matrix(batch.column("vector"))
            sums, n = points.sum(0, dtype=np.int64) + (sums if n else 0), n + len(points)
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(-1, len(sums)), pa.int32()),
                                          "total": pa.array([n, *sums.tolist()], pa.int64())})

    totals = dict(map(tuple, vectors.mapInArrow(add_up, "place int, total long").groupBy("place").sum("total").collect()))
    return totals.pop(-1, 0), np.array([totals[i] for i in sorted(totals)], np.int64)


def _covariance(vectors: DataFrame, n: int, centre: np.ndarray, offset: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of (vector - centre - offset) @ basis, centred before multiplying; ``centre`` is whole."""
    width = basis.shape[1]

    def multiply(batches):
        total = np.zeros((width, width))
        for batch in batches:
            points = (as_matrix(batch.column("vector")) - centre - offset) @ basis
            total += points.T @ points
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(width * width), pa.int32()), "total": total.ravel()})

    out = np.zeros(width * width)
    for row in vectors.mapInArrow(multiply, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        out[row.place] = row.total / n
    out = out.reshape(width, width)
    return (out + out.T) / 2


def whiten(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Every usable vector's position along the leading components, scaled to unit variance.

    Takes (vec_id, embedding) with components floor(scale * x). Mean and
    covariance are those of the distinct vectors, so copies weigh nothing.
    Returns one row for each vector and component: vec_id, component (from 1),
    n (distinct vectors), deviation (the exact squared distance of n times the
    vector from the sum of all; null beyond 64 bits), whitened, explained (the
    component's share of the variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity). Directions
    without variance have no rows, so equal vectors alone give none. Unusable
    vectors are left out (see :func:`~pitchline.llm.vectors.whole_vectors`).
    """
    vectors = whole_vectors(table, scale, "vec_id")
    distinct = materialize(vectors.select("vector").distinct(), "distinct-vectors")
    n, sums = _sums(distinct)
    centre = (2 * sums + n) // (2 * n) if n else sums
    rest = sums - n * centre
    offset = rest / max(n, 1)
    covariance = _covariance(distinct, n, centre, offset, np.eye(len(sums)))
    values, directions = leading_eigenvectors(covariance, components)
    basis = directions / np.sqrt(values)
    error = float(np.abs(_covariance(distinct, n, centre, offset, basis) - np.eye(len(values))).max(initial=0))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)

    def project(batches):
        for batch in batches:
            points, k = as_matrix(batch.column("vector")) - centre, len(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(points)), k))),
                 pa.array(np.tile(np.arange(1, k + 1), len(points)), pa.int32()),
                 pa.array(np.repeat((points * points).sum(1), k)), pa.array(np.repeat(points @ rest, k)),
                 pa.array(((points - offset) @ basis).ravel(), pa.float64()),
                 pa.array(np.tile(explained, len(points)), pa.float64())],
                ["vec_id", "component", "squares", "products", "whitened", "explained"])

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    # |n*x - S|^2 from sums over the centred vector: n^2 |y|^2 - 2n y.R + |R|^2
    deviation = (F.lit(Decimal(n * n)) * F.col("squares") - F.lit(Decimal(2 * n)) * F.col("products")
                 + F.lit(Decimal(sum(r * r for r in rest.tolist()))))
    return vectors.mapInArrow(project, f"vec_id {vec_id}, component int, squares long, products long, whitened double, explained double") \
        .select("vec_id", "component", F.lit(n).cast("long").alias("n"), deviation.try_cast("long").alias("deviation"),
                "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened embeddings of a data folder."""
    return whiten(embeddings(spark, data_dir))
