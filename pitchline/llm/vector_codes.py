"""Short codes for embedding vectors: each part of a vector names its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over all vectors, in whole numbers.
Between rounds every part keeps its entry and its exact distance to it. If that
entry did not move, no other unmoved entry can have come nearer, so the part is
compared with the moved entries only; a part whose entry moved is compared with
all of them. Both ways give the nearest entry, the lower one in a tie.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.vectors import as_lists, as_matrix, embeddings, exact, whole_vectors
from pitchline.session import materialize

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Labels are few; up to this many their totals are broadcast, beyond it they are joined by a shuffle.
BROADCAST_LABELS = 100_000


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every entry."""
    points, entries = exact(points, entries)
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def nearest(points: np.ndarray, entries: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the entries at ``places`` (ascending) for every point, and its distance."""
    far = squared_distances(points, entries[places])
    best = far.argmin(1)
    return places[best], far[np.arange(len(points)), best].astype(np.int64)


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             distances: np.ndarray) -> None:
    """Bring one part's ``codes`` and ``distances`` up to date after the entries marked in ``moved`` moved."""
    places = np.flatnonzero(moved)
    if not len(places):
        return
    rescan = moved[codes]
    codes[rescan], distances[rescan] = nearest(points[rescan], entries, np.arange(len(entries)))
    rest = np.flatnonzero(~rescan)
    code, distance = nearest(points[rest], entries, places)
    closer = (distance < distances[rest]) | ((distance == distances[rest]) & (code < codes[rest]))
    codes[rest[closer]], distances[rest[closer]] = code[closer], distance[closer]


def _assigned(state: DataFrame, books: Codebooks, moved: np.ndarray | None) -> DataFrame:
    """The vectors with the entry of each part and the distance to it, written as a table."""
    parts = len(books.entries)

    def assign(batches):
        for batch in batches:
            points = as_matrix(batch.column("vector")).reshape(batch.num_rows, parts, books.entries.shape[2])
            if moved is None:
                codes = np.zeros((batch.num_rows, parts), np.int64)
                distances, changed = np.zeros_like(codes), np.ones(books.entries.shape[:2], bool)
            else:
                codes = as_matrix(batch.column("codes")).astype(np.int64)
                distances, changed = as_matrix(batch.column("distances")).copy(), moved
            for part in range(parts):
                reassign(points[:, part], books.entries[part], changed[part], codes[:, part], distances[:, part])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"),
                 as_lists(codes, pa.int32()), as_lists(distances, pa.int64())],
                ["vec_id", "label", "vector", "codes", "distances"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema if f.name in ("vec_id", "label"))
    return materialize(state.mapInArrow(assign, f"{kinds}, vector array<int>, codes array<int>, distances array<long>"),
                       "vector-codes")


def _centred(state: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the rounded-down mean of its parts; an entry without parts stays."""
    parts, entries, width = books.entries.shape

    def add_up(batches):
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = as_matrix(batch.column("vector")).reshape(batch.num_rows, parts, width)
            codes = as_matrix(batch.column("codes"))
            for part in range(parts):
                np.add.at(sums[part], codes[:, part], points[:, part])
                counts[part] += np.bincount(codes[:, part], minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]),
                                          as_lists(sums.reshape(-1, width)[used], pa.int64())], ["place", "n", "sums"])

    totals = state.select("vector", "codes").mapInArrow(add_up, "place long, n long, sums array<long>").groupBy("place").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")).collect()
    centred = books.entries.copy().reshape(-1, width)
    for row in totals:
        centred[row.place] = [total // row.n for total in row.sums]
    return Codebooks(centred.reshape(books.entries.shape))


def encode_vectors(table: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors of (vec_id, embedding, label) and encode each vector.

    Returns the rows vec_id, label, vector, codes (one entry for each part) and
    distances (squared, to these entries), and the codebooks. These start as
    the parts of the vectors with the smallest ids; null ids come last and
    equal ids are ordered by their vectors. With fewer vectors than
    ``entries`` the codebooks are smaller. Unusable vectors are left out (see
    :func:`~pitchline.llm.vectors.whole_vectors`); repeated rows are encoded
    and counted each. The vectors' length must be a multiple of ``parts``.
    """
    vectors = whole_vectors(table, scale, "vec_id", "label")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, -1 if first else 0)
    books, moved = Codebooks(start.transpose(1, 0, 2).copy()), None
    state = _assigned(vectors, books, moved)
    for _ in range(rounds if first else 0):
        centred = _centred(state, books)
        moved, books = (centred.entries != books.entries).any(2), centred
        state = _assigned(state, books, moved)
    return state, books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding of a data folder, with the errors' totals by label."""
    state, books = encode_vectors(embeddings(spark, data_dir))
    rows = state.select("vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
                        .alias("code"), F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    totals = materialize(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
