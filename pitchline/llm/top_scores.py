"""Exact search for the highest inner products, by a uniform threshold in three phases.

A score is the sum of a few local scores, one for each slice of the vectors.

1. Every task lists, for each query, the vectors with the highest local scores.
   The k-th best full score among all listed vectors is a safe cutoff: the
   answer holds no lower one.
2. The cutoff goes back to all tasks. A vector can reach it only if one of its
   local scores reaches the cutoff divided by the number of slices, so only
   such entries are collected.
3. Their remaining local scores are added, which gives exact scores, and the
   best k of them are the answer.

Queries are taken in blocks of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm.vectors import as_matrix, embeddings, exact, whole_vectors
from pitchline.session import scratch_path

SCALE, BEST, SLICES = 1024, 10, 4
QUERY_EVERY = 100
#: Queries sent to all tasks at once, and how many of them a task scores together.
BLOCK_QUERIES, TOGETHER = 16_384, 256
FOUND = "query int, vec_id long, score long"


def best_entries(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> list[np.ndarray]:
    """The k entries of each query with the highest scores, smaller ids first among equals."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[kept], vec_id[kept], score[kept]]


def highest_local(local: list[np.ndarray], first: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: (query, vector) places of the highest local scores of each slice, one more than k for the query itself."""
    count = local[0].shape[1]
    listed = np.full(local[0].shape, count <= k + 1)
    if count > k + 1:
        for scores in local:
            np.put_along_axis(listed, np.argpartition(scores, -k - 1, axis=1)[:, -k - 1:], True, axis=1)
    return np.nonzero(listed)


def reaching(cutoffs: np.ndarray) -> Callable:
    """Phase 2: (query, vector) places with a local score of at least the query's cutoff over the number of slices."""
    def collect(local: list[np.ndarray], first: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        highest = np.maximum.reduce(local) * len(local)
        return np.nonzero(highest >= cutoffs[first:first + len(highest), None])
    return collect


def _search(vectors: DataFrame, rows: np.ndarray, queries: np.ndarray, k: int, slices: int, choose: Callable) -> DataFrame:
    """Each task's best k entries for each query among those that ``choose`` picks by their local scores."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            own, ids = (batch.column(name).to_numpy() for name in ("row", "vec_id"))
            asked, points = exact(queries, as_matrix(batch.column("vector")))
            cuts = np.array_split(np.arange(points.shape[1]), slices)
            for first in range(0, len(asked), TOGETHER):
                local = [asked[first:first + TOGETHER, cut] @ points[:, cut].T for cut in cuts]
                query, place = choose(local, first, k)
                other = rows[first + query] != own[place]
                query, place = query[other], place[other]
                score = sum(scores[query, place] for scores in local).astype(np.int64)
                kept = [np.concatenate(pair) for pair in zip(kept, (first + query, ids[place], score), strict=True)]
            kept = best_entries(*kept, k)
        yield pa.RecordBatch.from_arrays([pa.array(kept[0], pa.int32()), pa.array(kept[1], pa.int64()),
                                          pa.array(kept[2], pa.int64())], ["query", "vec_id", "score"])
    return vectors.mapInArrow(search, FOUND)


def top_scores(table: DataFrame, is_query: Column, k: int = BEST, scale: int = SCALE, slices: int = SLICES,
               block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The k highest inner products of each query row with all other rows of (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer than k other rows gets all of them.
    Components are taken as floor(scale * x). Unusable vectors (see
    :func:`~pitchline.llm.vectors.whole_vectors`) and rows without an id take
    no part. A repeated row is a row of its own: it is asked again, and finds
    its copies.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table.where(F.col("vec_id").isNotNull()), scale, "vec_id")
    asked = vectors.where(is_query)
    blocks = max(1, -(-asked.count() // block_queries))
    place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    out = scratch_path(spark, "top-scores")
    for block in range(blocks):
        queries = asked.where(F.pmod("row", F.lit(blocks)) == block).toArrow()
        rows, ids = (queries.column(name).to_numpy() for name in ("row", "vec_id"))
        points = as_matrix(queries.column("vector").combine_chunks())
        listed = _search(vectors, rows, points, k, slices, highest_local)
        cutoffs = np.full(len(rows), np.iinfo(np.int64).min)
        for found in listed.withColumn("place", F.row_number().over(place)).where(F.col("place") == k).collect():
            cutoffs[found.query] = found.score
        named = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(ids)), pa.int32()), "query_id": ids}))
        _search(vectors, rows, points, k, slices, reaching(cutoffs)) \
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k) \
            .join(F.broadcast(named), "query").select("query_id", "rank", "vec_id", "score") \
            .write.mode("append").parquet(out)
    return spark.read.parquet(out)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding of a data folder."""
    return top_scores(embeddings(spark, data_dir), F.col("vec_id") % QUERY_EVERY == 0)
