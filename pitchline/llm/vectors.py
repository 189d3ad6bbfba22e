"""Embedding vectors as whole numbers, so that distances and products over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.session import materialize
from pitchline.sources.tables import read_table

#: Components must be smaller than this in size; then squares summed over a vector fit 64 bits.
LARGEST = 2.0**18


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def whole_vectors(table: DataFrame, scale: int, *keep: str) -> DataFrame:
    """Columns ``keep`` of a table and its ``embedding`` as ``vector``: floor(scale * x) of every component.

    The result is written once and numbers its rows (column ``row``). Left out
    are vectors that are null, hold a null or non-finite component, or are
    shorter than the longest one. A finite component of 2**18 or more in size
    stops the job.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < LARGEST, F.floor(x.cast("double") * scale).cast("int"))
                        .otherwise(F.raise_error(F.lit("vector component too large")).cast("int")))
    written = materialize(table.where(usable).select(*keep, whole.alias("vector"),
                                                     F.monotonically_increasing_id().alias("row")), "vectors")
    length = written.agg(F.max(F.size("vector"))).first()[0]
    return written.where(F.size("vector") == F.lit(length))


def as_matrix(column: pa.Array) -> np.ndarray:
    """One matrix row for each list of a column; the lists have one length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def as_lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with one entry for each matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays as doubles where products summed over their rows stay exact, else as 64-bit integers."""
    peak = max((int(np.abs(a).max()) for a in arrays if a.size), default=0)
    fast = 4 * peak * peak * max(a.shape[-1] for a in arrays) < 2**53
    return [a.astype(np.float64 if fast else np.int64) for a in arrays]
