"""Bounded samples of labelled documents, which the trained operators learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows with these ids are kept out of training, to measure a model on them.
FOLDS, HELD_OUT_FOLD = 3, 1


def is_held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose rows no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Labelled training documents as (doc_id, text, label), about ``max_rows`` of them at most.

    Rows are chosen by a hash of their id, so that reruns agree. Labels other
    than 0 and 1, null ids and held-out ids are left out. The chosen ids are
    broadcast, as ``max_rows`` bounds them.
    """
    known = labels.select(F.col("doc_id").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    total = known.count()
    if total > max_rows:
        share = F.lit(int(2**32 * max_rows / total))
        known = known.where(F.pmod(F.xxhash64(F.col("doc_id")), F.lit(2**32)) < share)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
