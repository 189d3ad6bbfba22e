"""Document quality: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (McMahan et
al., 2013), one example at a time. Training rows are dealt into shards; each
shard trains a model in its own task, and the shards' weights are averaged.
A score is one sparse dot product: the weights of a text's words and word
pairs are summed and divided by the square root of their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.llm.labelled import is_held_out, labelled_sample
from pitchline.sources.tables import read_table

BUCKET_BITS = 18
SHARDS = 8
EPOCHS = 3
MAX_TRAINING_ROWS = 24_000


@dataclass(frozen=True)
class QualityModel:
    """Weights by n-gram bucket; the last one is the bias."""

    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, data, offsets in texts.runs(column):
            sums, counts = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, bounds in _features(data, offsets):
                sums += texts.row_sums(self.weights[buckets], bounds)
                counts += np.diff(bounds)
            out.append(1 / (1 + np.exp(-(sums / np.sqrt(np.maximum(counts, 1)) + self.weights[-1]))))
        return np.concatenate(out)


def _features(data: np.ndarray, offsets: np.ndarray):
    """Buckets of the words and word pairs; all words that repeat one of the last two words share two pairs."""
    words, bounds = texts.hashed_tokens(data, offsets, fold=False)
    pairs, at = texts.hashed_pairs(words, bounds)
    if len(pairs):
        following = np.delete(np.arange(len(words)), bounds[:-1][np.diff(bounds) > 0])
        pairs[words[following] == words[np.maximum(following - 2, 0)]] = np.uint64(2**62)
        pairs[words[following] == words[following - 1]] = np.uint64(2**63)
    for hashes, at in ((words, bounds), (pairs, at)):
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), at


def train_shard(rows: pd.DataFrame, alpha: float = 0.3, beta: float = 1.0,
                l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """FTRL-Proximal over the rows (doc_id, text, label) of one shard; returns the weights."""
    size = 2**BUCKET_BITS + 1
    z, n = np.zeros(size), np.zeros(size)
    rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
    examples = []
    for first, data, offsets in texts.runs(pa.array(rows["text"], pa.string())):
        parts = list(_features(data, offsets))
        for i in range(len(offsets) - 1):
            grams, counts = np.unique(np.concatenate([b[at[i]:at[i + 1]] for b, at in parts]), return_counts=True)
            examples.append((np.append(grams, size - 1),
                             np.append(counts / np.sqrt(max(counts.sum(), 1)), 1.0), rows["label"][first + i]))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            at, x, label = examples[k]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            squares = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    return weights(np.arange(size))


def fit_quality(sample: DataFrame) -> QualityModel:
    """Train on rows (doc_id, text, label); without rows every text scores one half."""
    def train(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"weights": [train_shard(rows).astype(np.float32).tobytes()]})

    trained = (sample.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)))
                     .groupBy("shard").applyInPandas(train, "weights binary").collect())
    shards = [np.frombuffer(row["weights"], np.float32) for row in trained]
    return QualityModel(np.mean(shards, axis=0) if shards else np.zeros(2**BUCKET_BITS + 1, np.float32))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is of good quality; null texts score like empty ones."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))
    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every document with a model learned from ``labels.quality``.

    Returns doc_id, held_out, score and predicted, one row per input row
    (repeated rows and null ids included). Empty and null texts get the
    score of a text without words.
    """
    model = fit_quality(labelled_sample(documents, labels, "quality", max_training_rows))
    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                            quality_score(model, F.col("text")).alias("score")
                            ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of a data folder."""
    return score_quality(texts.documents(spark, data_dir), read_table(spark, data_dir, "labels"))
