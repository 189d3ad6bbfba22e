"""Toxic passages: maximum-scoring segments over token log-odds.

Each token's score is the log-odds of toxic against clean training text under
an informative Dirichlet prior (Monroe et al., 2008), shrunk by some standard
errors, less a fixed cost per token; cross-validation within the training rows
chooses both. All maximal segments of a document are found in one linear scan
(Ruzzo and Tompa, 1999). Extreme-value statistics
(Karlin and Altschul, 1990) turn a segment's score into evidence beyond what
a clean text of the same length would show by chance; the evidence of a
document's significant segments is summed and calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.llm.labelled import is_held_out, labelled_sample
from pitchline.session import materialize
from pitchline.sources.tables import read_table

BUCKET_BITS = 18
PRIOR_TOKENS = 10_000.0
#: Standard errors to shrink by and costs per token that cross-validation chooses from, and its number of parts.
SHRINKAGES, TOKEN_COSTS, PARTS = (0.5, 1.0, 2.5), (0.5, 1.0, 2.0), 4
THRESHOLD = 0.7
MAX_TRAINING_ROWS = 24_000


def token_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts: the buckets of their tokens, and where each text's tokens begin."""
    for _, data, offsets in texts.runs(column):
        hashes, bounds = texts.hashed_tokens(data, offsets)
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), bounds


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores by bucket, extreme-value parameters and the calibration line."""

    token_scores: np.ndarray
    decay: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def segments(self, tokens: Iterable[tuple[np.ndarray, np.ndarray]]):
        """For each text: its token count and its maximal segments (first token, past the last, score)."""
        for buckets, bounds in tokens:
            scores = self.token_scores[buckets]
            before = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
            gains = np.flatnonzero(scores > 0)
            cuts = np.searchsorted(gains, bounds)
            for i in range(len(bounds) - 1):
                own = gains[cuts[i]:cuts[i + 1]]
                found = maximal_segments(own.tolist(), before[own].tolist(), before[own + 1].tolist())
                yield int(bounds[i + 1] - bounds[i]), [(a - int(bounds[i]), b - int(bounds[i]), s) for a, b, s in found]

    def evidence(self, tokens: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Each text's summed evidence, in nats, of its significant segments."""
        return np.array([sum(max(0.0, self.decay * s - self.log_k - np.log(n)) for _, _, s in found)
                         for n, found in self.segments(tokens)], np.float64)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.intercept, -30, 30)))


def maximal_segments(places: list[int], before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, from the tokens of positive score.

    ``before`` and ``after`` are the running totals on either side of each
    such token. ``lower`` links a segment to the nearest earlier one whose
    total before it is smaller, so that the search skips what lies between.
    """
    found: list[tuple[int, int, float, float, int]] = []
    for place, low, high in zip(places, before, after, strict=True):
        start = place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                found.append((start, place + 1, low, high, k))
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


def token_log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket under a Dirichlet prior from both classes' counts, and their standard errors."""
    both = toxic + clean
    prior = PRIOR_TOKENS * (both + 0.01) / (both + 0.01).sum()
    a, b = toxic + prior, clean + prior
    return np.stack([np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b)), np.sqrt(1 / a + 1 / b)]).astype(np.float32)


def token_scores(odds: np.ndarray, shrinkage: float, token_cost: float) -> np.ndarray:
    """Log-odds shrunk by so many standard errors, less the cost of a token."""
    return np.sign(odds[0]) * np.maximum(np.abs(odds[0]) - np.float32(shrinkage) * odds[1], 0) - np.float32(token_cost)


def chance_decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over clean tokens, found by bisection."""
    share, low, high = counts / max(counts.sum(), 1), 1e-6, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(middle * scores, 50)) < 1 else (low, middle)
    return low


def _calibrate(x: np.ndarray, label: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one input, each value standing for so many rows, by Newton steps with a small ridge."""
    features, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = features.T @ (features * (rows * p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        w -= np.linalg.solve(hessian, features.T @ (rows * (p - label)) + 0.01 * w)
    return float(max(w[0], 0.0)), float(w[1])


def _calibrated(sample: DataFrame, odds: np.ndarray, decays: np.ndarray,
                settings: list[tuple[float, float]]) -> list[tuple[float, dict[str, float]]]:
    """Fit each setting's extreme-value and calibration parameters: (log loss, parameters).

    ``odds`` holds the log-odds that score each part of the rows. They are sent
    to the tasks once, which derive the scores of all settings from them, and
    only counts of equal results come back.
    """
    sent = sample.sparkSession.sparkContext.broadcast(odds)

    def by_setting(batch: pa.RecordBatch, log_k: list[float]):
        for part in range(PARTS):
            rows = batch.filter(pa.array(batch.column("part").to_numpy() == part))
            tokens = list(token_buckets(rows.column("text")))
            for number, setting in enumerate(settings):
                yield number, rows.column("label").to_numpy(), tokens, ToxicityModel(
                    token_scores(sent.value[part], *setting), float(decays[part, number]), log_k[number])

    def measure(batches):
        for batch in batches:
            for number, label, tokens, model in by_setting(batch, [0.0] * len(settings)):
                excess = [model.decay * max(s for _, _, s in found) - float(np.log(n))
                          for (n, found), is_toxic in zip(model.segments(tokens), label, strict=True) if found and not is_toxic]
                yield pa.RecordBatch.from_pydict({"setting": pa.array([number] * len(excess), pa.int32()),
                                                  "excess": pa.array(excess, pa.float64())})

    excess = dict(map(tuple, sample.mapInArrow(measure, "setting int, excess double").groupBy("setting").avg("excess").collect()))
    log_k = [excess[i] - float(np.euler_gamma) if i in excess else 0.0 for i in range(len(settings))]

    def weigh(batches):
        for batch in batches:
            for number, label, tokens, model in by_setting(batch, log_k):
                yield pa.RecordBatch.from_pydict({"setting": pa.array([number] * len(label), pa.int32()),
                                                  "label": pa.array(label, pa.int32()),
                                                  "evidence": pa.array(model.evidence(tokens))})

    # texts without evidence are nearly all, and count as one value
    seen = sample.mapInArrow(weigh, "setting int, label int, evidence double").groupBy("setting", "label", "evidence").agg(
        F.count(F.lit(1)).alias("rows")).toPandas().sort_values(["setting", "label", "evidence"])
    out = []
    for number in range(len(settings)):
        own = seen[seen["setting"] == number]
        evidence, label, rows = (own[name].to_numpy() for name in ("evidence", "label", "rows"))
        slope, intercept = _calibrate(np.log1p(evidence), label, rows)
        toxic = ToxicityModel(odds[0, 0], slope=slope, intercept=intercept).probability(evidence)
        loss = float(-(rows * np.log(np.where(label == 1, toxic, 1 - toxic))).sum() / rows.sum())
        out.append((loss, {"log_k": log_k[number], "slope": slope, "intercept": intercept}))
    sent.unpersist()
    return out


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from rows (doc_id, text, label); without both labels every text scores 0.

    The shrinkage and the token cost are those with the least log loss where
    each part of the rows is scored by a model learned from the other parts.
    """
    buckets = 2**BUCKET_BITS
    sample = sample.select("text", "label", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int").alias("part"))

    def count(batches):
        totals = np.zeros(PARTS * 2 * buckets, np.int64)
        for batch in batches:
            group = batch.column("part").to_numpy().astype(np.int64) * 2 + batch.column("label").to_numpy()
            first = 0
            for found, bounds in token_buckets(batch.column("text")):
                own = np.repeat(group[first:first + len(bounds) - 1], np.diff(bounds))
                places, tokens = np.unique(own * buckets + found, return_counts=True)
                totals[places] += tokens
                first += len(bounds) - 1
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": pa.array(used, pa.int32()), "tokens": totals[used]})

    counted = sample.mapInArrow(count, "place int, tokens long").groupBy("place").agg(F.sum("tokens").alias("tokens")).toArrow()
    counts = np.zeros(PARTS * 2 * buckets)
    counts[counted.column("place").to_numpy()] = counted.column("tokens").to_numpy()
    del counted
    counts = counts.reshape(PARTS, 2, buckets)
    clean, toxic = counts.sum(0)
    if not clean.sum() or not toxic.sum():
        return ToxicityModel(np.full(buckets, -min(TOKEN_COSTS), np.float32), slope=0.0, intercept=-30.0)
    settings = list(product(SHRINKAGES, TOKEN_COSTS))
    odds = np.stack([token_log_odds(toxic - own[1], clean - own[0]) for own in counts])
    decays = np.array([[chance_decay(token_scores(part, *setting), clean - own[0]) for setting in settings]
                       for part, own in zip(odds, counts, strict=True)])
    losses = [loss for loss, _ in _calibrated(sample, odds, decays, settings)]
    chosen = settings[min(range(len(settings)), key=losses.__getitem__)]
    odds = token_log_odds(toxic, clean)
    scores = token_scores(odds, *chosen)
    decay = chance_decay(scores, clean)
    [(_, parameters)] = _calibrated(sample, np.broadcast_to(odds, (PARTS, *odds.shape)), np.full((PARTS, 1), decay), [chosen])
    return ToxicityModel(scores, decay, **parameters)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; null texts score like empty ones."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(model.evidence(token_buckets(column))))
    return score(text)


def toxic_passages(model: ToxicityModel, text: Column) -> Column:
    """Every significant segment of a text: first token, number of tokens and evidence in nats."""
    @F.arrow_udf("array<struct<first_token: long, tokens: long, evidence: double>>")
    def passages(column: pa.Array) -> pa.Array:
        out = []
        for n, found in model.segments(token_buckets(column)):
            scored = [(a, b - a, model.decay * s - model.log_k - float(np.log(n))) for a, b, s in found]
            out.append([{"first_token": a, "tokens": k, "evidence": e} for a, k, e in scored if e > 0])
        return pa.array(out, pa.list_(pa.struct([("first_token", pa.int64()), ("tokens", pa.int64()),
                                                 ("evidence", pa.float64())])))
    return passages(text)


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents, written once and read three times."""
    return fit_toxicity(materialize(labelled_sample(documents, labels, "toxic", max_training_rows), "toxic-sample"))


def score_toxicity(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every document with a model learned from ``labels.toxic``.

    Returns doc_id, held_out, score and predicted, one row per input row
    (repeated rows and null ids included). Empty and null texts hold no
    evidence and get the lowest score.
    """
    model = learn_toxicity(documents, labels, max_training_rows)
    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                            toxicity_score(model, F.col("text")).alias("score")
                            ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of a data folder."""
    return score_toxicity(texts.documents(spark, data_dir), read_table(spark, data_dir, "labels"))
