"""Sparse least squares for many independent systems, such as one per competition.

A system is given by its non-zero entries only; neither its matrix nor the
matrix's square is ever built. Conjugate gradients need just products with a
vector, which are sums over the entries. Systems of bounded size are solved in
one task each; a larger one is spread over the cluster, where each product is a
join and an aggregation. Both start from zero, so of several solutions they
reach the shortest one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.session import materialize

#: Systems with up to this many entries, some 50 MB, are solved within one task.
TASK_ENTRIES = 1_000_000
#: Length of the normal equations' residual at which a solution counts as exact.
RESIDUAL = 1e-8


def least_squares(entries: DataFrame, penalty: float = 0.0, task_entries: int = TASK_ENTRIES) -> DataFrame:
    """Minimise, per system, the squares of (sum of weight * x - target) over its rows plus ``penalty`` * x².

    ``entries`` has (system, row, id, weight, target); rows and ids belong to
    one system each, and all entries of a row carry its target. Returns (id, x).
    """
    entries = materialize(entries.select("system", "row", "id", F.col("weight").cast("double"), F.col("target").cast("double")), "entries")
    sizes = materialize(entries.groupBy("system").agg(F.count(F.lit(1)).alias("n")), "system-sizes")

    def solve(system: pd.DataFrame) -> pd.DataFrame:
        ids, x = _solved(system, penalty)
        return pd.DataFrame({"id": ids, "x": x})

    out = entries.join(sizes.where(F.col("n") <= task_entries), "system", "left_semi") \
        .groupBy("system").applyInPandas(solve, "id long, x double")
    large = sizes.where(F.col("n") > task_entries)
    if large.isEmpty():
        return out
    return out.unionByName(_spread(entries.join(large, "system", "left_semi"), penalty))


def _solved(system: pd.DataFrame, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """One system's unknowns and their solution."""
    ids, unknown = np.unique(system["id"].to_numpy(), return_inverse=True)
    _, first, row = np.unique(system["row"].to_numpy(), return_index=True, return_inverse=True)
    weight, target = system["weight"].to_numpy(), system["target"].to_numpy()[first]

    def pulled(values: np.ndarray) -> np.ndarray:
        return np.bincount(unknown, weight * values[row], len(ids))

    x, rest = np.zeros(len(ids)), pulled(target)
    p = rest
    for _ in range(10 * len(ids)):
        left = rest @ rest
        if left <= RESIDUAL**2:
            break
        q = pulled(np.bincount(row, weight * p[unknown], len(first))) + penalty * p
        alpha = left / (p @ q)
        x, rest = x + alpha * p, rest - alpha * q
        p = rest + rest @ rest / left * p
    return ids, x


def _spread(entries: DataFrame, penalty: float) -> DataFrame:
    """All given systems solved together; a round writes one narrow table and sends four sums to the Spark driver."""
    entries = materialize(entries, "entries")

    def multiplied(vector: DataFrame) -> DataFrame:
        rows = entries.join(vector, "id").groupBy("row").agg(F.sum(F.col("weight") * F.col("p")).alias("value"))
        pulled = entries.join(rows, "row").select("id", (F.col("weight") * F.col("value")).alias("v"))
        own = vector.select("id", (penalty * F.col("p")).alias("v"))
        return pulled.unionByName(own).groupBy("id").agg(F.sum("v").alias("q"))

    start = F.sum(F.col("weight") * F.col("target"))
    state = materialize(entries.groupBy("id").agg(F.lit(0.0).alias("x"), start.alias("r"), start.alias("p")), "linear-round")
    left = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
    while left > RESIDUAL**2:
        step = materialize(state.join(multiplied(state.select("id", "p")), "id"), "linear-round")
        pq, rr, rq, qq = step.agg(*(F.sum(F.col(a) * F.col(b)) for a, b in ("pq", "rr", "rq", "qq"))).first()
        alpha = rr / pq
        left = max(rr - 2 * alpha * rq + alpha * alpha * qq, 0.0)
        rest = F.col("r") - alpha * F.col("q")
        state = step.select("id", (F.col("x") + alpha * F.col("p")).alias("x"), rest.alias("r"),
                            (rest + left / rr * F.col("p")).alias("p"))
    return state.select("id", "x")
