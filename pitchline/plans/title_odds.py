"""Each team's chance of the title as of mid-season, by playing out the rest many times.

A season's summary is small: the table so far, how often each team scored how
many goals, and who still meets whom. It is sent to many tasks, each of which
plays its own numbered share of the seasons with its own seed, so results are
the same however the work is spread.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions import scores
from pitchline.operators import matches as M
from pitchline.session import materialize
from pitchline.sources.tables import over_table

LAST_PLAYED_WEEK = 19
#: With 10,000 seasons a chance has a standard error of 0.005 at most.
SEASONS, SEASONS_PER_TASK = 10_000, 500
#: Matches drawn at once, which bounds the arrays of a task.
MATCHES_AT_ONCE = 2_000


def champions(teams: list[dict], fixtures: list[dict], seed: list[int], seasons: int) -> np.ndarray:
    """How many of the simulated seasons each team wins; ``teams`` are in name order."""
    place = {team["team"]: i for i, team in enumerate(teams)}
    # team i's scores lie between i and i + 1, each as wide as its share of the team's matches
    edges, goals, last = [], [], []
    for i, team in enumerate(teams):
        seen = sorted((s["goals"], s["n"]) for s in team["scored"] or []) or [(0, 1)]
        edges += (i + np.cumsum([n for _, n in seen]) / sum(n for _, n in seen)).tolist()
        goals += [g for g, _ in seen]
        last.append(len(edges) - 1)
    edges, goals, last = np.array(edges), np.array(goals), np.array(last)
    table = np.tile(np.array([[t["points"], t["difference"], t["goals_for"]] for t in teams], float).T[:, None], (1, seasons, 1))
    draw = np.random.default_rng(seed)
    sides = np.repeat([[place[f["team1"]], place[f["team2"]]] for f in fixtures], [f["n"] for f in fixtures], axis=0).reshape(-1, 2).astype(int)
    for first in range(0, len(sides), MATCHES_AT_ONCE):
        one, two = sides[first:first + MATCHES_AT_ONCE].T
        a, b = (goals[np.minimum(np.searchsorted(edges, side + draw.random((seasons, len(side))), "right"), last[side])] for side in (one, two))
        plays = np.eye(len(teams))
        for side, own, other in ((one, a, b), (two, b, a)):
            for row, gained in enumerate((3 * (own > other) + (own == other), own - other, own)):
                table[row] += gained @ plays[side]
    best = np.ones((seasons, len(teams)), bool)
    for column in table:
        best &= column == np.where(best, column, -np.inf).max(1, keepdims=True)
    return np.bincount(best.argmax(1), minlength=len(teams))


def title_odds(df: DataFrame, last_played_week: int = LAST_PLAYED_WEEK, seasons: int = SEASONS) -> DataFrame:
    """Points after ``last_played_week`` and the champion probability of every team.

    In a simulated season each side of a later match scores what its team did
    in a played match drawn at random, 0 if it has none. Points, goal
    difference, goals and the name decide the title. A team in a competition
    always has a row, and a competition's chances sum to 1.
    """
    matches = M.scored_matches(df, need_week=True).where(F.col("team1").isNotNull() & F.col("team2").isNotNull())
    # one row per team and score, or per later pair: bounded by the clubs, however many rows they have
    played = F.col("week") <= last_played_week
    results = materialize(M.team_sides(matches.withColumn("played", played), keep=["competition", "played"]).groupBy(
        "competition", "played", "side", "team", "opponent", F.when(F.col("played"), F.col("goals_for")).alias("goals_for"),
        F.when(F.col("played"), F.col("goals_against")).alias("goals_against")).agg(F.count(F.lit(1)).alias("n")), "results")

    def total(value) -> Column:
        return F.coalesce(F.sum(F.when(F.col("played"), value * F.col("n"))), F.lit(0)).cast("long")

    points = scores.result_points(F.col("goals_for"), F.col("goals_against"))
    scored = results.where("played").groupBy("competition", "team", F.col("goals_for").alias("goals")).agg(F.sum("n").alias("n")) \
        .groupBy("competition", "team").agg(F.collect_list(F.struct("goals", "n")).alias("scored"))
    table = materialize(results.groupBy("competition", "team").agg(
        total(points).alias("points"), total(F.col("goals_for") - F.col("goals_against")).alias("difference"),
        total(F.col("goals_for")).alias("goals_for")).join(scored, ["competition", "team"], "left"), "table")
    fixtures = results.where("NOT played AND side = 1").groupBy("competition").agg(F.array_sort(F.collect_list(
        F.struct(F.col("team").alias("team1"), F.col("opponent").alias("team2"), "n"))).alias("fixtures"))
    shares = F.sequence(F.lit(0), F.lit(-(-seasons // SEASONS_PER_TASK) - 1))
    summary = table.groupBy("competition").agg(F.array_sort(F.collect_list(F.struct("team", "points", "difference", "goals_for", "scored")))
                                               .alias("teams")).join(fixtures, "competition", "left") \
        .withColumn("share", F.explode(shares)).repartition("competition", "share")

    def play(batches):
        for batch in batches:
            for row in batch.to_pylist():
                wins = champions(row["teams"], row["fixtures"] or [], [zlib.crc32(row["competition"].encode()), row["share"]],
                                 min(SEASONS_PER_TASK, seasons - row["share"] * SEASONS_PER_TASK))
                yield pa.RecordBatch.from_pydict({"competition": [row["competition"]] * len(wins),
                                                  "team": [team["team"] for team in row["teams"]], "wins": wins})

    wins = summary.mapInArrow(play, "competition string, team string, wins long").groupBy("competition", "team").agg(F.sum("wins").alias("wins"))
    return table.join(wins, ["competition", "team"]).select(
        "competition", "team", F.col("points").alias("points_so_far"), (F.col("wins") / seasons).alias("title_chance"))


title_odds_from_dir = over_table(title_odds)
