"""Learned reports against the quality bars of their purpose, on held-out weeks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from conftest import data_root
from pitchline.plans import title_odds
from pitchline.operators import matches as M

FOLDERS = ["sf0.01", "odd"]


def replayed_title_odds(matches, seasons):
    """Champion shares from seasons played out match by match."""
    draw, teams = random.Random(8), sorted({t for m in matches for t in (m.team1, m.team2)})
    scored, start = {t: [] for t in teams}, {t: [0, 0, 0] for t in teams}

    def add(table, one, two, a, b):
        for team, own, other in ((one, a, b), (two, b, a)):
            table[team] = [x + y for x, y in zip(table[team], (3 if own > other else int(own == other), own - other, own), strict=True)]

    for m in matches:
        if m.week <= 19:
            scored[m.team1].append(m.goals1)
            scored[m.team2].append(m.goals2)
            add(start, m.team1, m.team2, m.goals1, m.goals2)
    wins = dict.fromkeys(teams, 0)
    for _ in range(seasons):
        table = dict(start)
        for m in matches:
            if m.week > 19:
                add(table, m.team1, m.team2, *(draw.choice(scored[t] or [0]) for t in (m.team1, m.team2)))
        wins[max(reversed(teams), key=lambda t: (table[t], [-ord(c) for c in t]))] += 1
    return {t: (start[t][0], n / seasons) for t, n in wins.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_odds_equal_seasons_played_out_one_by_one(spark, folder):
    df = spark.read.parquet(f"{data_root()}/{folder}/match_stats.parquet")
    odds = title_odds.title_odds(df)
    found = {(r.competition, r.team): (r.points_so_far, r.title_chance) for r in odds.collect()}
    assert found == {(r.competition, r.team): (r.points_so_far, r.title_chance) for r in odds.repartition(3).collect()}
    matches = M.scored_matches(df, need_week=True).where("team1 IS NOT NULL AND team2 IS NOT NULL").collect()
    for competition in {m.competition for m in matches}:
        own = {team: value for (c, team), value in found.items() if c == competition}
        assert abs(sum(chance for _, chance in own.values()) - 1) < 1e-9
        want = replayed_title_odds([m for m in matches if m.competition == competition], 1_500)
        assert set(own) == set(want)
        assert all(own[t][0] == points and abs(own[t][1] - chance) < 0.06 for t, (points, chance) in want.items())


def test_equal_seasons_are_decided_by_name():
    teams = [{"team": t, "points": 3, "difference": 0, "goals_for": 1, "scored": None} for t in "abc"]
    assert title_odds.champions(teams, [], [1], 7).tolist() == [7, 0, 0]
    teams[2]["scored"] = [{"goals": 2, "n": 5}]
    assert title_odds.champions(teams, [{"team1": "c", "team2": "a", "n": 1}], [1], 7).tolist() == [0, 0, 7]
