"""Elo and Massey ratings against direct Python computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from conftest import data_root, duck_rows
from pitchline.operators.linear import least_squares
from pitchline.plans import ratings as R
from pitchline.plans.standings import SCORED_MATCHES_SQL

FOLDERS = ["odd", "sf0.01"]


def scored(folder):
    return duck_rows(SCORED_MATCHES_SQL + " SELECT competition, week, team1, team2, goals1, goals2 FROM sm",
                     f"{data_root()}/{folder}", ["match_stats"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_elo_equals_sequential_updates(spark, folder):
    per = defaultdict(list)
    for c, w, t1, t2, g1, g2 in scored(folder):
        if w is not None and t1 is not None and t2 is not None:
            per[c].append((w, t1, t2, g1, g2))
    want = {}
    for c, ms in per.items():
        rating = defaultdict(lambda: 1500.0)
        played = defaultdict(int)
        for week in sorted({m[0] for m in ms}):
            before = dict(rating)
            delta = defaultdict(float)
            for w, t1, t2, g1, g2 in ms:
                if w != week:
                    continue
                r1, r2 = before.get(t1, 1500.0), before.get(t2, 1500.0)
                e1 = 1 / (1 + 10 ** ((r2 - r1) / 400))
                e2 = 1 / (1 + 10 ** ((r1 - r2) / 400))
                s1 = 1.0 if g1 > g2 else 0.5 if g1 == g2 else 0.0
                delta[t1] += 20 * (s1 - e1)
                delta[t2] += 20 * ((1 - s1) - e2)
                played[t1] += 1
                played[t2] += 1
            for t, d in delta.items():
                rating[t] = before.get(t, 1500.0) + d
        for t in played:
            want[(c, t)] = (rating[t], played[t])
    got = {(r.competition, r.team): (r.rating, r.matches) for r in R.elo_ratings_from_dir(
        spark, f"{data_root()}/{folder}").collect()}
    assert set(got) == set(want)
    assert all(abs(got[k][0] - v[0]) < 1e-9 and got[k][1] == v[1] for k, v in want.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_massey_minimises_squares_with_zero_sum_groups(spark, folder):
    per = defaultdict(list)
    for c, _, t1, t2, g1, g2 in scored(folder):
        if t1 is not None and t2 is not None:
            per[c].append((t1, t2, g1 - g2))
    got = {(r.competition, r.team): r.rating for r in R.massey_ratings_from_dir(
        spark, f"{data_root()}/{folder}").collect()}
    for c, ms in per.items():
        teams = sorted({t for m in ms for t in m[:2]})
        ix = {t: i for i, t in enumerate(teams)}
        rows = [(ix[a], ix[b], y) for a, b, y in ms if a != b]
        x = np.zeros((len(rows), len(teams)))
        for k, (i, j, _) in enumerate(rows):
            x[k, i], x[k, j] = 1, -1
        y = np.array([r[2] for r in rows], dtype=float)
        want, *_ = np.linalg.lstsq(x, y, rcond=None)
        for t in teams:
            v = want[ix[t]]
            assert abs(got[(c, t)] - v) <= max(1e-6, 1e-6 * abs(v))


@pytest.mark.parametrize("folder", FOLDERS)
def test_player_ratings_equal_a_dense_solution(spark, folder):
    sides = ", ".join(f"list_distinct(list_filter(list_transform(team{i}_startings, lambda x: trim(x)), lambda x: x IS NOT NULL)) AS p{i}" for i in (1, 2))
    sql = SCORED_MATCHES_SQL.replace("SELECT competition, trim(team1_name)", f"SELECT {sides}, competition, trim(team1_name)").replace(
        "SELECT competition, team1, team2, matchweek,", "SELECT p1, p2, competition, team1, team2, matchweek,")
    per = defaultdict(list)
    for c, t1, t2, margin, p1, p2 in duck_rows(sql + " SELECT competition, team1, team2, goals1 - goals2, p1, p2 FROM sm",
                                               f"{data_root()}/{folder}", ["match_stats"]):
        if t1 is not None and t2 is not None and p1 and p2:
            per[c].append((margin, {(t1, p) for p in p1}, {(t2, p) for p in p2}))
    got = {(r.competition, r.team, r.player): (r.starts, r.rating) for r in R.player_impact_ratings_from_dir(
        spark, f"{data_root()}/{folder}").collect()}
    seen = 0
    for c, matches in per.items():
        names = sorted({name for _, a, b in matches for name in a | b})
        place = {name: i for i, name in enumerate(names)}
        x = np.zeros((len(matches), len(names)))
        for row, (_, a, b) in zip(x, matches, strict=True):
            for name in a:
                row[place[name]] += 1
            for name in b:
                row[place[name]] -= 1
        want = np.linalg.solve(x.T @ x + 10 * np.eye(len(names)), x.T @ np.array([m[0] for m in matches], float))
        for name, rating in zip(names, want, strict=True):
            starts, found = got[(c, *name)]
            assert abs(found - rating) <= 1e-6 and starts == sum(name in a | b for _, a, b in matches)
        seen += len(names)
    assert seen == len(got)


def test_systems_spread_over_tasks_give_the_same_solution(spark):
    draw = np.random.default_rng(6)
    rows = [(f"s{k}", 100 * k + row, 10 * k + int(i), float(draw.integers(1, 4)), float(row % 3))
            for k in range(3) for row in range(6) for i in draw.choice(4, 2 + k % 2, replace=False)]
    entries = spark.createDataFrame(rows, "system string, row long, id long, weight double, target double")
    in_tasks, spread = (dict(map(tuple, least_squares(entries, 1.0, limit).collect())) for limit in (1_000, 13))
    assert set(in_tasks) == set(spread) and all(abs(in_tasks[k] - v) < 1e-7 for k, v in spread.items())


def test_ratings_without_matches(spark):
    none = spark.read.parquet(f"{data_root()}/odd/match_stats.parquet").where("false")
    assert R.massey_ratings(none).count() == R.player_impact_ratings(none).count() == 0
