"""Graph jobs against union-find, breadth-first search and dense PageRank in Python."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from conftest import data_root, duck_rows
from pitchline.plans import graphs as G
from pitchline.plans.standings import SCORED_MATCHES_SQL

FOLDERS = ["odd", "sf0.01"]

LINEUPS_SQL = """
SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
       team2_name, team2_startings, team2_stat FROM match_stats
"""


def player_sets(folder):
    rows = duck_rows(LINEUPS_SQL, f"{data_root()}/{folder}", ["match_stats"])
    sets = []
    for r in rows:
        for arr in (r[4], r[7]):
            ps = {x.strip(" ") for x in (arr or []) if x is not None}
            if ps:
                sets.append(ps)
    return sets


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_equal_union_find(spark, folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for ps in player_sets(folder):
        for p in ps:
            parent.setdefault(p, p)
        first = min(ps)
        for p in ps:
            a, b = find(first), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {(p, min(g), len(g)) for g in groups.values() for p in g}
    got = {tuple(r) for r in G.teammate_components_from_dir(spark, f"{data_root()}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_separation_equals_bfs(spark, folder):
    d = f"{data_root()}/{folder}"
    sets = player_sets(folder)
    adj = defaultdict(set)
    for ps in sets:
        for p in ps:
            adj[p] |= ps - {p}
    source = G.most_started_player(spark.read.parquet(f"{d}/match_stats.parquet"))
    dist = {source: 0}
    queue = deque([source])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    got = {tuple(r) for r in G.player_separation_degrees_from_dir(spark, d).collect()}
    assert got == set(dist.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_pagerank_equals_dense_solution(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duck_rows(SCORED_MATCHES_SQL + " SELECT competition, team1, team2, goals1, goals2 FROM sm",
                     d, ["match_stats"])
    by_comp = defaultdict(list)
    for r in rows:
        by_comp[r[0]].append(r[1:])
    want = {}
    for comp, ms in by_comp.items():
        teams = sorted({t for m in ms for t in m[:2] if t is not None})
        ix = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        w = np.zeros((n, n))
        for t1, t2, g1, g2 in ms:
            if g1 != g2 and t1 is not None and t2 is not None:
                loser, winner = (t2, t1) if g1 > g2 else (t1, t2)
                w[ix[loser], ix[winner]] += 1
        out = w.sum(axis=1)
        m = np.zeros((n, n))
        for u in range(n):
            m[:, u] = w[u] / out[u] if out[u] else 1.0 / n
        # r = 0.15/N + 0.85 M r, solved directly
        r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
        for t, v in zip(teams, r):
            want[(comp, t)] = v
    got = {(r.competition, r.team): r.rank for r in G.team_pagerank_from_dir(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= 1e-6 * abs(v) for k, v in want.items())
    for comp in by_comp:
        assert abs(sum(v for (c, _), v in got.items() if c == comp) - 1) < 1e-9
