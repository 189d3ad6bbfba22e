"""Approximate aggregates checked against exact values and their error bounds."""

from __future__ import annotations

import pytest

from conftest import data_root, duck_rows
from pitchline.plans import approx as A
from pitchline.plans.standings import SCORED_MATCHES_SQL

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_starters_within_five_percent(spark, folder):
    d = f"{data_root()}/{folder}"
    exact = duck_rows("""
        WITH s AS (SELECT competition, team1_name AS team, unnest(team1_startings) AS p FROM match_stats
                   UNION ALL SELECT competition, team2_name, unnest(team2_startings) FROM match_stats)
        SELECT competition, team, count(DISTINCT p) FROM s WHERE p IS NOT NULL GROUP BY ALL""", d, ["match_stats"])
    got = {(r[0], r[1]): r[2] for r in A.approx_distinct_starters_per_team_from_dir(spark, d).collect()}
    assert set(got) == {(c, t) for c, t, _ in exact}
    assert all(abs(got[(c, t)] - n) <= 0.05 * n for c, t, n in exact)


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= (q + slack) * n and at_most >= (q - slack) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_goal_quantiles_rank_bounds(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duck_rows(SCORED_MATCHES_SQL + " SELECT competition, goals1 + goals2 FROM sm", d, ["match_stats"])
    per = {}
    for c, t in rows:
        per.setdefault(c, []).append(t)
    got = A.approx_goal_quantiles_from_dir(spark, d).collect()
    assert {r.competition for r in got} == set(per)
    for r in got:
        vals = per[r.competition]
        assert r.matches == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, v, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    d = f"{data_root()}/{folder}"
    exact = dict(duck_rows("""
        WITH s AS (SELECT unnest(team1_startings) AS p FROM match_stats
                   UNION ALL SELECT unnest(team2_startings) FROM match_stats)
        SELECT p, count(*) FROM s WHERE p IS NOT NULL GROUP BY p""", d, ["match_stats"]))
    total = sum(exact.values())
    got = {r.starters: r.starts for r in A.approx_heavy_hitter_starters_from_dir(spark, d).collect()}
    assert all(name in got for name, n in exact.items() if n >= 0.001 * total)
    assert all(exact[name] >= 0.0005 * total for name in got)
    assert all(abs(got[name] - exact[name]) <= 0.0001 * total for name in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_percentiles(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duck_rows("""
        SELECT arg_min(event_type, delivered_at),
               (epoch_us(min(delivered_at)) - epoch_us(arg_min(updated, delivered_at))) / 1e6
        FROM arrival_events GROUP BY event_id""", d, ["arrival_events"])
    per = {}
    for t, lat in rows:
        per.setdefault(t, []).append(lat)
    got = A.approx_delivery_latency_percentiles_from_dir(spark, d).collect()
    assert {r.event_type for r in got} == set(per)
    for r in got:
        vals = [round(v, 9) for v in per[r.event_type]]
        assert r.notifications == len(vals)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert _rank_ok(vals, round(v, 9), q)
