"""Records that differ only in nulls are different records; made-up rows."""

from __future__ import annotations

from pitchline.plans import approx, commentary, standings

SCHEMA = """batch_id long, competition string, event array<string>, matchweek string,
team1_name string, team1_startings array<string>, team1_stat struct<fouls: long, shots: long>,
team2_name string, team2_startings array<string>, team2_stat struct<fouls: long, shots: long>"""


def _row(lineup, fouls, shots, batch=1):
    return (batch, "League", ["Match ends, A 1, B 0."], "Matchweek 1", "A", lineup, (fouls, shots), "B", ["z"], (1, 1))


def _records(spark):
    return spark.createDataFrame([_row(None, 1, 2), _row([], 1, 2), _row(["x"], 1, 2), _row(["x", None], 1, 2),
                                  _row(["x"], None, 1), _row(["x"], 1, None), _row(["x"], 1, None, batch=2)], SCHEMA)


def test_null_variants_are_counted_apart_and_copies_once(spark):
    table = {r.team: r.played for r in standings.league_standings(_records(spark)).collect()}
    assert table == {"A": 6, "B": 6}
    counts = commentary.commentary_event_counts(_records(spark)).collect()
    assert any(6 in tuple(r) for r in counts)


def test_league_standings_shuffle_no_commentary(spark):
    plan = standings.league_standings(_records(spark))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line and "_fp" in line]
    assert grouped and not any("event" in line for line in grouped)


def test_small_distinct_counts_are_exact(spark):
    players = [f"p{i}" for i in range(14)]
    rows = spark.range(3000).selectExpr("'L' AS competition", "concat('t', id) AS team1_name").crossJoin(
        spark.createDataFrame([([f"{p}" for p in players],)], "team1_startings array<string>")).selectExpr(
        "*", "CAST(NULL AS string) AS team2_name", "CAST(NULL AS array<string>) AS team2_startings")
    found = approx.approx_distinct_starters_per_team(rows).select("distinct_players").distinct().collect()
    assert [r[0] for r in found] == [14]
