"""Player reports built from the starting line-ups.

A side's players are the distinct, trimmed, non-null names of its line-up;
copies of a record count once and rows without a competition are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators import matches as M
from pitchline.operators.expand import expand_counts, run_positions
from pitchline.sources.tables import over_table

# DuckDB statement of the line-up sides shared by the oracles below.
LINEUP_SIDES_SQL = r"""
WITH d AS (
  SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
         team2_name, team2_startings, team2_stat FROM match_stats WHERE competition IS NOT NULL),
ls AS (
  SELECT competition, matchweek, trim(team1_name) AS team, trim(team2_name) AS opponent,
         list_distinct(list_filter(list_transform(team1_startings, lambda x: trim(x)),
                                   lambda x: x IS NOT NULL)) AS players FROM d
  UNION ALL
  SELECT competition, matchweek, trim(team2_name), trim(team1_name),
         list_distinct(list_filter(list_transform(team2_startings, lambda x: trim(x)),
                                   lambda x: x IS NOT NULL)) FROM d),
sides AS (
  SELECT *, CASE WHEN position(' ' IN trim(matchweek)) > 0
                  AND regexp_matches(string_split(trim(matchweek), ' ')[-1], '^[0-9]+$')
                 THEN CAST(string_split(trim(matchweek), ' ')[-1] AS BIGINT) END AS week
  FROM ls)
"""


def player_start_counts_by_team(df: DataFrame) -> DataFrame:
    starts = M.lineup_sides(df).select("competition", "team", F.explode("players").alias("player"))
    return starts.groupBy("competition", "team", "player").agg(F.count(F.lit(1)).alias("starts"))


PLAYER_START_COUNTS_SQL = LINEUP_SIDES_SQL + r"""
SELECT competition, team, player, count(*) AS starts
FROM (SELECT competition, team, unnest(players) AS player FROM sides) GROUP BY ALL
"""


def player_start_streaks(df: DataFrame) -> DataFrame:
    """Longest run of consecutive weeks per (competition, team, player).

    Gaps and islands: over the distinct weeks of a player, ``week - row_number``
    is constant along a run of consecutive weeks.
    """
    weeks = (M.lineup_sides(df).where(F.col("week").isNotNull())
             .select("competition", "team", "week", F.explode("players").alias("player"))
             .distinct())
    key = ["competition", "team", "player"]
    w = Window.partitionBy(*key).orderBy("week")
    runs = (weeks.withColumn("island", F.col("week") - F.row_number().over(w))
                 .groupBy(*key, "island")
                 .agg(F.count(F.lit(1)).alias("len"), F.max("week").alias("end")))
    best = runs.groupBy(*key).agg(
        F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("end").alias("end"))).alias("b"),
        F.sum("len").alias("weeks_started"))
    return best.select(*key, (-F.col("b.neg_len")).cast("bigint").alias("longest_streak"),
                       F.col("b.end").alias("streak_end_week"),
                       F.col("weeks_started").cast("bigint").alias("weeks_started"))


PLAYER_START_STREAKS_SQL = LINEUP_SIDES_SQL + r""",
pw AS (SELECT DISTINCT competition, team, unnest(players) AS player, week
       FROM sides WHERE week IS NOT NULL),
isl AS (SELECT *, week - row_number() OVER (PARTITION BY competition, team, player ORDER BY week) AS island FROM pw),
runs AS (SELECT competition, team, player, island, count(*) AS len, max(week) AS e FROM isl GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY competition, team, player ORDER BY len DESC, e) AS rn,
                  sum(len) OVER (PARTITION BY competition, team, player) AS ws FROM runs)
SELECT competition, team, player, len AS longest_streak, e AS streak_end_week,
       CAST(ws AS BIGINT) AS weeks_started
FROM ranked WHERE rn = 1
"""


def lineup_changes_per_match(df: DataFrame) -> DataFrame:
    """Starters changed from the team's previous team-match.

    Team-matches with the same week, opponent and players are
    interchangeable (each after the first changes nobody), so the lag runs
    over the compact runs and rows are regenerated in chunks. Ties in week
    and opponent are ordered by the sorted line-up.
    """
    sides = (M.lineup_sides(df).where(F.col("week").isNotNull() & (F.size("players") > 0))
             .withColumn("players", F.array_sort("players")))
    runs = sides.groupBy("competition", "team", "week", "opponent", "players") \
                .agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("competition", "team").orderBy("week", F.asc_nulls_last("opponent"), "players")
    prev = F.lag("players").over(w)
    first = F.when(prev.isNotNull(), F.size(F.array_except("players", prev))).cast("bigint")
    per_kind = runs.select("competition", "team", "week", "opponent", first.alias("first_changes"),
                           F.inline(run_positions("n", 1)))
    valued = per_kind.select("competition", "team", "week", "opponent",
                             F.when(F.col("idx") == 0, F.col("first_changes"))
                              .otherwise(F.lit(0).cast("bigint")).alias("changes"), "mult")
    rows = expand_counts(valued, "mult", ["competition", "team", "week", "opponent"])
    return rows.select("competition", "team", "week", "opponent", "changes")


LINEUP_CHANGES_SQL = LINEUP_SIDES_SQL + r""",
pv AS (SELECT *, lag(players) OVER (PARTITION BY competition, team
                                    ORDER BY week, opponent NULLS LAST, list_sort(players)) AS prev
       FROM sides WHERE week IS NOT NULL AND len(players) > 0)
SELECT competition, team, week, opponent,
       CASE WHEN prev IS NOT NULL THEN
         CAST(len(list_filter(players, lambda x: NOT list_contains(prev, x))) AS BIGINT) END AS changes
FROM pv
"""




player_start_counts_by_team_from_dir = over_table(player_start_counts_by_team)
player_start_streaks_from_dir = over_table(player_start_streaks)
lineup_changes_per_match_from_dir = over_table(lineup_changes_per_match)
