"""Live totals over match rows streaming into the match table.

The match table is append-only, so these are plain update-mode streaming
aggregations: each micro-batch updates the keys it touched, the aggregation
state sits in the checkpoint, and the changelog sink keeps every batch's
updates so the current table is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import matches as M
from pitchline.session import scratch_path
from pitchline.sources.tables import table_path
from pitchline.streaming.common import latest_view, run_available_now, table_stream, update_changelog


def team_goal_totals(rows: DataFrame) -> DataFrame:
    """Goals and score parts per team name (feed reading, copies included)."""
    parts = M.feed_parts(rows, with_week=False)
    return parts.groupBy("team_name").agg(F.sum("goals").alias("total_goal"),
                                          F.count(F.lit(1)).alias("matches"))


def starter_counts(rows: DataFrame) -> DataFrame:
    """Starts per exact player name over both line-ups (non-null names)."""
    names = rows.select(F.explode(F.concat(
        F.coalesce("team1_startings", F.array().cast("array<string>")),
        F.coalesce("team2_startings", F.array().cast("array<string>")))).alias("starters"))
    return names.where(F.col("starters").isNotNull()).groupBy("starters").agg(
        F.count(F.lit(1)).alias("starts"))


LIVE_TEAM_GOAL_TOTALS_SQL = r"""
WITH m AS (
  SELECT string_split(regexp_extract(event[1], ',(.*?)\.', 1), ',') AS parts
  FROM match_stats WHERE regexp_matches(event[1], ',(.*?)\.')),
p AS (SELECT unnest(parts) AS part FROM m
      WHERE len(list_filter(parts, lambda p: NOT regexp_matches(p, '[0-9]$'))) = 0)
SELECT regexp_replace(part, '\s[0-9]+', '', 'g') AS team_name,
       CAST(sum(CAST(right(part, 1) AS BIGINT)) AS BIGINT) AS total_goal, count(*) AS matches
FROM p GROUP BY 1
"""

LIVE_STARTER_COUNTS_SQL = r"""
WITH s AS (SELECT unnest(team1_startings) AS starters FROM match_stats
           UNION ALL SELECT unnest(team2_startings) FROM match_stats)
SELECT starters, count(*) AS starts FROM s WHERE starters IS NOT NULL GROUP BY starters
"""


def live_team_goal_totals_stream(rows: DataFrame, out_path: str, checkpoint: str):
    return update_changelog(team_goal_totals(rows), out_path, checkpoint)


def live_starter_counts_stream(rows: DataFrame, out_path: str, checkpoint: str):
    return update_changelog(starter_counts(rows), out_path, checkpoint)


def live_team_goal_totals_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "live-goal-totals")
    rows = table_stream(spark, table_path(data_dir, "match_stats"))
    run_available_now(live_team_goal_totals_stream(rows, f"{root}/out", f"{root}/checkpoint"))
    return latest_view(spark, f"{root}/out", ["team_name"])


def live_starter_counts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "live-starter-counts")
    rows = table_stream(spark, table_path(data_dir, "match_stats"))
    run_available_now(live_starter_counts_stream(rows, f"{root}/out", f"{root}/checkpoint"))
    return latest_view(spark, f"{root}/out", ["starters"])
