"""Reusable transforms over the nested match table.

Copies (rows equal in every column but ``batch_id``) are removed by a
128-bit fingerprint of the record columns instead of grouping on the nested
columns themselves: the shuffle then carries the fingerprint plus the few
columns a report needs, not whole commentary arrays. The fingerprint is the
MD5 of the record as JSON with its nulls, so that records that differ only in
a null, or in where it stands, stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions import scores

RECORD_COLUMNS = [
    "competition", "event", "matchweek",
    "team1_name", "team1_startings", "team1_stat",
    "team2_name", "team2_startings", "team2_stat",
]

STAT_FIELDS = ["corners", "fouls", "offsides", "possession", "red_cards",
               "shots", "shots_on_target", "yellow_cards"]


def record_fingerprint(df: DataFrame) -> list[Column]:
    record = F.struct(*[c for c in RECORD_COLUMNS if c in df.columns])
    return [F.md5(F.to_json(record, {"ignoreNullFields": "false"})).alias("_fp")]


def distinct_records(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per set of copies, projected to ``keep`` record columns.

    The projection happens before the shuffle, so only ``keep`` and the
    fingerprint travel; partial aggregation collapses copies map-side.
    """
    return df.select(*record_fingerprint(df), *keep).distinct().drop("_fp")


def scored_matches(df: DataFrame, need_week: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Distinct records with a strict score and a competition.

    Columns: competition, team1, team2, goals1, goals2 (+ week, + extra).
    Team names are trimmed, case kept. The score is read before copies are
    removed, so the commentary itself isn't shuffled.
    """
    week = scores.strict_week(F.col("matchweek"))
    out = (df.where(F.col("competition").isNotNull())
             .withColumn("_g", scores.strict_goals(F.col("event"))).where(F.col("_g").isNotNull())
             .select(*record_fingerprint(df), "competition",
                     F.trim("team1_name").alias("team1"), F.trim("team2_name").alias("team2"),
                     F.col("_g.goals1").alias("goals1"), F.col("_g.goals2").alias("goals2"),
                     week.alias("week"), "matchweek", *(extra or [])))
    if need_week:
        out = out.where(F.col("week").isNotNull())
    return out.distinct().drop("_fp")


def team_sides(matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Turn each scored match into two team-match rows (one scan, no union).

    Columns: ``keep`` + team, opponent, goals_for, goals_against, side.
    """
    keep = keep or ["competition", "week"]
    side1 = F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent"),
                     F.col("goals1").alias("goals_for"), F.col("goals2").alias("goals_against"),
                     F.lit(1).alias("side"))
    side2 = F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent"),
                     F.col("goals2").alias("goals_for"), F.col("goals1").alias("goals_against"),
                     F.lit(2).alias("side"))
    return matches.select(*keep, F.inline(F.array(side1, side2)))


def starters(lineup: str) -> Column:
    """The distinct, trimmed, non-null names of a line-up column."""
    return F.array_distinct(F.filter(F.transform(F.col(lineup), lambda x: F.trim(x)), lambda x: x.isNotNull()))


def lineup_sides(df: DataFrame) -> DataFrame:
    """Distinct records with a competition, as one row per side with players.

    Columns: competition, team, opponent, matchweek, week, players (distinct,
    trimmed, non-null names; possibly empty).
    """
    base = distinct_records(df, ["competition", "matchweek", "team1_name", "team2_name",
                                 "team1_startings", "team2_startings"])
    base = base.where(F.col("competition").isNotNull())

    side1 = F.struct(F.trim("team1_name").alias("team"), F.trim("team2_name").alias("opponent"),
                     starters("team1_startings").alias("players"))
    side2 = F.struct(F.trim("team2_name").alias("team"), F.trim("team1_name").alias("opponent"),
                     starters("team2_startings").alias("players"))
    return base.select("competition", "matchweek",
                       scores.strict_week(F.col("matchweek")).alias("week"),
                       F.inline(F.array(side1, side2)))


def stat_sides(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Every row's two sides as (team_names, stat), copies included, one scan.

    With ``fields`` only those statistics are carried (as top-level columns),
    so the Parquet scan reads just those nested fields.
    """
    def side(i: int):
        name = scores.offside_name(F.col(f"team{i}_name")).alias("team_names")
        if fields is None:
            return F.struct(name, F.col(f"team{i}_stat").alias("stat"))
        return F.struct(name, *[F.col(f"team{i}_stat.{f}").alias(f) for f in fields])
    return df.select(F.inline(F.array(side(1), side(2))))


def feed_parts(df: DataFrame, with_week: bool = True, clean: bool = False,
               strict: bool = False) -> DataFrame:
    """The feed reading of every row, copies included: one row per score part.

    Columns: team_name, goals (+ game_week). Unreadable rows add nothing; with
    ``with_week`` a non-null matchweek that does not parse also drops the row.

    ``clean`` trims team names, removes only the trailing score and reads it
    whole (so a 12 counts 12 and 'Fir 04 2' stays 'Fir 04'). ``strict`` raises
    on the first unreadable row instead of skipping it.
    """
    cols = ["event", "matchweek"] if with_week else ["event"]
    ok = scores.feed_readable(F.col("event"))
    if with_week:
        ok = ok & scores.feed_week_ok(F.col("matchweek"))
    base = df.select(*cols)
    if strict:
        base = base.where(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("match row without a readable final score or week"))))
    else:
        base = base.where(ok)
    exploded = base.select(
        *([scores.feed_week(F.col("matchweek")).alias("game_week")] if with_week else []),
        F.explode(scores.score_parts(F.col("event"))).alias("_part"))
    part = F.col("_part")
    team = scores.clean_part_team(part) if clean else scores.part_team(part)
    goals = scores.clean_part_goals(part) if clean else scores.part_goals(part)
    return exploded.select(team.alias("team_name"), *(["game_week"] if with_week else []),
                           goals.alias("goals"))


def unreadable_matches(df: DataFrame, with_week: bool = True) -> DataFrame:
    """Rows the feed reading skips (side output of the score reports)."""
    ok = scores.feed_readable(F.col("event"))
    if with_week:
        ok = ok & scores.feed_week_ok(F.col("matchweek"))
    return df.where(~ok)
