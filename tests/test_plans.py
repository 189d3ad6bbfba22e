"""Plan shape and hot-key behaviour of the reports."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from pitchline.plans import standings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_chart(parts):
    w = Window.partitionBy("team_name").orderBy(F.asc_nulls_first("game_week"), "goals")
    w_week = Window.partitionBy("team_name").orderBy(F.asc_nulls_first("game_week")) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("goals").over(Window.partitionBy("team_name"))
    running = F.sum("goals").over(w_week)
    return parts.select(
        "team_name", "game_week", F.col("goals").alias("goals_this_week"),
        F.lag("goals").over(w).alias("goals_last_week"),
        (F.col("goals") - F.lag("goals").over(w)).alias("diff_last_week"),
        running.alias("running_total_goal"), total.alias("total_goals"),
        F.when(total > 0, F.floor((200 * running + total) / (2 * total)) / 100.0).alias("perc_to_total_goals"),
        F.avg("goals").over(w.rowsBetween(-3, 0)).alias("running_avg_3_weeks"))


def test_standings_law_won_equals_lost(spark, sf001):
    t = standings.league_standings_from_dir(spark, sf001)
    per = t.groupBy("competition").agg(F.sum("won").alias("w"), F.sum("lost").alias("l")).collect()
    assert per and all(r.w == r.l for r in per)


def test_team_form_on_hot_team_equals_plain_window(spark):
    from pitchline.plans import standings as S
    # made-up rows: one club plays the same fixture many times in some weeks
    line = "Match ends, Hot {a}, Cold {b}."
    rows = []
    for w in range(1, 9):
        for i in range((w % 3) * 4 + 1):
            rows.append(("C", f"Matchweek {w}", "Hot", "Cold", [line.format(a=i % 2, b=(w + i) % 3)], w * 100 + i))
    df = spark.createDataFrame(rows, "competition string, matchweek string, team1_name string, team2_name string, "
                                     "event array<string>, batch_id long")
    for col, typ in [("team1_startings", "array<string>"), ("team2_startings", "array<string>"),
                     ("team1_stat", "struct<offsides:bigint>"), ("team2_stat", "struct<offsides:bigint>")]:
        df = df.withColumn(col, F.lit(None).cast(typ))
    # copies count once, so make each row distinct through its commentary
    df = df.withColumn("event", F.concat("event", F.array(F.col("batch_id").cast("string"))))
    got = rows_of(S.team_form_last_five(df))
    sides = S._sides(df, need_week=True)
    w = Window.partitionBy("competition", "team").orderBy(
        "week", F.asc_nulls_last("opponent"), "goals_for", "goals_against").rowsBetween(-4, 0)
    from pitchline.functions import scores
    gf, ga = F.col("goals_for"), F.col("goals_against")
    want = rows_of(sides.select("competition", "team", "week", "opponent",
                                F.array_join(F.collect_list(scores.result_letter(gf, ga)).over(w), "").alias("form"),
                                F.sum(scores.result_points(gf, ga)).over(w).cast("bigint").alias("form_points")))
    assert got == want
