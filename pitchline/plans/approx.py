"""Approximate aggregates: cheap at scale, with stated error bounds.

* ``approx_distinct_starters_per_team`` - HyperLogLog sketch of distinct players per team
* ``approx_goal_quantiles``             - per-competition goal quantiles (rank error <= 1e-4)
* ``approx_heavy_hitter_starters``      - names holding a large share of all starts
* ``approx_delivery_latency_percentiles`` - notification latency quantiles per event type

The quantile sketches (``percentile_approx``) merge map-side like any other
aggregate and return values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import matches as M
from pitchline.sources.tables import arrival_events, match_stats

# 2**14 sketch buckets: exact for line-up sized sets, and about 0.8% standard error beyond.
SKETCH_BITS = 14
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_starters_per_team(df: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    sides = df.select("competition", F.inline(F.array(
        F.struct(F.col("team1_name").alias("team"), F.col("team1_startings").alias("players")),
        F.struct(F.col("team2_name").alias("team"), F.col("team2_startings").alias("players")))))
    starts = sides.select("competition", "team", F.explode("players").alias("player")) \
                  .where(F.col("player").isNotNull())
    return starts.groupBy("competition", "team").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player", sketch_bits)).alias("distinct_players"))


def approx_goal_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    totals = M.scored_matches(df).select("competition", (F.col("goals1") + F.col("goals2")).alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("competition").agg(F.count(F.lit(1)).alias("matches"), q.alias("q")).select(
        "competition", "matches", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


HEAVY_SHARE = 0.001
LIGHT_SHARE = 0.0005
#: Names the frequent-items sketch tracks; a count is then off by at most 3.5 / 100,000 of all starts.
TRACKED_NAMES = 100_000


def approx_heavy_hitter_starters(df: DataFrame, share: float = HEAVY_SHARE,
                                 floor_share: float = LIGHT_SHARE) -> DataFrame:
    """Names with at least ``share`` of all starts and none below ``floor_share``, in one pass.

    Every task fills a sketch of bounded size, and the sketches are merged, so
    no count per name is shuffled. The cut lies midway between the two shares,
    further from both than a count can be off.
    """
    cut = (share + floor_share) / 2
    starts = df.select(F.explode(F.concat(*(F.coalesce(f"team{i}_startings", F.array().cast("array<string>")) for i in (1, 2))))
                       .alias("starters")).where(F.col("starters").isNotNull())
    sketched = starts.agg(F.expr(f"approx_top_k(starters, {int(2 / cut)}, {TRACKED_NAMES})").alias("names"),
                          F.count(F.lit(1)).alias("total"))
    return sketched.select("total", F.inline("names")).where(F.col("count") >= F.col("total") * cut).select(
        F.col("item").alias("starters"), F.col("count").alias("starts"))


def approx_delivery_latency_percentiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    once = events.groupBy("event_id").agg(
        F.min_by(F.struct("event_type", "updated"), F.col("delivered_at")).alias("f"),
        F.min("delivered_at").alias("first_delivered_at"))
    lat = once.select(F.col("f.event_type").alias("event_type"),
                      ((F.unix_micros("first_delivered_at") - F.unix_micros(F.col("f.updated"))) / 1e6)
                      .alias("latency"))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("event_type").agg(F.count(F.lit(1)).alias("notifications"), q.alias("q")).select(
        "event_type", "notifications", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def approx_distinct_starters_per_team_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_starters_per_team(match_stats(spark, data_dir))


def approx_goal_quantiles_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_goal_quantiles(match_stats(spark, data_dir))


def approx_heavy_hitter_starters_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_hitter_starters(match_stats(spark, data_dir))


def approx_delivery_latency_percentiles_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_delivery_latency_percentiles(arrival_events(spark, data_dir))
