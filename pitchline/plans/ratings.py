"""Team ratings per competition from strictly scored, distinct matches.

* ``elo_ratings``    - week-by-week Elo; a week's matches use the ratings from
  before that week and their changes add up
* ``massey_ratings`` - least-squares ratings whose differences explain goal margins
* ``player_impact_ratings`` - ridge-regression ratings of starters for the same margins

Elo is sequential in weeks but parallel across competitions and teams, so it
runs as one distributed round per week position: round k applies the k-th
week of every competition at once. The number of rounds is the largest number
of distinct weeks in a competition, not the number of matches.

Massey and player ratings are sparse least-squares problems, one per
competition (see :mod:`pitchline.operators.linear`). Massey's equations leave
the level of each connected group of teams open; the shortest solution, which
is the one found, makes each group's ratings sum to zero, as required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.operators import matches as M
from pitchline.operators.linear import least_squares
from pitchline.session import cut_lineage, materialize
from pitchline.sources.tables import match_stats

START_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0


def elo_ratings(df: DataFrame, k: float = K_FACTOR, start: float = START_RATING) -> DataFrame:
    spark = df.sparkSession
    m = (M.scored_matches(df, need_week=True)
         .where(F.col("team1").isNotNull() & F.col("team2").isNotNull())
         .select("competition", "week", "team1", "team2", "goals1", "goals2"))
    weeks = m.select("competition", "week").distinct()
    step = F.dense_rank().over(Window.partitionBy("competition").orderBy("week"))
    m = m.join(weeks.withColumn("step", step), ["competition", "week"]) \
         .withColumn("match", F.monotonically_increasing_id())
    m = cut_lineage(m)
    sides = M.team_sides(m, keep=["competition", "step", "match"])
    ratings = (sides.groupBy("competition", "team").agg(F.count(F.lit(1)).alias("matches"))
               .withColumn("rating", F.lit(start)))
    ratings = cut_lineage(ratings)
    rounds = m.agg(F.max("step")).first()[0] or 0
    both = Window.partitionBy("match")
    score = F.when(F.col("goals_for") > F.col("goals_against"), 1.0) \
             .when(F.col("goals_for") == F.col("goals_against"), 0.5).otherwise(0.0)
    for r in range(1, rounds + 1):
        games = sides.where(F.col("step") == r).join(
            ratings.select("competition", "team", F.col("rating").alias("ra")), ["competition", "team"])
        # the opponent's pre-week rating is the other side's rating of the same match
        rb = F.sum("ra").over(both) - F.col("ra")
        expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (rb - F.col("ra")) / SCALE))
        deltas = games.select("competition", "team", (k * (score - expected)).alias("d"))
        ratings = (ratings.select("competition", "team", "matches", "rating", F.lit(0.0).alias("d"))
                   .unionByName(deltas.select("competition", "team", F.lit(None).cast("long").alias("matches"),
                                              F.lit(0.0).alias("rating"), "d"))
                   .groupBy("competition", "team")
                   .agg(F.max("matches").alias("matches"), (F.sum("rating") + F.sum("d")).alias("rating")))
        # cut the lineage every round: the next round reads these ratings again
        ratings = cut_lineage(ratings)
    return ratings.select("competition", "team", "rating", "matches")


PENALTY = 10.0


def _rated(sides: DataFrame, key: list[str], penalty: float = 0.0, **options: int) -> DataFrame:
    """Ratings of what ``key`` names, whose signed sums best explain each match's goal margin.

    ``sides`` has (match, margin, sign) and the key, which starts with the
    competition. Returns the key, ``starts`` (distinct matches) and rating.
    """
    rated = materialize(sides.groupBy(*key).agg(F.count_distinct("match").alias("starts"))
                        .withColumn("id", F.monotonically_increasing_id()), "rated")
    entries = sides.join(rated.select(*key, "id"), key).select(
        F.col(key[0]).alias("system"), F.col("match").alias("row"), "id", F.col("sign").alias("weight"), F.col("margin").alias("target"))
    return rated.join(least_squares(entries, penalty, **options), "id").select(*key, "starts", F.col("x").alias("rating"))


def _numbered(matches: DataFrame) -> DataFrame:
    """Matches with both teams known, numbered in a written table so that the numbers stay."""
    return materialize(matches.where(F.col("team1").isNotNull() & F.col("team2").isNotNull()).withColumns(
        {"match": F.monotonically_increasing_id(), "margin": F.col("goals1") - F.col("goals2")}), "matches")


def massey_ratings(df: DataFrame, **options: int) -> DataFrame:
    sides = _numbered(M.scored_matches(df)).select("competition", "match", "margin", F.inline(F.array(*(
        F.struct(F.col(f"team{i}").alias("team"), F.lit(sign).alias("sign")) for i, sign in ((1, 1), (2, -1))))))
    return _rated(sides, ["competition", "team"], **options).drop("starts")


def player_impact_ratings(df: DataFrame, penalty: float = PENALTY, **options: int) -> DataFrame:
    """Each starter's effect on goal difference beside their teammates and opponents.

    Minimises the squared error of (sum of side 1's ratings - sum of side 2's)
    against the goal margin, plus ``penalty`` times all squared ratings.
    ``starts`` counts the scored matches a player started. A player is a name
    within a competition and team; matches without known starters on either
    side are left out.
    """
    matches = _numbered(M.scored_matches(df, extra=[M.starters(f"team{i}_startings").alias(f"players{i}") for i in (1, 2)]))
    sides = matches.where((F.size("players1") > 0) & (F.size("players2") > 0)).select(
        "competition", "match", "margin", F.inline(F.array(*(
            F.struct(F.col(f"team{i}").alias("team"), F.lit(sign).alias("sign"), F.col(f"players{i}").alias("players"))
            for i, sign in ((1, 1), (2, -1))))))
    return _rated(sides.withColumn("player", F.explode("players")), ["competition", "team", "player"], penalty, **options)


def elo_ratings_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ratings(match_stats(spark, data_dir))


def massey_ratings_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return massey_ratings(match_stats(spark, data_dir))


def player_impact_ratings_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_impact_ratings(match_stats(spark, data_dir))
