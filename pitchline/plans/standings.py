"""League tables and match-result summaries over strictly scored matches.

All of these count copies once (see :mod:`pitchline.operators.matches`), use
the strict score reading (two parts, whole numbers) and trim team names.
Aggregations run on ``(competition, team)`` keys with partial aggregation;
ranking windows run over the aggregated rows, whose count per competition is
its number of teams, not its number of matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions import scores
from pitchline.operators import matches as M
from pitchline.operators.expand import expand_counts, preceding_values, run_positions
from pitchline.sources.tables import over_table

# DuckDB statement of the shared inputs: distinct records, strictly scored.
SCORED_MATCHES_SQL = r"""
WITH d AS (
  SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
         team2_name, team2_startings, team2_stat FROM match_stats),
p AS (
  SELECT competition, trim(team1_name) AS team1, trim(team2_name) AS team2, matchweek,
         string_split(regexp_extract(event[1], ',(.*?)\.', 1), ',') AS parts
  FROM d WHERE competition IS NOT NULL AND regexp_matches(event[1], ',(.*?)\.')),
sm AS (
  SELECT competition, team1, team2, matchweek,
         CAST(regexp_extract(parts[1], '\s([0-9]+)$', 1) AS BIGINT) AS goals1,
         CAST(regexp_extract(parts[2], '\s([0-9]+)$', 1) AS BIGINT) AS goals2,
         CASE WHEN position(' ' IN trim(matchweek)) > 0
               AND regexp_matches(string_split(trim(matchweek), ' ')[-1], '^[0-9]+$')
              THEN CAST(string_split(trim(matchweek), ' ')[-1] AS BIGINT) END AS week
  FROM p
  WHERE len(parts) = 2 AND regexp_matches(parts[1], '\s[0-9]+$')
    AND regexp_matches(parts[2], '\s[0-9]+$')),
sides AS (
  SELECT competition, week, team1 AS team, team2 AS opponent, goals1 AS gf, goals2 AS ga FROM sm
  UNION ALL
  SELECT competition, week, team2, team1, goals2, goals1 FROM sm)
"""


def _sides(df: DataFrame, need_week: bool = False) -> DataFrame:
    return M.team_sides(M.scored_matches(df, need_week=need_week), keep=["competition", "week"])


def _tally(cols):
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return [F.count(F.lit(1)).alias("played"),
            F.sum(F.when(gf > ga, 1).otherwise(0)).cast("bigint").alias("won"),
            F.sum(F.when(gf == ga, 1).otherwise(0)).cast("bigint").alias("drawn"),
            F.sum(F.when(gf < ga, 1).otherwise(0)).cast("bigint").alias("lost"),
            F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against"),
            F.sum(scores.result_points(gf, ga)).cast("bigint").alias("points")]


# ------------------------------------------------------------ league standings

def league_standings(df: DataFrame) -> DataFrame:
    """Final table per competition with positions (points, goal diff, goals, name)."""
    table = (_sides(df).groupBy("competition", "team").agg(*_tally(None))
             .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")))
    w = Window.partitionBy("competition").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team"))
    return table.select("competition", "team", "played", "won", "drawn", "lost", "goals_for",
                        "goals_against", "goal_diff", "points",
                        F.row_number().over(w).cast("bigint").alias("position"))


LEAGUE_STANDINGS_SQL = SCORED_MATCHES_SQL + r""",
t AS (
  SELECT competition, team, count(*) AS played,
         CAST(sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS BIGINT) AS won,
         CAST(sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS drawn,
         CAST(sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS BIGINT) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
         CAST(sum(gf) - sum(ga) AS BIGINT) AS goal_diff,
         CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points
  FROM sides GROUP BY competition, team)
SELECT *, row_number() OVER (PARTITION BY competition
          ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS position
FROM t
"""


# ----------------------------------------------------------- standings by week

def standings_by_week(df: DataFrame) -> DataFrame:
    """Table after each week, for each team in the weeks it played.

    The ranking after week w includes every team that had played by then,
    also teams idle that week, so each team's cumulative line is carried
    forward over the competition's weeks (a grid of teams x weeks of one
    competition, the size of the tables themselves).
    """
    sides = _sides(df, need_week=True)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    weekly = sides.groupBy("competition", "team", "week").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum(scores.result_points(gf, ga)).alias("pts"),
        F.sum(gf - ga).alias("gd"), F.sum(gf).alias("gfs"))
    upto = Window.partitionBy("competition", "team").orderBy("week") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = weekly.select(
        "competition", "team", "week",
        F.sum("p").over(upto).alias("played"), F.sum("pts").over(upto).alias("points"),
        F.sum("gd").over(upto).alias("goal_diff"), F.sum("gfs").over(upto).alias("goals_for"),
        F.lit(True).alias("played_now"))
    first = weekly.groupBy("competition", "team").agg(F.min("week").alias("first_week"))
    weeks = weekly.select("competition", "week").distinct()
    grid = (first.join(weeks, "competition").where(F.col("week") >= F.col("first_week"))
            .select("competition", "team", "week"))
    same = ((F.col("g.competition") == F.col("c.competition")) & (F.col("g.week") == F.col("c.week"))
            & F.col("g.team").eqNullSafe(F.col("c.team")))
    filled = grid.alias("g").join(cumulative.alias("c"), same, "left").select(
        "g.*", "c.played_now", "c.played", "c.points", "c.goal_diff", "c.goals_for")
    carry = Window.partitionBy("competition", "team").orderBy("week") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = filled.select(
        "competition", "team", "week", "played_now",
        *[F.last(c, ignorenulls=True).over(carry).alias(c)
          for c in ["played", "points", "goal_diff", "goals_for"]])
    rank = Window.partitionBy("competition", "week").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team"))
    ranked = carried.withColumn("position", F.row_number().over(rank).cast("bigint"))
    return ranked.where(F.col("played_now")).select(
        "competition", "team", "week", "played", "points", "goal_diff", "position")


STANDINGS_BY_WEEK_SQL = SCORED_MATCHES_SQL + r""",
wk AS (SELECT competition, team, week, count(*) AS p,
              sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS pts,
              sum(gf - ga) AS gd, sum(gf) AS gfs
       FROM sides WHERE week IS NOT NULL GROUP BY ALL),
weeks AS (SELECT DISTINCT competition, week FROM wk),
teams AS (SELECT competition, team, min(week) AS first_week FROM wk GROUP BY ALL),
grid AS (
  SELECT t.competition, t.team, w.week,
         (SELECT sum(p) FROM wk x WHERE x.competition = t.competition AND x.team IS NOT DISTINCT FROM t.team AND x.week <= w.week) AS played,
         (SELECT sum(pts) FROM wk x WHERE x.competition = t.competition AND x.team IS NOT DISTINCT FROM t.team AND x.week <= w.week) AS points,
         (SELECT sum(gd) FROM wk x WHERE x.competition = t.competition AND x.team IS NOT DISTINCT FROM t.team AND x.week <= w.week) AS goal_diff,
         (SELECT sum(gfs) FROM wk x WHERE x.competition = t.competition AND x.team IS NOT DISTINCT FROM t.team AND x.week <= w.week) AS goals_for
  FROM teams t JOIN weeks w ON t.competition = w.competition AND w.week >= t.first_week),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY competition, week
            ORDER BY points DESC, goal_diff DESC, goals_for DESC, team NULLS FIRST) AS position FROM grid)
SELECT r.competition, r.team, r.week, CAST(r.played AS BIGINT) AS played,
       CAST(r.points AS BIGINT) AS points, CAST(r.goal_diff AS BIGINT) AS goal_diff, r.position
FROM ranked r JOIN wk ON r.competition = wk.competition AND r.week = wk.week AND r.team IS NOT DISTINCT FROM wk.team
"""


# --------------------------------------------------------------- head to head

def head_to_head_records(df: DataFrame) -> DataFrame:
    m = M.scored_matches(df).where(F.col("team1") != F.col("team2"))
    a_first = F.col("team1") < F.col("team2")
    a_goals = F.when(a_first, F.col("goals1")).otherwise(F.col("goals2"))
    b_goals = F.when(a_first, F.col("goals2")).otherwise(F.col("goals1"))
    pairs = m.select("competition", F.least("team1", "team2").alias("team_a"),
                     F.greatest("team1", "team2").alias("team_b"),
                     a_goals.alias("ag"), b_goals.alias("bg"))
    return pairs.groupBy("competition", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(F.col("ag") > F.col("bg"), 1).otherwise(0)).cast("bigint").alias("a_wins"),
        F.sum(F.when(F.col("ag") < F.col("bg"), 1).otherwise(0)).cast("bigint").alias("b_wins"),
        F.sum(F.when(F.col("ag") == F.col("bg"), 1).otherwise(0)).cast("bigint").alias("draws"),
        F.sum("ag").alias("a_goals"), F.sum("bg").alias("b_goals"))


HEAD_TO_HEAD_SQL = SCORED_MATCHES_SQL + r""",
pr AS (
  SELECT competition, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b,
         CASE WHEN team1 < team2 THEN goals1 ELSE goals2 END AS ag,
         CASE WHEN team1 < team2 THEN goals2 ELSE goals1 END AS bg
  FROM sm WHERE team1 <> team2)
SELECT competition, team_a, team_b, count(*) AS matches,
       CAST(sum(CASE WHEN ag > bg THEN 1 ELSE 0 END) AS BIGINT) AS a_wins,
       CAST(sum(CASE WHEN ag < bg THEN 1 ELSE 0 END) AS BIGINT) AS b_wins,
       CAST(sum(CASE WHEN ag = bg THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(sum(ag) AS BIGINT) AS a_goals, CAST(sum(bg) AS BIGINT) AS b_goals
FROM pr GROUP BY ALL
"""


# ------------------------------------------------------------------ team form

FORM_MATCHES = 5


def team_form_last_five(df: DataFrame, k: int = FORM_MATCHES) -> DataFrame:
    """Results of each team-match and up to four before it, oldest first.

    Team-matches that tie on every sort key (week, opponent, goals for and
    against) are interchangeable, so the window runs over the compact runs
    ``(week, opponent, goals, n)`` and the rows are regenerated in chunks:
    a team with a huge number of rows does not sort them all in one task.
    """
    sides = _sides(df, need_week=True)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    runs = sides.groupBy("competition", "team", "week", "opponent", "goals_for", "goals_against") \
                .agg(F.count(F.lit(1)).alias("n"))
    runs = runs.withColumn("letter", scores.result_letter(gf, ga)) \
               .withColumn("points", scores.result_points(gf, ga).cast("bigint"))
    w = Window.partitionBy("competition", "team").orderBy(
        "week", F.asc_nulls_last("opponent"), "goals_for", "goals_against")
    back = k - 1
    summarised = runs.select(
        "competition", "team", "week", "opponent", "letter", "points", "n",
        preceding_values("letter", "n", w, back).alias("prev_letters"),
        preceding_values("points", "n", w, back).alias("prev_points"))
    per_kind = summarised.select("*", F.inline(run_positions("n", back))).drop("n")
    # row idx of a run looks back at min(idx, back) rows of its own run and
    # back - idx rows before the run
    own = F.least(F.col("idx"), F.lit(back)) + 1
    before = F.greatest(F.lit(back) - F.col("idx"), F.lit(0)).cast("int")
    older_letters = F.reverse(F.slice("prev_letters", 1, before))
    older_points = F.slice("prev_points", 1, before)
    valued = per_kind.select(
        "competition", "team", "week", "opponent",
        F.concat(F.array_join(older_letters, ""), F.repeat(F.col("letter"), own.cast("int"))).alias("form"),
        (F.aggregate(older_points, F.lit(0).cast("bigint"), lambda a, x: a + x)
         + F.col("points") * own).cast("bigint").alias("form_points"),
        "mult")
    rows = expand_counts(valued, "mult", ["competition", "team", "week", "opponent", "form"])
    return rows.select("competition", "team", "week", "opponent", "form", "form_points")


TEAM_FORM_SQL = SCORED_MATCHES_SQL + r"""
SELECT competition, team, week, opponent,
       array_to_string(list(CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'D' END) OVER w, '') AS form,
       CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) OVER w AS BIGINT) AS form_points
FROM sides WHERE week IS NOT NULL
WINDOW w AS (PARTITION BY competition, team ORDER BY week, opponent NULLS LAST, gf, ga
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


# ------------------------------------------------------------- clean sheets

def clean_sheets_per_team(df: DataFrame) -> DataFrame:
    return _sides(df).groupBy("competition", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(F.col("goals_against") == 0, 1).otherwise(0)).cast("bigint").alias("clean_sheets"),
        F.sum(F.when(F.col("goals_for") == 0, 1).otherwise(0)).cast("bigint").alias("failed_to_score"))


CLEAN_SHEETS_SQL = SCORED_MATCHES_SQL + r"""
SELECT competition, team, count(*) AS matches,
       CAST(sum(CASE WHEN ga = 0 THEN 1 ELSE 0 END) AS BIGINT) AS clean_sheets,
       CAST(sum(CASE WHEN gf = 0 THEN 1 ELSE 0 END) AS BIGINT) AS failed_to_score
FROM sides GROUP BY ALL
"""


# -------------------------------------------------------- goals per matchweek

def goals_per_matchweek(df: DataFrame) -> DataFrame:
    m = M.scored_matches(df, need_week=True)
    return (m.groupBy("competition", "week")
             .agg(F.count(F.lit(1)).alias("matches"),
                  F.sum(F.col("goals1") + F.col("goals2")).alias("goals"))
             .withColumn("goals_per_match", F.col("goals") / F.col("matches")))


GOALS_PER_MATCHWEEK_SQL = SCORED_MATCHES_SQL + r"""
SELECT competition, week, count(*) AS matches, CAST(sum(goals1 + goals2) AS BIGINT) AS goals,
       sum(goals1 + goals2) / count(*) AS goals_per_match
FROM sm WHERE week IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- biggest wins

def biggest_wins(df: DataFrame, k: int = 10) -> DataFrame:
    m = M.scored_matches(df, need_week=True).where(F.col("goals1") != F.col("goals2"))
    one = F.col("goals1") > F.col("goals2")
    wins = m.select(
        "competition", "week",
        F.when(one, F.col("team1")).otherwise(F.col("team2")).alias("winner"),
        F.when(one, F.col("team2")).otherwise(F.col("team1")).alias("loser"),
        F.greatest("goals1", "goals2").alias("winner_goals"),
        F.least("goals1", "goals2").alias("loser_goals"))
    wins = wins.withColumn("margin", F.col("winner_goals") - F.col("loser_goals"))
    return (wins.orderBy(F.desc("margin"), F.desc(F.col("winner_goals") + F.col("loser_goals")),
                         "competition", "week", "winner", "loser")
                .limit(k))


BIGGEST_WINS_SQL = SCORED_MATCHES_SQL + r"""
SELECT competition, week,
       CASE WHEN goals1 > goals2 THEN team1 ELSE team2 END AS winner,
       CASE WHEN goals1 > goals2 THEN team2 ELSE team1 END AS loser,
       greatest(goals1, goals2) AS winner_goals, least(goals1, goals2) AS loser_goals,
       abs(goals1 - goals2) AS margin
FROM sm WHERE week IS NOT NULL AND goals1 <> goals2
ORDER BY margin DESC, goals1 + goals2 DESC, competition, week, winner, loser
LIMIT 10
"""


# ---------------------------------------------------------- scoreline frequency

def scoreline_frequency(df: DataFrame) -> DataFrame:
    counts = M.scored_matches(df).groupBy("goals1", "goals2").agg(
        F.count(F.lit(1)).alias("matches"))
    # one row per distinct scoreline, so the unpartitioned total is tiny
    return counts.withColumn("share", F.col("matches") / F.sum("matches").over(Window.partitionBy()))


SCORELINE_FREQUENCY_SQL = SCORED_MATCHES_SQL + r"""
SELECT goals1, goals2, count(*) AS matches, count(*) / sum(count(*)) OVER () AS share
FROM sm GROUP BY ALL
"""


# -------------------------------------------------------------- side goal split

def side_goal_split(df: DataFrame) -> DataFrame:
    g1, g2 = F.col("goals1"), F.col("goals2")
    return M.scored_matches(df).groupBy("competition").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(g1).alias("team1_goals_avg"), F.avg(g2).alias("team2_goals_avg"),
        F.avg(F.when(g1 > g2, 1.0).otherwise(0.0)).alias("team1_win_share"),
        F.avg(F.when(g1 < g2, 1.0).otherwise(0.0)).alias("team2_win_share"),
        F.avg(F.when(g1 == g2, 1.0).otherwise(0.0)).alias("draw_share"))


SIDE_GOAL_SPLIT_SQL = SCORED_MATCHES_SQL + r"""
SELECT competition, count(*) AS matches, avg(goals1) AS team1_goals_avg,
       avg(goals2) AS team2_goals_avg,
       avg(CASE WHEN goals1 > goals2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS team1_win_share,
       avg(CASE WHEN goals1 < goals2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS team2_win_share,
       avg(CASE WHEN goals1 = goals2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS draw_share
FROM sm GROUP BY ALL
"""


# --------------------------------------------------------- goals by week vector

SEASON_WEEKS = 38


def goals_by_week_vector(df: DataFrame, weeks: int = SEASON_WEEKS) -> DataFrame:
    sides = _sides(df, need_week=True)
    per_week = sides.groupBy("competition", "team", "week").agg(F.sum("goals_for").alias("g"))
    in_season = (F.col("week") >= 1) & (F.col("week") <= weeks)
    per_team = per_week.groupBy("competition", "team").agg(
        F.map_from_entries(F.collect_list(F.when(in_season, F.struct("week", "g")))).alias("m"))
    vector = F.transform(F.sequence(F.lit(1).cast("bigint"), F.lit(weeks).cast("bigint")),
                         lambda i: F.try_element_at(F.col("m"), i))
    return per_team.select(
        "competition", "team", vector.alias("goals"),
        F.aggregate(F.map_values("m"), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("total"))


def goals_by_week_vector_sql(weeks: int = SEASON_WEEKS) -> str:
    cells = ", ".join(f"CAST(sum(gf) FILTER (WHERE week = {i}) AS BIGINT)" for i in range(1, weeks + 1))
    return SCORED_MATCHES_SQL + f"""
SELECT competition, team, [{cells}] AS goals,
       CAST(coalesce(sum(gf) FILTER (WHERE week BETWEEN 1 AND {weeks}), 0) AS BIGINT) AS total
FROM sides WHERE week IS NOT NULL GROUP BY ALL
"""


GOALS_BY_WEEK_VECTOR_SQL = goals_by_week_vector_sql()


# ------------------------------------------------------------ missing fixtures

def missing_fixtures(df: DataFrame) -> DataFrame:
    """Ordered team pairs of a competition never seen as (team1, team2).

    Only teams that lack some home opponent generate candidate pairs, so a
    complete double round-robin costs one aggregate, not teams^2 rows.
    """
    rows = df.where(F.col("competition").isNotNull()).select(
        "competition", F.trim("team1_name").alias("team1"), F.trim("team2_name").alias("team2"))
    teams = (rows.select("competition", F.explode(F.array("team1", "team2")).alias("team"))
                 .where(F.col("team").isNotNull()).distinct())
    n = teams.groupBy("competition").agg(F.count(F.lit(1)).alias("n_teams"))
    met = (rows.where(F.col("team1").isNotNull() & F.col("team2").isNotNull()
                      & (F.col("team1") != F.col("team2")))
               .select("competition", "team1", "team2").distinct())
    home = met.groupBy("competition", F.col("team1").alias("team")).agg(
        F.count(F.lit(1)).alias("opponents"))
    lacking = (teams.join(n, "competition").join(home, ["competition", "team"], "left")
                    .where(F.coalesce("opponents", F.lit(0)) < F.col("n_teams") - 1)
                    .select("competition", F.col("team").alias("team1")))
    candidates = (lacking.join(teams.withColumnRenamed("team", "team2"), "competition")
                         .where(F.col("team1") != F.col("team2")))
    return candidates.join(met, ["competition", "team1", "team2"], "left_anti")


MISSING_FIXTURES_SQL = r"""
WITH r AS (SELECT competition, trim(team1_name) AS team1, trim(team2_name) AS team2
           FROM match_stats WHERE competition IS NOT NULL),
teams AS (SELECT DISTINCT competition, team1 AS team FROM r WHERE team1 IS NOT NULL
          UNION SELECT DISTINCT competition, team2 FROM r WHERE team2 IS NOT NULL)
SELECT a.competition, a.team AS team1, b.team AS team2
FROM teams a JOIN teams b ON a.competition = b.competition AND a.team <> b.team
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.competition = a.competition
                  AND r.team1 = a.team AND r.team2 = b.team)
"""


# --------------------------------------------------------- competition summary

def competition_summary(df: DataFrame) -> DataFrame:
    goals = scores.strict_goals(F.col("event"))
    base = df.select("competition", *M.record_fingerprint(df),
                     scores.strict_week(F.col("matchweek")).alias("week"),
                     goals.alias("g"), "team1_name", "team2_name")
    sides = base.select("*", F.posexplode(F.array(F.trim("team1_name"), F.trim("team2_name")))
                        .alias("side", "team"))
    first = F.col("side") == 0
    return sides.groupBy("competition").agg(
        F.sum(F.when(first, 1).otherwise(0)).cast("bigint").alias("rows"),
        F.count_distinct(F.when(first, F.struct("_fp"))).alias("distinct_records"),
        F.count_distinct("team").alias("teams"),
        F.count_distinct("week").alias("weeks"),
        F.sum(F.when(first & F.col("g").isNotNull(), 1).otherwise(0)).cast("bigint").alias("scored"),
        F.sum(F.when(first, F.col("g.goals1") + F.col("g.goals2"))).alias("goals"))


COMPETITION_SUMMARY_SQL = r"""
WITH p AS (
  SELECT *, string_split(regexp_extract(event[1], ',(.*?)\.', 1), ',') AS parts,
         regexp_matches(event[1], ',(.*?)\.') AS has_text,
         CASE WHEN position(' ' IN trim(matchweek)) > 0
               AND regexp_matches(string_split(trim(matchweek), ' ')[-1], '^[0-9]+$')
              THEN CAST(string_split(trim(matchweek), ' ')[-1] AS BIGINT) END AS week
  FROM match_stats),
s AS (
  SELECT *, coalesce(has_text AND len(parts) = 2 AND regexp_matches(parts[1], '\s[0-9]+$')
                     AND regexp_matches(parts[2], '\s[0-9]+$'), false) AS scored
  FROM p),
names AS (SELECT competition, trim(team1_name) AS team FROM match_stats
          UNION ALL SELECT competition, trim(team2_name) FROM match_stats),
tc AS (SELECT competition, count(DISTINCT team) AS teams FROM names GROUP BY ALL),
dr AS (SELECT competition, count(*) AS distinct_records FROM (
         SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
                team2_name, team2_startings, team2_stat FROM match_stats) GROUP BY ALL),
agg AS (
  SELECT competition, count(*) AS rows, count(DISTINCT week) AS weeks,
         CAST(sum(CASE WHEN scored THEN 1 ELSE 0 END) AS BIGINT) AS scored,
         CAST(sum(CASE WHEN scored THEN CAST(regexp_extract(parts[1], '\s([0-9]+)$', 1) AS BIGINT)
                                      + CAST(regexp_extract(parts[2], '\s([0-9]+)$', 1) AS BIGINT) END)
              AS BIGINT) AS goals
  FROM s GROUP BY ALL)
SELECT agg.competition, agg.rows, dr.distinct_records, tc.teams, agg.weeks, agg.scored, agg.goals
FROM agg JOIN dr ON agg.competition IS NOT DISTINCT FROM dr.competition
         JOIN tc ON agg.competition IS NOT DISTINCT FROM tc.competition
"""


# ------------------------------------------------------- folder entry points



league_standings_from_dir = over_table(league_standings)
standings_by_week_from_dir = over_table(standings_by_week)
head_to_head_records_from_dir = over_table(head_to_head_records)
team_form_last_five_from_dir = over_table(team_form_last_five)
clean_sheets_per_team_from_dir = over_table(clean_sheets_per_team)
goals_per_matchweek_from_dir = over_table(goals_per_matchweek)
biggest_wins_from_dir = over_table(biggest_wins)
scoreline_frequency_from_dir = over_table(scoreline_frequency)
side_goal_split_from_dir = over_table(side_goal_split)
goals_by_week_vector_from_dir = over_table(goals_by_week_vector)
missing_fixtures_from_dir = over_table(missing_fixtures)
competition_summary_from_dir = over_table(competition_summary)


# --------------------------------------------------------- team season summary

SEASON_STATS = ["shots", "shots_on_target", "corners", "fouls", "yellow_cards", "red_cards"]


def team_season_summary(df: DataFrame) -> DataFrame:
    """One dashboard row per competition and team: table line plus statistic totals.

    The table line is :func:`league_standings`; the statistics are summed over
    the same distinct records (copies once), per trimmed team name, from the
    sides whose stat struct is present. Teams without scored matches have no
    table line and are left out.
    """
    table = league_standings(df).select("competition", "team", "position", "points", "played",
                                        "goal_diff")
    recs = M.distinct_records(df, ["competition", "team1_name", "team2_name", "team1_stat", "team2_stat"])
    sides = recs.where(F.col("competition").isNotNull()).select("competition", F.inline(F.array(
        F.struct(F.trim("team1_name").alias("team"), F.col("team1_stat").alias("s")),
        F.struct(F.trim("team2_name").alias("team"), F.col("team2_stat").alias("s")))))
    stats = sides.groupBy("competition", "team").agg(
        *[F.sum(F.col(f"s.{c}")).alias(c) for c in SEASON_STATS],
        F.avg(F.col("s.possession")).alias("avg_possession"))
    on = (table["competition"] == stats["competition"]) & table["team"].eqNullSafe(stats["team"])
    return table.join(stats, on, "left").select(
        table["competition"], table["team"], "position", "points", "played", "goal_diff",
        *[stats[c] for c in SEASON_STATS], stats["avg_possession"])


TEAM_SEASON_SUMMARY_SQL = r"""
WITH tbl AS (SELECT competition, team, position, points, played, goal_diff FROM (""" + LEAGUE_STANDINGS_SQL + r""")),
d2 AS (SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
              team2_name, team2_startings, team2_stat FROM match_stats WHERE competition IS NOT NULL),
s AS (SELECT competition, trim(team1_name) AS team, team1_stat AS st FROM d2
      UNION ALL SELECT competition, trim(team2_name), team2_stat FROM d2),
agg AS (SELECT competition, team, """ + ", ".join(
    f"CAST(sum(st.{c}) AS BIGINT) AS {c}" for c in SEASON_STATS) + r""",
        avg(st.possession) AS avg_possession FROM s GROUP BY ALL)
SELECT tbl.competition, tbl.team, tbl.position, tbl.points, tbl.played, tbl.goal_diff, """ + ", ".join(
    f"agg.{c}" for c in SEASON_STATS) + r""", agg.avg_possession
FROM tbl LEFT JOIN agg ON tbl.competition = agg.competition AND tbl.team IS NOT DISTINCT FROM agg.team
"""

team_season_summary_from_dir = over_table(team_season_summary)
