"""Flat tables for downstream systems, and a check that the feed is complete.

* ``team_match_facts``      - one clean row per team and match, club spellings unified
* ``incomplete_matchweeks`` - weeks in which some of a competition's teams have no match
* ``repair_match_results``  - scores and weeks of matches whose own fields are damaged
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions import scores
from pitchline.operators import matches as M
from pitchline.plans.reports import save_report
from pitchline.session import materialize
from pitchline.sources.tables import over_table

STATISTICS = ["possession", "shots", "shots_on_target", "corners", "fouls", "offsides", "yellow_cards", "red_cards"]
LAST_WEEK = 38


def _both_sides(side) -> Column:
    return F.inline(F.array(side(1, 2), side(2, 1)))


def team_match_facts(df: DataFrame) -> DataFrame:
    """Two rows per distinct match, one for each side.

    Spellings of a club that differ only in case, spacing or ampersands are one
    club within a competition, shown as it is written most often. Goals are
    null where the final line gives none. The nested table is read once, into
    a flat copy that names are counted in and joined to.
    """
    lineup_size = {i: F.when(F.col(f"team{i}_startings").isNotNull(), F.size(M.starters(f"team{i}_startings"))).cast("long") for i in (1, 2)}
    flat = materialize(df.where(F.col("competition").isNotNull()).select(
        *M.record_fingerprint(df), "competition", scores.strict_week(F.col("matchweek")).alias("week"),
        scores.strict_goals(F.col("event")).alias("goals"), "team1_stat", "team2_stat",
        *(scores.club_spelling(F.col(f"team{i}_name")).alias(f"team{i}") for i in (1, 2)),
        *(lineup_size[i].alias(f"starters{i}") for i in (1, 2))).dropDuplicates(["_fp"]), "flat-matches")
    written = flat.select("competition", F.explode(F.array("team1", "team2")).alias("team")).where(F.col("team").isNotNull()) \
        .groupBy("competition", "team").agg(F.count(F.lit(1)).alias("n"))
    clubs = written.groupBy("competition", F.lower("team").alias("club")).agg(F.min_by("team", F.struct(-F.col("n"), "team")).alias("name"))
    for i in (1, 2):
        names = clubs.select("competition", F.col("club").alias(f"club{i}"), F.col("name").alias(f"name{i}"))
        flat = flat.withColumn(f"club{i}", F.lower(f"team{i}")).join(names, ["competition", f"club{i}"], "left")
    return flat.select("competition", "week", _both_sides(lambda own, other: F.struct(
        F.lit(own).cast("long").alias("side"), F.col(f"name{own}").alias("team"), F.col(f"name{other}").alias("opponent"),
        F.col(f"goals.goals{own}").alias("goals_for"), F.col(f"goals.goals{other}").alias("goals_against"),
        F.col(f"starters{own}").alias("starters"), *(F.col(f"team{own}_stat.{name}").alias(name) for name in STATISTICS))))


def export_team_match_facts(df: DataFrame, path: str) -> None:
    """Write the facts as a table of flat columns, replacing the last export."""
    save_report(team_match_facts(df), path)


def incomplete_matchweeks(df: DataFrame) -> DataFrame:
    """Weeks up to a competition's last one in which a team has no row, weeks without any row included.

    Each team is compared with the calendar by its set of weeks, of 38 at
    most, so repeated rows change nothing.
    """
    rows = df.where(F.col("competition").isNotNull()).select(
        "competition", scores.strict_week(F.col("matchweek")).alias("week"),
        *(F.lower(scores.club_spelling(F.col(f"team{i}_name"))).alias(f"team{i}") for i in (1, 2))) \
        .withColumn("week", F.when(F.col("week").between(1, LAST_WEEK), F.col("week")))
    teams = rows.select("competition", "week", F.explode(F.array("team1", "team2")).alias("team")).where(F.col("team").isNotNull()) \
        .groupBy("competition", "team").agg(F.collect_set("week").alias("played"))
    last = rows.groupBy("competition").agg(F.max("week").alias("last")).where(F.col("last").isNotNull())
    absent = teams.join(last, "competition").select("competition", "team", F.explode(F.array_except(
        F.sequence(F.lit(1).cast("long"), "last"), "played")).alias("week")) \
        .groupBy("competition", "week").agg(F.array_sort(F.collect_list("team")).alias("absent_teams"))
    matches = rows.where(F.col("team1").isNotNull() & F.col("team2").isNotNull()).groupBy("competition", "week").agg(
        F.count_distinct("team1", "team2").alias("matches"))
    return absent.join(matches, ["competition", "week"], "left").select(
        "competition", "week", F.coalesce("matches", F.lit(0)).alias("matches"), "absent_teams")


# A closing line's score: a number before the last comma, and one before the final full stop.
CLOSING_SCORE = r"(?s)\s([0-9]+),[^,]*\s([0-9]+)\.\z"
CLOSING_LINES = ("Match ends, ", "Second Half ends, ")


def repair_match_results(df: DataFrame) -> DataFrame:
    """One row per distinct match, with its score and week recovered where possible.

    The score comes from the first line that closes the match, or else the
    second half, wherever it stands. A week that can't be read is the only one
    in which neither club plays, if there is just one. Clubs are compared by
    their sets of weeks, of 38 at most.
    """
    def closing(start: str) -> Column:
        return F.get(F.filter("event", lambda line: line.startswith(start) & line.rlike(CLOSING_SCORE)), 0)
    week = scores.strict_week(F.col("matchweek"))
    rows = df.where(F.col("competition").isNotNull()).select(
        *M.record_fingerprint(df), "competition", "team1_name", "team2_name", F.when(week.between(1, LAST_WEEK), week).alias("given"),
        F.coalesce(*map(closing, CLOSING_LINES)).alias("score_line"),
        *(F.lower(scores.club_spelling(F.col(f"team{i}_name"))).alias(f"club{i}") for i in (1, 2))).dropDuplicates(["_fp"])
    given = rows.where(F.col("given").isNotNull())
    busy = given.select("competition", "given", F.explode(F.array("club1", "club2")).alias("club")).where(F.col("club").isNotNull()) \
        .groupBy("competition", "club").agg(F.collect_set("given").alias("weeks"))
    rows = rows.join(given.groupBy("competition").agg(F.max("given").alias("last")), "competition", "left")
    for i in (1, 2):
        rows = rows.join(busy.select("competition", F.col("club").alias(f"club{i}"), F.col("weeks").alias(f"weeks{i}")),
                         ["competition", f"club{i}"], "left")
    none = F.array().cast("array<bigint>")
    free = F.array_except(F.sequence(F.lit(1).cast("long"), "last"), F.concat(F.coalesce("weeks1", none), F.coalesce("weeks2", none)))
    only = F.when(F.col("given").isNull() & F.col("club1").isNotNull() & F.col("club2").isNotNull() & (F.size(free) == 1), F.get(free, 0))
    return rows.withColumn("only", only).select(
        "competition", "team1_name", "team2_name", F.coalesce("given", "only").alias("week"), F.col("only").isNotNull().alias("week_recovered"),
        *(F.regexp_extract("score_line", CLOSING_SCORE, i).try_cast("bigint").alias(f"goals{i}") for i in (1, 2)), "score_line")


_FLAT_SQL = r"""
WITH d AS (
  SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
         team2_name, team2_startings, team2_stat FROM match_stats WHERE competition IS NOT NULL),
f AS (
  SELECT *, trim(regexp_replace(replace(team1_name, '&', 'and'), '\s+', ' ', 'g')) AS t1,
         trim(regexp_replace(replace(team2_name, '&', 'and'), '\s+', ' ', 'g')) AS t2,
         CASE WHEN position(' ' IN trim(matchweek)) > 0 AND regexp_matches(string_split(trim(matchweek), ' ')[-1], '^[0-9]+$')
              THEN CAST(string_split(trim(matchweek), ' ')[-1] AS BIGINT) END AS week FROM d)
"""

TEAM_MATCH_FACTS_SQL = _FLAT_SQL + r""",
g AS (
  SELECT *, CASE WHEN len(parts) = 2 AND regexp_matches(parts[1], '\s[0-9]+$') AND regexp_matches(parts[2], '\s[0-9]+$')
                 THEN [CAST(regexp_extract(parts[1], '\s([0-9]+)$', 1) AS BIGINT), CAST(regexp_extract(parts[2], '\s([0-9]+)$', 1) AS BIGINT)] END AS goals
  FROM (SELECT *, CASE WHEN regexp_matches(event[1], ',(.*?)\.') THEN string_split(regexp_extract(event[1], ',(.*?)\.', 1), ',') END AS parts FROM f)),
n AS (
  SELECT competition, lower(t) AS club, t AS name FROM (
    SELECT competition, t, count(*) AS n FROM (SELECT competition, t1 AS t FROM f UNION ALL SELECT competition, t2 FROM f)
    WHERE t IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY competition, lower(t) ORDER BY n DESC, t) = 1),
s AS (
  SELECT competition, week, 1::BIGINT AS side, t1 AS own, t2 AS other, goals[1] AS gf, goals[2] AS ga, team1_startings AS line, team1_stat AS st FROM g
  UNION ALL
  SELECT competition, week, 2, t2, t1, goals[2], goals[1], team2_startings, team2_stat FROM g)
SELECT s.competition, week, side, a.name AS team, b.name AS opponent, gf AS goals_for, ga AS goals_against,
       CAST(len(list_distinct(list_filter(list_transform(line, lambda x: trim(x)), lambda x: x IS NOT NULL))) AS BIGINT) AS starters,
       st.possession, st.shots, st.shots_on_target, st.corners, st.fouls, st.offsides, st.yellow_cards, st.red_cards
FROM s LEFT JOIN n a ON a.competition = s.competition AND a.club = lower(own)
       LEFT JOIN n b ON b.competition = s.competition AND b.club = lower(other)
"""

INCOMPLETE_MATCHWEEKS_SQL = _FLAT_SQL + r""",
t AS (
  SELECT DISTINCT competition, lower(t1) AS team, week FROM f WHERE t1 IS NOT NULL
  UNION SELECT DISTINCT competition, lower(t2), week FROM f WHERE t2 IS NOT NULL),
w AS (
  SELECT competition, unnest(generate_series(1, max(week))) AS week FROM f WHERE week BETWEEN 1 AND 38 GROUP BY competition),
a AS (
  SELECT w.competition, w.week, list_sort(list(c.team)) AS absent_teams
  FROM w JOIN (SELECT DISTINCT competition, team FROM t) c ON c.competition = w.competition
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.competition = w.competition AND t.week = w.week AND t.team = c.team)
  GROUP BY 1, 2)
SELECT competition, week, (SELECT count(DISTINCT (lower(t1), lower(t2))) FROM f WHERE f.competition = a.competition AND f.week = a.week
                           AND t1 IS NOT NULL AND t2 IS NOT NULL) AS matches, absent_teams
FROM a
"""

REPAIR_MATCH_RESULTS_SQL = _FLAT_SQL + r""",
r AS (
  SELECT competition, team1_name, team2_name, lower(t1) AS c1, lower(t2) AS c2, CASE WHEN week BETWEEN 1 AND 38 THEN week END AS given,
         list_filter(event, lambda x: regexp_matches(x, '\s[0-9]+,[^,]*\s[0-9]+\.$')) AS lines FROM f),
b AS (
  SELECT competition, c1 AS club, given FROM r WHERE given IS NOT NULL UNION SELECT competition, c2, given FROM r WHERE given IS NOT NULL),
w AS (SELECT competition, unnest(generate_series(1, max(given))) AS week FROM r GROUP BY competition),
p AS (
  SELECT c.competition, c1, c2, min(w.week) AS week
  FROM (SELECT DISTINCT competition, c1, c2 FROM r WHERE given IS NULL AND c1 IS NOT NULL AND c2 IS NOT NULL) c JOIN w USING (competition)
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.competition = c.competition AND b.given = w.week AND b.club IN (c.c1, c.c2))
  GROUP BY 1, 2, 3 HAVING count(*) = 1),
s AS (
  SELECT r.*, p.week AS found, coalesce(list_filter(lines, lambda x: starts_with(x, 'Match ends, '))[1],
                                        list_filter(lines, lambda x: starts_with(x, 'Second Half ends, '))[1]) AS score_line
  FROM r LEFT JOIN p ON r.given IS NULL AND p.competition = r.competition AND p.c1 = r.c1 AND p.c2 = r.c2)
SELECT competition, team1_name, team2_name, coalesce(given, found) AS week, found IS NOT NULL AS week_recovered,
       TRY_CAST(regexp_extract(score_line, '\s([0-9]+),[^,]*$', 1) AS BIGINT) AS goals1,
       TRY_CAST(regexp_extract(score_line, '\s([0-9]+)\.$', 1) AS BIGINT) AS goals2, score_line
FROM s
"""


team_match_facts_from_dir = over_table(team_match_facts)
incomplete_matchweeks_from_dir = over_table(incomplete_matchweeks)
repair_match_results_from_dir = over_table(repair_match_results)
