"""Reports read from the commentary lines of each match.

Copies of a record count once and rows without a competition are left out.
Lines are classified with prefix and suffix tests and parsed with built-in
string functions, so everything stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions import scores
from pitchline.operators import matches as M
from pitchline.sources.tables import over_table

# Kinds of commentary line, tested in this order; the first that applies wins.
LINE_KINDS = [
    ("goal", "starts", "Goal!"),
    ("offside", "starts", "Offside,"),
    ("corner", "starts", "Corner,"),
    ("foul", "starts", "Foul by "),
    ("substitution", "starts", "Substitution,"),
    ("booking", "contains", " is booked for "),
    ("sending_off", "ends", " is sent off."),
]

DISTINCT_RECORDS_SQL = r"""
WITH d AS (
  SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
         team2_name, team2_startings, team2_stat FROM match_stats WHERE competition IS NOT NULL)
"""


def line_kind(line: Column) -> Column:
    expr = None
    for kind, test, text in LINE_KINDS:
        cond = {"starts": line.startswith(text), "contains": line.contains(text),
                "ends": line.endswith(text)}[test]
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.otherwise("other")


def commentary_event_counts(df: DataFrame) -> DataFrame:
    """Lines per (competition, kind) and the records holding at least one."""
    recs = df.where(F.col("competition").isNotNull()).select(
        "competition", "event", *M.record_fingerprint(df)).dropDuplicates(["_fp"])
    lines = recs.select("competition", "_fp", F.explode("event").alias("line")) \
                .where(F.col("line").isNotNull())
    per_record = lines.groupBy("competition", "_fp", line_kind(F.col("line")).alias("kind")) \
                      .agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("competition", "kind").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("matches"))


COMMENTARY_EVENT_COUNTS_SQL = DISTINCT_RECORDS_SQL + r""",
r AS (SELECT row_number() OVER () AS rid, competition, event FROM d),
l AS (SELECT rid, competition, unnest(event) AS line FROM r),
k AS (SELECT rid, competition,
        CASE WHEN starts_with(line, 'Goal!') THEN 'goal'
             WHEN starts_with(line, 'Offside,') THEN 'offside'
             WHEN starts_with(line, 'Corner,') THEN 'corner'
             WHEN starts_with(line, 'Foul by ') THEN 'foul'
             WHEN starts_with(line, 'Substitution,') THEN 'substitution'
             WHEN contains(line, ' is booked for ') THEN 'booking'
             WHEN ends_with(line, ' is sent off.') THEN 'sending_off'
             ELSE 'other' END AS kind
      FROM l WHERE line IS NOT NULL)
SELECT competition, kind, count(*) AS lines, count(DISTINCT rid) AS matches FROM k GROUP BY ALL
"""


def score_commentary_consistency(df: DataFrame) -> DataFrame:
    m = M.scored_matches(df, extra=["event"])
    goal_lines = F.size(F.filter("event", lambda x: x.startswith("Goal!"))).cast("bigint")
    out = m.select("competition", "matchweek", "team1", "team2",
                   (F.col("goals1") + F.col("goals2")).alias("score_goals"),
                   goal_lines.alias("goal_lines"))
    return out.where(F.col("score_goals") != F.col("goal_lines"))


SCORE_COMMENTARY_CONSISTENCY_SQL = r"""
WITH d AS (
  SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
         team2_name, team2_startings, team2_stat FROM match_stats WHERE competition IS NOT NULL),
p AS (SELECT *, string_split(regexp_extract(event[1], ',(.*?)\.', 1), ',') AS parts
      FROM d WHERE regexp_matches(event[1], ',(.*?)\.')),
s AS (SELECT competition, matchweek, trim(team1_name) AS team1, trim(team2_name) AS team2,
             CAST(regexp_extract(parts[1], '\s([0-9]+)$', 1) AS BIGINT)
             + CAST(regexp_extract(parts[2], '\s([0-9]+)$', 1) AS BIGINT) AS score_goals,
             CAST(len(list_filter(event, lambda x: starts_with(x, 'Goal!'))) AS BIGINT) AS goal_lines
      FROM p WHERE len(parts) = 2 AND regexp_matches(parts[1], '\s[0-9]+$')
                   AND regexp_matches(parts[2], '\s[0-9]+$'))
SELECT * FROM s WHERE score_goals <> goal_lines
"""


def offside_count_mismatches(df: DataFrame) -> DataFrame:
    recs = M.distinct_records(df, ["competition", "matchweek", "event", "team1_name", "team2_name",
                                   "team1_stat", "team2_stat"]) \
            .where(F.col("competition").isNotNull() & F.col("event").isNotNull())
    sides = recs.select("competition", "matchweek", "event", F.inline(F.array(
        F.struct(F.trim("team1_name").alias("team"), F.col("team1_stat.offsides").alias("o")),
        F.struct(F.trim("team2_name").alias("team"), F.col("team2_stat.offsides").alias("o")))))
    prefix = F.concat(F.lit("Offside, "), scores.offside_name(F.col("team")), F.lit("."))
    counted = sides.where(F.col("o").isNotNull()).select(
        "competition", "matchweek", "team", F.col("o").alias("stat_offsides"),
        F.size(F.filter("event", lambda x: x.startswith(prefix))).cast("bigint").alias("line_offsides"))
    return counted.where(F.col("stat_offsides") != F.col("line_offsides"))


OFFSIDE_COUNT_MISMATCHES_SQL = DISTINCT_RECORDS_SQL + r""",
s AS (SELECT competition, matchweek, event, trim(team1_name) AS team, team1_stat.offsides AS o FROM d
      UNION ALL
      SELECT competition, matchweek, event, trim(team2_name), team2_stat.offsides FROM d),
c AS (SELECT competition, matchweek, team, o AS stat_offsides,
             CAST(len(list_filter(event, lambda x: starts_with(x,
                  'Offside, ' || replace(team, '&', 'and') || '.'))) AS BIGINT) AS line_offsides
      FROM s WHERE o IS NOT NULL AND event IS NOT NULL)
SELECT * FROM c WHERE stat_offsides IS DISTINCT FROM line_offsides
"""


def outlier_matches(df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Scored matches whose total exceeds the competition mean by ``sigmas`` deviations.

    Competition statistics are aggregated first and joined back; the join is
    on the competition key, which adaptive execution splits when skewed.
    """
    m = M.scored_matches(df).withColumn("total", F.col("goals1") + F.col("goals2"))
    stats = m.groupBy("competition").agg(F.avg("total").alias("mean"),
                                         F.stddev_pop("total").alias("sd"))
    return (m.join(stats, "competition")
             .where((F.col("sd") > 0) & (F.col("total") > F.col("mean") + sigmas * F.col("sd")))
             .select("competition", "matchweek", "team1", "team2", "total",
                     ((F.col("total") - F.col("mean")) / F.col("sd")).alias("z")))


OUTLIER_MATCHES_SQL = r"""
WITH d AS (
  SELECT DISTINCT competition, event, matchweek, team1_name, team1_startings, team1_stat,
         team2_name, team2_startings, team2_stat FROM match_stats WHERE competition IS NOT NULL),
p AS (SELECT *, string_split(regexp_extract(event[1], ',(.*?)\.', 1), ',') AS parts
      FROM d WHERE regexp_matches(event[1], ',(.*?)\.')),
s AS (SELECT competition, matchweek, trim(team1_name) AS team1, trim(team2_name) AS team2,
             CAST(regexp_extract(parts[1], '\s([0-9]+)$', 1) AS BIGINT)
             + CAST(regexp_extract(parts[2], '\s([0-9]+)$', 1) AS BIGINT) AS total
      FROM p WHERE len(parts) = 2 AND regexp_matches(parts[1], '\s[0-9]+$')
                   AND regexp_matches(parts[2], '\s[0-9]+$')),
st AS (SELECT competition, avg(total) AS mean, stddev_pop(total) AS sd FROM s GROUP BY ALL)
SELECT competition, matchweek, team1, team2, total, (total - mean) / sd AS z
FROM s JOIN st USING (competition) WHERE sd > 0 AND total > mean + 3 * sd
"""


def _scorer_parts(line: Column):
    """(scorer, team) of a goal line, or nulls when the line lacks the markers."""
    rest = F.regexp_extract(line, r"^.*?[0-9]\. (.*)$", 1)
    has_rest = line.rlike(r"[0-9]\. ")
    after = F.substring_index(rest, " (", -1)
    has_paren = F.instr(rest, " (") > 0
    scorer = F.expr("substring(_rest, 1, length(_rest) - length(_after) - 2)")
    has_close = F.instr(after, ")") > 0
    team = F.substring_index(after, ")", 1)
    ok = has_rest & has_paren & has_close
    return rest, after, scorer, team, ok


def top_scorers_from_commentary(df: DataFrame, k: int = 10) -> DataFrame:
    recs = df.where(F.col("competition").isNotNull()).select(
        "event", *M.record_fingerprint(df)).dropDuplicates(["_fp"])
    lines = recs.select(F.explode("event").alias("line")).where(F.col("line").startswith("Goal! "))
    rest, after, scorer, team, ok = _scorer_parts(F.col("line"))
    parsed = (lines.select(rest.alias("_rest"), after.alias("_after"), ok.alias("_ok"),
                           team.alias("team"))
                   .where("_ok")
                   .select(scorer.alias("scorer"), "team"))
    return (parsed.groupBy("scorer", "team").agg(F.count(F.lit(1)).alias("goals"))
                  .orderBy(F.desc("goals"), "scorer", "team").limit(k))


TOP_SCORERS_SQL = DISTINCT_RECORDS_SQL + r""",
l AS (SELECT unnest(event) AS line FROM d),
g AS (SELECT regexp_extract(line, '^.*?[0-9]\. (.*)$', 1) AS rest FROM l
      WHERE starts_with(line, 'Goal! ') AND regexp_matches(line, '[0-9]\. ')),
h AS (SELECT rest, string_split(rest, ' (')[-1] AS after FROM g WHERE contains(rest, ' ('))
SELECT left(rest, length(rest) - length(after) - 2) AS scorer,
       split_part(after, ')', 1) AS team, count(*) AS goals
FROM h WHERE contains(after, ')')
GROUP BY ALL ORDER BY goals DESC, scorer, team LIMIT 10
"""


def player_discipline(df: DataFrame) -> DataFrame:
    recs = df.where(F.col("competition").isNotNull()).select(
        "event", *M.record_fingerprint(df)).dropDuplicates(["_fp"])
    lines = recs.select(F.explode("event").alias("line"))
    booking = F.col("line").contains(" is booked for ")
    sent_off = F.col("line").endswith(" is sent off.")
    marked = lines.where(booking | sent_off).select(
        "line", booking.alias("b"), sent_off.alias("s"),
        F.substring_index("line", " (", 1).alias("player"))
    after_first = F.expr("substring(line, instr(line, ' (') + 2)")
    parsed = (marked.where((F.instr("line", " (") > 0))
                    .withColumn("_after", after_first)
                    .where(F.instr("_after", ")") > 0)
                    .withColumn("team", F.substring_index("_after", ")", 1)))
    return parsed.groupBy("player", "team").agg(
        F.sum(F.when(F.col("b"), 1).otherwise(0)).cast("bigint").alias("bookings"),
        F.sum(F.when(F.col("s"), 1).otherwise(0)).cast("bigint").alias("sendings_off"))


PLAYER_DISCIPLINE_SQL = DISTINCT_RECORDS_SQL + r""",
l AS (SELECT unnest(event) AS line FROM d),
m AS (SELECT line, contains(line, ' is booked for ') AS b, ends_with(line, ' is sent off.') AS s,
             split_part(line, ' (', 1) AS player,
             substr(line, strpos(line, ' (') + 2) AS after
      FROM l WHERE (contains(line, ' is booked for ') OR ends_with(line, ' is sent off.'))
                   AND strpos(line, ' (') > 0)
SELECT player, split_part(after, ')', 1) AS team,
       CAST(sum(CASE WHEN b THEN 1 ELSE 0 END) AS BIGINT) AS bookings,
       CAST(sum(CASE WHEN s THEN 1 ELSE 0 END) AS BIGINT) AS sendings_off
FROM m WHERE contains(after, ')') GROUP BY ALL
"""


# A goal line's running score: the number before its first comma, and the one before its first full stop after a digit.
RUNNING_SCORE = (r"(?s)^[^,]*?([0-9]+),", r"(?s)^.*?([0-9]+)\. ")


def comeback_points(df: DataFrame) -> DataFrame:
    """Points won after falling behind and points lost after leading, per team.

    Who was ahead at any goal is read before copies of a match are removed, so
    the commentary itself isn't shuffled.
    """
    def ahead(side: int) -> Column:
        def at(line: Column) -> Column:
            own, other = (F.regexp_extract(line, RUNNING_SCORE[i], 1).try_cast("bigint") for i in (side - 1, 2 - side))
            return line.startswith("Goal! ") & (own > other)
        return F.coalesce(F.exists("event", lambda line: F.coalesce(at(line), F.lit(False))), F.lit(False))
    named = df.where(F.col("team1_name").isNotNull() & F.col("team2_name").isNotNull())
    matches = M.scored_matches(named.withColumns({"ahead1": ahead(1), "ahead2": ahead(2)}), extra=["ahead1", "ahead2"])
    sides = M.team_sides(matches, keep=["competition", "ahead1", "ahead2"])
    led = F.when(F.col("side") == 1, F.col("ahead1")).otherwise(F.col("ahead2"))
    trailed = F.when(F.col("side") == 1, F.col("ahead2")).otherwise(F.col("ahead1"))
    points = scores.result_points(F.col("goals_for"), F.col("goals_against"))
    return sides.groupBy("competition", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(led).alias("led"), F.count_if(trailed).alias("trailed"),
        F.sum(F.when(trailed, points).otherwise(0)).cast("bigint").alias("points_rescued"),
        F.sum(F.when(led, 3 - points).otherwise(0)).cast("bigint").alias("points_dropped"))


COMEBACK_POINTS_SQL = DISTINCT_RECORDS_SQL + r""",
p AS (SELECT *, row_number() OVER () AS id, string_split(regexp_extract(event[1], ',(.*?)\.', 1), ',') AS parts
      FROM d WHERE regexp_matches(event[1], ',(.*?)\.') AND team1_name IS NOT NULL AND team2_name IS NOT NULL),
m AS (SELECT id, competition, trim(team1_name) AS t1, trim(team2_name) AS t2, event,
             CAST(regexp_extract(parts[1], '\s([0-9]+)$', 1) AS BIGINT) AS g1, CAST(regexp_extract(parts[2], '\s([0-9]+)$', 1) AS BIGINT) AS g2
      FROM p WHERE len(parts) = 2 AND regexp_matches(parts[1], '\s[0-9]+$') AND regexp_matches(parts[2], '\s[0-9]+$')),
l AS (SELECT id, TRY_CAST(regexp_extract(line, '([0-9]+)$', 1) AS BIGINT) AS a, TRY_CAST(regexp_extract(rest, '([0-9]+)\. ', 1) AS BIGINT) AS b
      FROM (SELECT id, string_split(line, ',')[1] AS line, line AS rest FROM (SELECT id, unnest(event) AS line FROM m)
            WHERE starts_with(line, 'Goal! ') AND contains(line, ','))),
x AS (SELECT m.*, coalesce(bool_or(a > b), false) AS up1, coalesce(bool_or(b > a), false) AS up2 FROM m LEFT JOIN l USING (id) GROUP BY ALL),
s AS (SELECT competition, t1 AS team, g1 AS f, g2 AS g, up1 AS led, up2 AS trailed FROM x
      UNION ALL SELECT competition, t2, g2, g1, up2, up1 FROM x),
q AS (SELECT *, CASE WHEN f > g THEN 3 WHEN f = g THEN 1 ELSE 0 END AS points FROM s)
SELECT competition, team, count(*) AS matches, count_if(led) AS led, count_if(trailed) AS trailed,
       CAST(sum(CASE WHEN trailed THEN points ELSE 0 END) AS BIGINT) AS points_rescued,
       CAST(sum(CASE WHEN led THEN 3 - points ELSE 0 END) AS BIGINT) AS points_dropped
FROM q GROUP BY 1, 2
"""

# Player and club in a line of commentary: a goal's scorer follows the score and stands before the last bracket.
GOAL_BY = r"(?s)^Goal! .*?[0-9]\. (.*) \((?!.* \()([^)]*)\)"
FOUL_BY = r"(?s)^Foul by (.*?) \(([^)]*)\)"
CARD_FOR = r"(?s)^(.*?) \(([^)]*)\)"
SEASON_COUNTS = ["starts", "goals", "fouls", "bookings", "sendings_off"]


def player_season_summary(df: DataFrame) -> DataFrame:
    """Starts, goals, fouls and cards per player and club.

    Each match is reduced to its (what, club, player) entries before copies are
    removed. A line that tells of two things, such as a foul and its booking,
    counts for both.
    """
    def entry(what: str, club: Column, player: Column) -> Column:
        return F.struct(F.lit(what).alias("what"), scores.club_spelling(club).alias("team"), F.trim(player).alias("player"))

    def told(line: Column) -> Column:
        tests = [("goals", line.startswith("Goal! "), GOAL_BY), ("fouls", line.startswith("Foul by "), FOUL_BY),
                 ("bookings", line.contains(" is booked for "), CARD_FOR), ("sendings_off", line.endswith(" is sent off."), CARD_FOR)]
        return F.array(*(F.when(test & line.rlike(by), entry(what, F.regexp_extract(line, by, 2), F.regexp_extract(line, by, 1)))
                         for what, test, by in tests))

    def started(side: int) -> Column:
        return F.transform(M.starters(f"team{side}_startings"), lambda name: entry("starts", F.col(f"team{side}_name"), name))
    none = F.array().cast("array<struct<what: string, team: string, player: string>>")
    entries = [F.coalesce(e, none) for e in (F.flatten(F.transform("event", told)), started(1), started(2))]
    matches = df.where(F.col("competition").isNotNull()).select(
        *M.record_fingerprint(df), "competition", F.concat(*entries).alias("entries")).dropDuplicates(["_fp"])
    return matches.select("competition", F.inline("entries")).where(F.col("team").isNotNull() & F.col("player").isNotNull()) \
        .groupBy("competition", "team", "player").agg(*(F.count_if(F.col("what") == what).alias(what) for what in SEASON_COUNTS))


PLAYER_SEASON_SUMMARY_SQL = DISTINCT_RECORDS_SQL + r""",
l AS (SELECT competition, unnest(event) AS line FROM d),
g AS (SELECT competition, 'goals' AS what, string_split(line, ' (')[-1] AS club,
             regexp_replace(array_to_string(string_split(line, ' (')[:-2], ' ('), '^.*?[0-9]\. ', '', 's') AS player
      FROM l WHERE starts_with(line, 'Goal! ') AND contains(line, ' (')
             AND regexp_matches(array_to_string(string_split(line, ' (')[:-2], ' ('), '[0-9]\. ')),
o AS (SELECT competition, line, string_split(line, ' (')[1] AS player, array_to_string(string_split(line, ' (')[2:], ' (') AS club
      FROM l WHERE contains(line, ' (')),
e AS (SELECT competition, what, club, player FROM g
      UNION ALL SELECT competition, 'fouls', club, player[9:] FROM o WHERE starts_with(line, 'Foul by ')
      UNION ALL SELECT competition, 'bookings', club, player FROM o WHERE contains(line, ' is booked for ')
      UNION ALL SELECT competition, 'sendings_off', club, player FROM o WHERE ends_with(line, ' is sent off.')),
a AS (SELECT competition, what, string_split(club, ')')[1] AS club, player FROM e WHERE contains(club, ')')
      UNION ALL SELECT competition, 'starts', team1_name, unnest(list_distinct(list_transform(team1_startings, lambda x: trim(x)))) FROM d
      UNION ALL SELECT competition, 'starts', team2_name, unnest(list_distinct(list_transform(team2_startings, lambda x: trim(x)))) FROM d)
SELECT competition, trim(regexp_replace(replace(club, '&', 'and'), '\s+', ' ', 'g')) AS team, trim(player) AS player,
       count_if(what = 'starts') AS starts, count_if(what = 'goals') AS goals, count_if(what = 'fouls') AS fouls,
       count_if(what = 'bookings') AS bookings, count_if(what = 'sendings_off') AS sendings_off
FROM a WHERE club IS NOT NULL AND player IS NOT NULL GROUP BY 1, 2, 3
"""


commentary_event_counts_from_dir = over_table(commentary_event_counts)
score_commentary_consistency_from_dir = over_table(score_commentary_consistency)
offside_count_mismatches_from_dir = over_table(offside_count_mismatches)
outlier_matches_from_dir = over_table(outlier_matches)
top_scorers_from_commentary_from_dir = over_table(top_scorers_from_commentary)
player_discipline_from_dir = over_table(player_discipline)
comeback_points_from_dir = over_table(comeback_points)
player_season_summary_from_dir = over_table(player_season_summary)
