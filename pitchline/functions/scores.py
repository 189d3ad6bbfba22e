"""Column expressions that read scores, weeks and names out of match records.

Two score readings exist, because the reports differ in how forgiving they are:

* the *feed reading* follows the original report SQL: the score text is the
  text between the first comma and the next full stop of the final
  commentary line, split on commas; a part's team is the part with every
  white-space character followed by digits removed (so the leading space
  stays), and its goals are the part's last character. Scores of ten or more
  therefore count by their last digit. A match is readable when element 0 of
  ``event`` exists and every part ends in a digit.
* the *strict reading* used by league tables and ratings: exactly two parts,
  each ending in white space and a whole number, which is read in full.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text between the first comma and the next full stop of the final line.
SCORE_TEXT_PATTERN = r",(.*?)\."
# White space followed by digits, removed from a part to leave the team name.
SPACE_DIGITS_PATTERN = r"\s[0-9]+"
# A part that ends in white space and a whole number (strict reading).
STRICT_PART_PATTERN = r"\s([0-9]+)$"


def final_line(event: Column) -> Column:
    """Element 0 of the commentary, null when the array is null or empty."""
    return F.get(event, 0)


def score_text(event: Column) -> Column:
    """Score text of the final line, null when there is no such text."""
    line = final_line(event)
    return F.when(line.rlike(SCORE_TEXT_PATTERN), F.regexp_extract(line, SCORE_TEXT_PATTERN, 1))


def score_parts(event: Column) -> Column:
    """The comma-separated parts of the score text (no trimming)."""
    return F.split(score_text(event), ",", -1)


def feed_readable(event: Column) -> Column:
    """True when the feed reading yields a team and a digit for every part."""
    parts = score_parts(event)
    return F.coalesce(F.forall(parts, lambda p: p.rlike("[0-9]$")), F.lit(False))


def part_team(part: Column) -> Column:
    return F.regexp_replace(part, SPACE_DIGITS_PATTERN, "")


def part_goals(part: Column) -> Column:
    """The last character of a part read as a digit."""
    return F.substring(part, -1, 1).cast("bigint")


def clean_part_team(part: Column) -> Column:
    """Team of a part without its trailing score, trimmed (the ``clean`` reading)."""
    return F.trim(F.regexp_replace(part, r"\s*[0-9]+$", ""))


def clean_part_goals(part: Column) -> Column:
    """The whole trailing number of a part (the ``clean`` reading)."""
    return F.regexp_extract(part, r"([0-9]+)$", 1).try_cast("bigint")


def feed_week(matchweek: Column) -> Column:
    """Last two characters of ``matchweek``, trimmed, as an integer (or null)."""
    text = F.trim(F.substring(matchweek, -2, 2))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.cast("bigint"))


def feed_week_ok(matchweek: Column) -> Column:
    """A null matchweek is allowed (week stays null); other text must parse."""
    return matchweek.isNull() | feed_week(matchweek).isNotNull()


def strict_goals(event: Column) -> Column:
    """Struct (goals1, goals2) of the strict reading, null when unscored."""
    parts = score_parts(event)
    p1 = F.get(parts, 0)
    p2 = F.get(parts, 1)
    g1 = F.regexp_extract(p1, STRICT_PART_PATTERN, 1).try_cast("bigint")
    g2 = F.regexp_extract(p2, STRICT_PART_PATTERN, 1).try_cast("bigint")
    ok = (F.size(parts) == 2) & p1.rlike(STRICT_PART_PATTERN) & p2.rlike(STRICT_PART_PATTERN) \
        & g1.isNotNull() & g2.isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)), F.struct(g1.alias("goals1"), g2.alias("goals2")))


def strict_week(matchweek: Column) -> Column:
    """The integer after the last space of the trimmed matchweek, else null."""
    trimmed = F.trim(matchweek)
    tail = F.substring_index(trimmed, " ", -1)
    return F.when(F.instr(trimmed, " ") > 0,
                  F.when(tail.rlike(r"^[0-9]+$"), tail.try_cast("bigint")))


def offside_name(name: Column) -> Column:
    """Team name as the offsides chart spells it: every '&' becomes 'and'."""
    return F.replace(name, F.lit("&"), F.lit("and"))


def club_spelling(name: Column) -> Column:
    """A club name with 'and' for '&', single spaces and trimmed ends."""
    return F.trim(F.regexp_replace(offside_name(name), r"\s+", " "))


def result_letter(goals_for: Column, goals_against: Column) -> Column:
    return F.when(goals_for > goals_against, "W").when(goals_for < goals_against, "L").otherwise("D")


def result_points(goals_for: Column, goals_against: Column) -> Column:
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).otherwise(0)
