"""Golden pipeline: six hand-made matches from landing documents to the four reports.

All names and values are made up for the test. Expected results were worked
out by hand from the report rules.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchline.functions import json_text as J
from pitchline.plans import landing as L


def _record(week, t1, t2, line, off1, off2, s1, s2):
    return {"matchweek": f"Matchweek {week}", "team1_name": t1, "team2_name": t2,
            "team1_startings": s1, "team2_startings": s2,
            "team1_stat": {"offsides": off1}, "team2_stat": {"offsides": off2},
            "event": [line, "Kick off."]}


AE, B, C, D = "Ash & Elm", "Birch", "Cedar", "Dune"
DOCS = {
    "feed_01.json": [
        ("10", _record(10, AE, B, "Match ends, Ash and Elm 3, Birch 2.", 1, 1, ["a1", "a3"], ["b1", "b2"])),
        ("2", _record(2, B, AE, "Match ends, Birch 9, Ash and Elm 9.", 9, 9, ["x1"], ["x2"])),
        ("1", _record(1, AE, B, "Match ends, Ash and Elm 2, Birch 1.", 1, 2, ["a1", "a2"], ["b1", "b2"])),
    ],
    "feed_02.json": [
        ("2", _record(2, B, AE, "Match ends, Birch 0, Ash and Elm 1.", 3, 0, ["b1", "b2"], ["a1", "a3"])),
        ("3", _record(3, AE, B, "Match ends, Ash and Elm 0, Birch 3.", 2, 1, ["a1", "a2"], ["b1", "b3"])),
        ("4", _record(4, B, AE, "Match ends, Birch 2, Ash and Elm 4.", None, 4, None, ["a1", "a2"])),
        ("5", _record(1, C, D, "Match ends, Cedar 0, Dune 1.", None, 5, [], ["d1", "d2", "d3", "d4", "d5"])),
    ],
    "other.json": [
        ("99", _record(9, C, D, "Match ends, Cedar 7, Dune 7.", 7, 7, ["x3"], ["x4"])),
    ],
}


def landing_frame(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i, (name, members) in enumerate(DOCS.items()):
        body = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in members) + "}"
        rows.append((f"landing/{name}", name, "bucket", 100 + i, len(body.encode()), t0, t0, body))
    return spark.createDataFrame(rows, "file_path string, file_name string, bucket string, generation long, "
                                       "size_bytes long, created_at timestamp, updated_at timestamp, body string")


@pytest.fixture(scope="module")
def golden(spark):
    merged = L.consolidate_landing_documents(landing_frame(spark), "feed_").cache()
    staged = f"{tempfile.mkdtemp(prefix='pitchline-golden-')}/staged"
    assert L.stage_consolidated(merged, staged) == 6
    lines = spark.read.text(staged).cache()
    typed = lines.select(J.typed_match_record(F.col("value")).alias("r"))
    matches = typed.select(*[F.col(f"r.{c}").alias(c) for c in J.MATCH_FIELDS]).cache()
    return matches, merged, lines


def test_merge_keeps_six_records_in_key_order(golden):
    matches, merged, lines = golden
    got = {r.match_key: r.source_file for r in merged.collect()}
    assert sorted(got, key=int) == ["1", "2", "3", "4", "5", "10"]
    assert got["2"] == "landing/feed_02.json"
    staged_weeks = [json.loads(r.value)["matchweek"] for r in lines.collect()]
    assert staged_weeks == ["Matchweek 1", "Matchweek 2", "Matchweek 3", "Matchweek 4",
                            "Matchweek 1", "Matchweek 10"]


EXPECTED_WEEKLY = [
    (" Ash and Elm", 1, 2, None, None, 2, 10, 0.2, 2.0),
    (" Ash and Elm", 2, 1, 2, -1, 3, 10, 0.3, 1.5),
    (" Ash and Elm", 3, 0, 1, -1, 3, 10, 0.3, 1.0),
    (" Ash and Elm", 4, 4, 0, 4, 7, 10, 0.7, 1.75),
    (" Ash and Elm", 10, 3, 4, -1, 10, 10, 1.0, 2.0),
    (" Birch", 1, 1, None, None, 1, 8, 0.13, 1.0),
    (" Birch", 2, 0, 1, -1, 1, 8, 0.13, 0.5),
    (" Birch", 3, 3, 0, 3, 4, 8, 0.5, 4 / 3),
    (" Birch", 4, 2, 3, -1, 6, 8, 0.75, 1.5),
    (" Birch", 10, 2, 2, 0, 8, 8, 1.0, 1.75),
    (" Cedar", 1, 0, None, None, 0, 0, None, 0.0),
    (" Dune", 1, 1, None, None, 1, 1, 1.0, 1.0),
]


def test_other_prefix_is_ignored_and_retired_files_are_consumed_ones(spark):
    land = landing_frame(spark)
    retired = {r.file_path for r in L.retire_consumed_files(land, "feed_").collect()}
    assert retired == {"landing/feed_01.json", "landing/feed_02.json"}


def _one_match(spark, line, week="Matchweek 1"):
    # a made-up match row with only the fields the score reading uses
    return spark.createDataFrame([([line], week)], "event array<string>, matchweek string")


def test_feed_reading_edge_cases(spark):
    from pitchline.operators.matches import feed_parts
    rows = feed_parts(_one_match(spark, "Match ends, Ash 12, Birch 10.")).collect()
    assert [(r.team_name, r.goals) for r in rows] == [(" Ash", 2), (" Birch", 0)]
    rows = feed_parts(_one_match(spark, "Match ends, Ash 12, Birch 10."), clean=True).collect()
    assert [(r.team_name, r.goals) for r in rows] == [("Ash", 12), ("Birch", 10)]
    rows = feed_parts(_one_match(spark, "Match ends, Fir 04 2, Birch 1.")).collect()
    assert [(r.team_name, r.goals) for r in rows] == [(" Fir", 2), (" Birch", 1)]
    rows = feed_parts(_one_match(spark, "Match ends, Fir 04 2, Birch 1."), clean=True).collect()
    assert [r.team_name for r in rows] == ["Fir 04", "Birch"]
    assert feed_parts(_one_match(spark, "Match ends, St. Oak 1, Birch 0.")).count() == 0
    assert feed_parts(_one_match(spark, "Abandoned")).count() == 0


def test_strict_reading_raises_on_unreadable_rows(spark):
    from pitchline.operators.matches import feed_parts
    with pytest.raises(Exception):
        feed_parts(_one_match(spark, "Match postponed."), strict=True).collect()
