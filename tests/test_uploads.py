"""Record history and ordered blocks against row-by-row replays. Uploads written here are made up for the test."""

from __future__ import annotations

import datetime
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of
from pitchline.operators.blocks import following_minimum, in_blocks
from pitchline.plans import daily_load as D
from pitchline.plans import uploads as U
from pitchline.streaming import landing as SL
from pitchline.streaming.common import run_available_now, table_stream
from test_landing_bruteforce import Obj, canon, parse, plain, table, valid


@pytest.fixture
def several_blocks(spark):
    """Keep small ranges apart, so that a few hundred rows make several blocks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def replayed(landing):
    """Each key's versions from its uploads in order."""
    versions = defaultdict(list)
    for r in sorted(landing, key=lambda r: (r["created_at"], r["generation"])):
        document = parse(r["body"]) if r["file_name"].startswith("feed_") else None
        for key, value in dict(document or []).items():
            if valid(key) and isinstance(value, Obj):
                fields, before = {k: canon(v) for k, v in plain(value).items()}, versions[key][-1][0] if versions[key] else None
                if fields != before:
                    changed = [] if before is None else sorted(k for k in {**fields, **before} if fields.get(k) != before.get(k))
                    versions[key].append((fields, canon(value), r["file_path"], r["created_at"], changed))
    out = []
    for key, own in versions.items():
        ends = [v[3] for v in own[1:]] + [None]
        out += [(key, i, record, path, start, end, tuple(changed))
                for i, ((_, record, path, start, changed), end) in enumerate(zip(own, ends, strict=True), 1)]
    return sorted(((*r[:4], r[4].replace(tzinfo=None), r[5] and r[5].replace(tzinfo=None), r[6]) for r in out), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_equals_a_replay(spark, folder, scratch_dir):
    history = U.match_record_history_from_dir(spark, f"{data_root()}/{folder}")
    found = rows_of(history)
    assert found == replayed(table(folder, "landing_files"))
    for _ in range(2):
        history.write.mode("overwrite").parquet(f"{scratch_dir}/history")
        assert rows_of(spark.read.parquet(f"{scratch_dir}/history")) == found


def restated(landing):
    """Totals added up again from all records at the end of every day."""
    def total(records):
        out = defaultdict(int)
        for r in map(plain, records.values()):
            for i in (1, 2):
                name, stat = r.get(f"team{i}_name"), r.get(f"team{i}_stat")
                value = stat.get("offsides") if isinstance(stat, dict) else None
                whole = (isinstance(value, int) and not isinstance(value, bool)) or (isinstance(value, str) and value.lstrip("-").isdigit())
                out[name and name.replace("&", "and")] += int(value) if whole else 0
        return out
    days, records, rows = defaultdict(list), {}, []
    for r in sorted(landing, key=lambda r: (r["created_at"], r["generation"])):
        if r["file_name"].startswith("feed_"):
            days[r["created_at"].date()] += [(k, v) for k, v in parse(r["body"]) or [] if valid(k) and isinstance(v, Obj)]
    for day, writes in sorted(days.items()):
        before, known = total(records), set(records)
        records.update(writes)
        after, new = total(records), total({k: v for k, v in records.items() if k not in known})
        rows += [(day, club, new[club], after[club] - before[club] - new[club], after[club]) for club in {*before, *after}
                 if new[club] or after[club] != before[club]]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_restatements_equal_recounted_totals(spark, folder):
    assert rows_of(U.offside_total_restatements_from_dir(spark, f"{data_root()}/{folder}")) == restated(table(folder, "landing_files"))


def test_restatements_of_corrected_and_renamed_clubs(spark):
    def match(club, other, offsides):
        return {"team1_name": club, "team2_name": other, "team1_stat": {"offsides": offsides}, "team2_stat": {"offsides": 1}}
    bodies = [{"1": match("Oak & Fir", "Elm", 3), "01": match("Elm", None, "2")}, {"1": match("Oak and Fir", "Elm", 5), "2": match("Elm", "Ash", 2.5)},
              {"1": match("Ash", "Elm", 5)}, {"1": 7, "x": match("Ash", "Elm", 9)}]
    landing = [{"file_name": "feed_x", "generation": i, "created_at": datetime.datetime(2024, 1, 1 + i), "body": json.dumps(b)}
               for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(landing, "file_name string, generation long, created_at timestamp, body string")
    found = rows_of(U.offside_total_restatements(frame))
    assert found == restated(landing)
    assert (datetime.date(2024, 1, 2), "Oak and Fir", 0, 2, 5) in found
    assert U.offside_total_restatements(frame.where("false")).count() == 0


def test_history_of_one_busy_key_spans_blocks(spark, several_blocks):
    draw, start = random.Random(3), datetime.datetime(2024, 1, 1)
    landing = [{"file_name": "feed_x", "file_path": f"landing/{i % 5}", "generation": i, "created_at": start + datetime.timedelta(hours=i // 2),
                "body": json.dumps({"7": {"a": draw.randint(0, 1), **({"b": None} if draw.random() < 0.3 else {})}, "8": {}, "x": {}, "9": 1})}
               for i in range(400)]
    frame = spark.createDataFrame(landing, "file_name string, file_path string, generation long, created_at timestamp, body string")
    assert rows_of(U.match_record_history(frame.repartition(5))) == replayed(landing)
    assert U.match_record_history(frame.where("false")).count() == 0


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_following_minimum_crosses_blocks(spark, keys, several_blocks):
    draw = random.Random(4)
    rows = [(draw.choice("aab"), i, draw.choice([None, draw.randint(0, 9999)])) for i in range(500)]
    frame = spark.createDataFrame(rows, "k string, i int, v int")
    assert in_blocks(frame, *keys, "i").select("block").distinct().count() > 3
    found = following_minimum(frame, keys, ["i"], "v", "least")
    want = [(k, i, v, min((w for x, j, w in rows if j > i and w is not None and (x == k or not keys)), default=None)) for k, i, v in rows]
    assert sorted(map(tuple, found.select("k", "i", "v", "least").collect()), key=repr) == sorted(want, key=repr)
    assert following_minimum(spark.createDataFrame([], "k string, i int, v int"), keys, ["i"], "v", "least").where(F.lit(True)).count() == 0


def loaded_by_day(landing):
    """Each day's winning record of every key, upload by upload."""
    newest, out = {}, {}
    for r in landing:
        if r["file_name"].startswith("feed_"):
            place = (r["created_at"].date(), r["file_path"])
            if place not in newest or r["generation"] > newest[place]["generation"]:
                newest[place] = r
    for (day, path), r in sorted(newest.items()):
        for key, value in parse(r["body"]) or []:
            if valid(key):
                out[day, key] = (day, key, path, canon(value))
    return sorted(out.values(), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_load_equals_a_replay(spark, folder):
    assert rows_of(D.incremental_match_load_from_dir(spark, f"{data_root()}/{folder}")) == loaded_by_day(table(folder, "landing_files"))


def test_daily_loads_survive_interruptions_and_late_uploads(spark, scratch_dir, monkeypatch):
    rows, inventory = table("sf0.01", "landing_files"), spark.read.parquet(f"{data_root()}/sf0.01/landing_files.parquet")
    days = sorted({r["created_at"].date() for r in rows})
    middle = days[len(days) // 2]
    before = inventory.where(F.to_date("created_at") < F.lit(middle))
    root = f"{scratch_dir}/daily"

    def lost(*_):
        raise OSError("made-up interruption")

    with monkeypatch.context() as patch:
        patch.setattr(D.L, "quarantine_decoded", lost)
        with pytest.raises(OSError):
            D.load_new_days(spark, before, root)
    assert D.daily_table(spark, root).count() == 0
    late = min(r["generation"] for r in rows if r["file_name"].startswith("feed_"))
    D.load_new_days(spark, before.where(F.col("generation") != late), root)
    early = [r for r in rows if r["created_at"].date() < middle]
    assert rows_of(D.daily_table(spark, root)) == loaded_by_day([r for r in early if r["generation"] != late])
    assert D.load_new_days(spark, before, root) == 1
    assert D.load_new_days(spark, before, root) == 0
    assert D.load_new_days(spark, inventory, root, archive=True) > 0
    assert rows_of(D.daily_table(spark, root)) == loaded_by_day(rows)
    newest = D.day_uploads(inventory).select("generation")
    broken = {r["file_path"] for r in inventory.join(newest, "generation").collect() if parse(r["body"]) is None}
    assert {r.file_path for r in D.daily_table(spark, root, "quarantine").where("match_key IS NULL").collect()} == broken != set()
    assert not spark.read.parquet(f"{root}/archive").where(~F.col("file_name").startswith("feed_")).count()


def ledger_of(landing):
    out = []
    for r in landing:
        selected, document = r["file_name"].startswith("feed_"), parse(r["body"])
        outcome = "ignored" if not selected else "quarantined" if document is None else "loaded"
        names = {k for k, _ in document} if outcome == "loaded" else set()
        good = sum(valid(k) for k in names)
        out.append((r["generation"], r["file_path"], outcome, good, len(names) - good))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ledger_accounts_for_every_upload(spark, folder):
    assert rows_of(SL.landing_ingest_ledger_from_dir(spark, f"{data_root()}/{folder}")) == ledger_of(table(folder, "landing_files"))


def test_ledger_is_the_same_however_the_stream_is_cut(spark, scratch_dir, monkeypatch):
    source = spark.read.parquet(f"{data_root()}/odd/landing_files.parquet").repartition(3)
    source.write.parquet(f"{scratch_dir}/uploads")
    root, outcomes = f"{scratch_dir}/ingest", SL.upload_outcomes

    def run():
        run_available_now(SL.ingest_landing_stream(table_stream(spark, f"{scratch_dir}/uploads", 1), root, archive=True))

    calls = []

    def fails_once(decoded):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("made-up interruption")
        return outcomes(decoded)

    monkeypatch.setattr(SL, "upload_outcomes", fails_once)
    with pytest.raises(Exception, match="made-up interruption"):
        run()
    run()
    assert rows_of(SL.ingest_ledger(spark, root)) == ledger_of(table("odd", "landing_files"))
    archived = {r.generation for r in spark.read.parquet(f"{root}/archive").collect()}
    assert archived == {r[0] for r in ledger_of(table("odd", "landing_files")) if r[2] == "loaded"}


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_following_minimum_reads_no_row_again_for_each_row(spark, keys):
    """A frame that is open to the end is read anew for every row."""
    found = following_minimum(spark.sql("SELECT id AS i, id % 2 AS k, id AS v FROM range(9)"), keys, ["i"], "v", "later")
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
