"""Landing and staging queries against brute-force Python over the same rows.

The odd tables carry truncated documents, repeated keys, rewritten paths and
files that are not feed documents; every query is recomputed row by row here.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_root, rows_of
from pitchline.plans import landing as L
from pitchline.plans import staging as S

FOLDERS = ["odd", "sf0.01"]


class Obj(list):
    pass


def parse(text):
    if text is None:
        return None
    try:
        v = json.loads(text.strip(), object_pairs_hook=Obj,
                       parse_constant=lambda t: (_ for _ in ()).throw(ValueError(t)))
    except ValueError:
        return None
    return v if isinstance(v, Obj) else None


def plain(v):
    if isinstance(v, Obj):
        return {k: plain(x) for k, x in v}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def canon(v):
    return json.dumps(plain(v), sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def table(folder, name):
    return pq.read_table(f"{data_root()}/{folder}/{name}.parquet").to_pylist()


def live_selected(folder, prefix="feed_"):
    best = {}
    for r in table(folder, "landing_files"):
        if r["file_path"] not in best or r["generation"] > best[r["file_path"]]["generation"]:
            best[r["file_path"]] = r
    return [r for r in best.values() if r["file_name"].startswith(prefix)]


def members(folder):
    out = []
    for r in live_selected(folder):
        doc = parse(r["body"])
        if doc is not None:
            for i, (k, v) in enumerate(doc):
                out.append((r["file_path"], i, k, canon(v)))
    return out


def valid(key):
    return re.fullmatch(r"[0-9]+", key) is not None


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode(spark, folder):
    got = rows_of(L.decode_landing_documents_from_dir(spark, f"{data_root()}/{folder}"))
    assert got == sorted(members(folder), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine(spark, folder):
    want = set()
    for r in live_selected(folder):
        doc = parse(r["body"])
        if doc is None:
            want.add((r["file_path"], None, "not_a_json_object"))
        else:
            want |= {(r["file_path"], k, "invalid_key") for k, _ in doc if not valid(k)}
    got = rows_of(L.quarantine_landing_files_from_dir(spark, f"{data_root()}/{folder}"))
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicates_and_consolidation(spark, folder):
    by_key = defaultdict(list)
    for path, pos, key, rec in members(folder):
        if valid(key):
            by_key[key].append((path, pos, rec))
    dups = {(k, len(v), len({p for p, _, _ in v}), max(p for p, _, _ in v), len({r for _, _, r in v}) > 1)
            for k, v in by_key.items() if len(v) > 1}
    data_dir = f"{data_root()}/{folder}"
    assert set(rows_of(L.duplicate_key_report_from_dir(spark, data_dir))) == dups
    winners = {(k, max(v)[0], max(v)[2]) for k, v in by_key.items()}
    got = rows_of(L.consolidate_landing_documents_from_dir(spark, data_dir))
    assert len(got) == len(winners) and set(got) == winners


@pytest.mark.parametrize("folder", FOLDERS)
def test_retire_and_discover(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    live = live_selected(folder)
    assert set(rows_of(L.retire_consumed_files_from_dir(spark, data_dir))) == \
        {(r["file_path"], r["generation"]) for r in live if parse(r["body"]) is not None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_by_arrival(spark, folder):
    writes = defaultdict(list)
    for r in table(folder, "landing_files"):
        if not r["file_name"].startswith("feed_"):
            continue
        doc = parse(r["body"])
        for i, (k, v) in enumerate(doc or []):
            if valid(k):
                writes[k].append(((r["created_at"], r["generation"], i), canon(v), r["file_path"], r["created_at"]))
    want = {(k, max(v)[1], max(v)[2], max(v)[3].replace(tzinfo=None), len(v)) for k, v in writes.items()}
    got = rows_of(L.upsert_matches_by_arrival_from_dir(spark, f"{data_root()}/{folder}"))
    assert len(got) == len(want) and set(got) == want


def staged(folder):
    return table(folder, "staged_lines")


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_staged_files(spark, folder):
    per = defaultdict(lambda: [0, 0])
    for r in staged(folder):
        per[r["file_name"]][0] += 1
        per[r["file_name"]][1] += parse(r["line"]) is not None
    want = {(f, f.split(".json")[0] if ".json" in f else None, n, k) for f, (n, k) in per.items()}
    assert set(rows_of(S.route_staged_files_from_dir(spark, f"{data_root()}/{folder}"))) == want


def records(folder):
    return [(r["file_name"], r["line_no"], parse(r["line"])) for r in staged(folder)
            if ".json" in r["file_name"] and parse(r["line"]) is not None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_staged_records_fields(spark, folder):
    def off(stat):
        if not isinstance(stat, dict):
            return None
        v = stat.get("offsides")
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        return int(v) if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) else None

    def s(v):
        return v if isinstance(v, str) else None
    want = set()
    for f, n, doc in records(folder):
        d = plain(doc)
        want.add((f.split(".json")[0], f, n, s(d.get("competition")), s(d.get("matchweek")),
                  s(d.get("team1_name")), off(d.get("team1_stat")), off(d.get("team2_stat"))))
    df = S.load_staged_records_from_dir(spark, f"{data_root()}/{folder}").select(
        "table_name", "file_name", "line_no", "competition", "matchweek", "team1_name",
        "team1_stat.offsides", "team2_stat.offsides")
    got = rows_of(df)
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_staged_records(spark, folder):
    groups = defaultdict(list)
    for f, n, doc in records(folder):
        groups[canon(doc)].append((f, n))
    want = {(min(v)[0], min(v)[1], len(v), len({x for x, _ in v})) for v in groups.values() if len(v) > 1}
    assert set(rows_of(S.duplicate_staged_records_from_dir(spark, f"{data_root()}/{folder}"))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift(spark, folder):
    fields = ["competition", "event", "matchweek", "team1_name", "team1_startings", "team1_stat",
              "team2_name", "team2_startings", "team2_stat"]
    extra, missing = defaultdict(int), defaultdict(int)
    for _, _, doc in records(folder):
        keys = {k for k, _ in doc}
        for k in keys - set(fields):
            extra[k] += 1
        for k in set(fields) - keys:
            missing[k] += 1
    want = {(k, "extra", n) for k, n in extra.items()} | {(k, "missing", n) for k, n in missing.items()}
    assert set(rows_of(S.schema_drift_report_from_dir(spark, f"{data_root()}/{folder}"))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_infer_presence_and_kinds(spark, folder):
    present, kinds = defaultdict(int), defaultdict(set)

    def walk(prefix, v):
        if v is None:
            present[prefix] += 0
            return
        present[prefix] += 1
        kind = ("boolean" if isinstance(v, bool) else "integer" if isinstance(v, int) else
                "fraction" if isinstance(v, float) else "string" if isinstance(v, str) else
                "object" if isinstance(v, dict) else "array")
        kinds[prefix].add(kind)
        if isinstance(v, dict):
            for k, x in v.items():
                walk(f"{prefix}.{k}", x)
    for _, _, doc in records(folder):
        for k, v in plain(doc).items():
            walk(k, v)
    got = {r.field_path: r for r in S.infer_staged_schema_from_dir(spark, f"{data_root()}/{folder}").collect()}
    assert set(got) == set(present)
    for p, r in got.items():
        assert r.present == present[p] and r.kinds == sorted(kinds[p])
    if "team1_stat.possession" in got:
        assert got["team1_stat.possession"].inferred_type == "double"
    assert all(r.inferred_type == "string" for r in got.values() if not r.kinds)
    assert got["event"].inferred_type == "array<string>"


def test_manifest_keeps_listed_versions_only(spark):
    from pyspark.sql import functions as F
    land = spark.read.parquet(f"{data_root()}/odd/landing_files.parquet")
    manifest = L.discover_landing_files(land).where(F.col("file_path").contains("mw0"))
    kept = L.from_manifest(land, manifest)
    assert {tuple(r) for r in kept.select("file_path", "generation").collect()} == \
        {tuple(r) for r in manifest.select("file_path", "generation").collect()}
