"""Lifecycle: create then append, retried loads, folder-based landing streams.

Documents written here are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from pyspark.sql import functions as F

from conftest import data_root, rows_of
from pitchline.plans import staging as S
from pitchline.streaming import landing as SL
from pitchline.streaming.common import run_available_now


def test_staged_tables_create_append_and_retry(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_root()}/sf0.01/staged_lines.parquet")
    root = f"{scratch_dir}/tables"
    first = {r.table_name: r.total_rows for r in S.write_staged_tables(lines, root).collect()}
    again = {r.table_name: r.total_rows for r in S.write_staged_tables(lines, root).collect()}
    assert first == again and sum(first.values()) == S.load_staged_records(lines).count()
    renamed = lines.withColumn("file_name", F.concat(F.lit("more_"), F.col("file_name")))
    grown = {r.table_name: r.total_rows for r in S.write_staged_tables(renamed, root).collect()}
    assert sum(grown.values()) == 2 * sum(first.values())


def test_staged_files_read_in_blocks_keep_their_line_numbers(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/staged")
    files = {"a.json": [f"line {i}" * (i % 7) for i in range(3_000)], "b.json": ["", "one\r", ""], "c.json": []}
    for name, lines in files.items():
        with open(f"{scratch_dir}/staged/{name}", "w", newline="") as out:
            out.write("".join(f"{line}\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = S.read_staged_folder(spark, f"{scratch_dir}/staged")
        assert rows_of(read) == sorted(((name, i, line) for name, lines in files.items()
                                        for i, line in enumerate(lines, 1)), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _doc(keys):
    return json.dumps({str(k): {"matchweek": "Matchweek 1", "team1_name": f"A{k}", "team2_name": f"B{k}",
                                "event": [f"Match ends, A{k} 1, B{k} 0."]} for k in keys})


def test_landing_folder_stream_loads_once_and_archives_consumed_files(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    archive = f"{scratch_dir}/archive"
    os.makedirs(landing)
    for i, keys in enumerate([[1, 2], [2, 3], [4]]):
        with open(f"{landing}/feed_{i:02d}.json", "w") as f:
            f.write(_doc(keys))
    with open(f"{landing}/other.json", "w") as f:
        f.write(_doc([9]))
    root = f"{scratch_dir}/ingest"
    uploads = spark.readStream.option("maxFilesPerTrigger", 1).option("pathGlobFilter", "feed_*") \
        .option("cleanSource", "archive").option("sourceArchiveDir", archive) \
        .text(landing, wholetext=True)
    docs = uploads.select(F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_name").alias("file_name"),
                          F.unix_micros("_metadata.file_modification_time").alias("generation"),
                          F.col("value").alias("body"))
    run_available_now(SL.ingest_landing_stream(docs, root))
    loaded = spark.read.parquet(f"{root}/matches")
    # one micro-batch per file: key 2 arrives in two batches and is loaded by each
    assert sorted(r.team1_name for r in loaded.collect()) == ["A1", "A2", "A2", "A3", "A4"]
    archived = [f for _, _, fs in os.walk(archive) for f in fs if f.startswith("feed_")]
    assert archived and set(archived) <= {"feed_00.json", "feed_01.json", "feed_02.json"}
    assert os.path.exists(f"{landing}/other.json")
    run_available_now(SL.ingest_landing_stream(docs, root))
    assert spark.read.parquet(f"{root}/matches").count() == 5


def test_keyed_merge_is_idempotent_and_never_deletes(spark, scratch_dir):
    from pitchline.plans import landing as L
    from conftest import rows_of
    land = spark.read.parquet(f"{data_root()}/odd/landing_files.parquet")
    early = land.where(F.col("file_name") < "feed_l00000_2018_mw10")
    first = rows_of(L.merge_uploads_into_table(spark, early, f"{scratch_dir}/keyed"))
    full = rows_of(L.merge_uploads_into_table(spark, land, f"{scratch_dir}/keyed"))
    again = rows_of(L.merge_uploads_into_table(spark, land, f"{scratch_dir}/keyed"))
    assert full == again == rows_of(L.upsert_matches_by_arrival(land))
    assert {r[0] for r in first} <= {r[0] for r in full}


def test_keyed_merge_repeats_after_an_interruption(spark, scratch_dir, monkeypatch):
    """A merge that wrote its table but not its list of uploads is repeated by the next one."""
    from pyspark.sql import DataFrameWriter
    from conftest import rows_of
    from pitchline.plans import landing as L
    land = spark.read.parquet(f"{data_root()}/odd/landing_files.parquet")
    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **kwargs):
        if path.endswith("/uploads"):
            raise OSError("made-up interruption")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(OSError):
            L.merge_uploads_into_table(spark, land, f"{scratch_dir}/keyed")
    assert rows_of(L.merge_uploads_into_table(spark, land, f"{scratch_dir}/keyed")) == rows_of(L.upsert_matches_by_arrival(land))


def test_ingest_stream_records_what_it_cannot_load(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/ingest"
    os.makedirs(landing)
    with open(f"{landing}/other.json", "w") as f:
        f.write(_doc([9]))
    uploads = SL.landing_directory_stream(spark, landing, "")
    run_available_now(SL.ingest_landing_stream(uploads, root))
    assert SL.ingested_matches(spark, root).count() == 0
    # a truncated document, and one with a bad key and an extra field, made up for the test
    with open(f"{landing}/feed_a.json", "w") as f:
        f.write(_doc([1])[:-5])
    with open(f"{landing}/feed_b.json", "w") as f:
        f.write('{"x": {}, "2": {"team1_name": "A2", "referee": "R"}}')
    run_available_now(SL.ingest_landing_stream(uploads, root))
    assert [r.team1_name for r in SL.ingested_matches(spark, root).collect()] == ["A2"]
    assert [r.other_fields for r in spark.read.parquet(f"{root}/matches").collect()] == [{"referee": '"R"'}]
    bad = {(os.path.basename(r.file_path), r.match_key, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert bad == {("feed_a.json", None, "not_a_json_object"), ("feed_b.json", "x", "invalid_key")}


def test_schema_inference_on_made_up_lines(spark):
    # made-up staged lines: a field that is always null, mixed numbers, nested arrays
    lines = spark.createDataFrame([
        ("a.json", 1, '{"x": null, "n": 1, "m": [[1, 2]], "s": {"p": 1.5}}'),
        ("a.json", 2, '{"x": null, "n": 2.5, "m": [[3]], "s": {"p": 2}}'),
        ("a.json", 3, '{"x": null, "n": 3} trailing'),
        ("b.csv", 1, '{"x": 1}'),
    ], "file_name string, line_no long, line string")
    got = {r.field_path: (r.kinds, r.present, r.inferred_type) for r in S.infer_staged_schema(lines).collect()}
    assert got == {"x": ([], 0, "string"), "n": (["fraction", "integer"], 2, "double"),
                   "m": (["array"], 2, "array<array<bigint>>"), "s": (["object"], 2, "struct"),
                   "s.p": (["fraction", "integer"], 2, "double")}


@pytest.fixture
def refresh_run(spark, scratch_dir):
    """Put made-up documents into a landing folder, run the refresh job, and list what was loaded and set aside."""
    from pitchline.plans import refresh
    from pitchline.sources.landing import read_landing_folder
    os.makedirs(f"{scratch_dir}/landing")

    class Run:
        def put(self, name, text):
            with open(f"{scratch_dir}/landing/{name}", "w") as f:
                f.write(text)

        def __call__(self):
            return refresh.refresh_match_reports(spark, read_landing_folder(spark, f"{scratch_dir}/landing", "feed_"),
                                                 f"{scratch_dir}/mt", f"{scratch_dir}/rep", f"{scratch_dir}/stg")

        def loaded(self):
            return sorted((r.team1_name, r.batch_id) for r in spark.read.parquet(f"{scratch_dir}/mt").collect())

        def set_aside(self):
            return sorted((os.path.basename(r.file_path), r.batch_id) for r in spark.read.parquet(f"{scratch_dir}/stg/quarantine").collect())
    return Run()


@pytest.mark.parametrize("new_session", [False, True])
@pytest.mark.parametrize("stopped_at", ["quarantine_decoded", "consolidate_decoded"])
def test_refresh_loads_each_match_once(spark, refresh_run, monkeypatch, stopped_at, new_session):
    """A run after an interruption finishes that batch and then takes what has arrived since."""
    from pitchline.plans import refresh

    def lost(*_):
        raise OSError("made-up interruption")

    refresh_run.put("feed_a.json", _doc([1, 2]))
    with monkeypatch.context() as patch:
        patch.setattr(refresh.L, stopped_at, lost)
        with pytest.raises(OSError):
            refresh_run()
    refresh_run.put("feed_b.json", _doc([3]))
    if new_session:
        spark.catalog.clearCache()
    for _ in range(2):
        refresh_run()
        assert refresh_run.loaded() == [("A1", 1), ("A2", 1), ("A3", 2)]


def test_refresh_completes_a_partly_appended_batch(spark, refresh_run, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter
    write = DataFrameWriter.parquet

    def halfway(self, path, *args, **kwargs):
        if path.endswith("/mt"):
            self._df.where("match_key = '2'").write.mode("append").parquet(f"{path}/")
            raise OSError("made-up interruption")
        write(self, path, *args, **kwargs)

    refresh_run.put("feed_a.json", _doc([1, 2, 3]))
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", halfway)
        with pytest.raises(OSError):
            refresh_run()
    assert refresh_run.loaded() == [("A2", 1)]
    refresh_run()
    assert refresh_run.loaded() == [("A1", 1), ("A2", 1), ("A3", 1)]
