"""Decoding large documents: few of them are in a Python process at a time."""

from __future__ import annotations

import re

import pytest

from pitchline.functions import json_text as J
from pitchline.plans import daily_load, landing, refresh, staging, uploads
from pitchline.streaming import landing as landing_streams


def python_steps(df) -> set[str]:
    return set(re.findall(r"\w+EvalPython|MapIn\w+", df._jdf.queryExecution().executedPlan().toString()))


@pytest.fixture
def documents(spark):
    return spark.sql("""SELECT 'in/feed_1.json' AS file_path, 'feed_1.json' AS file_name, 1L AS generation, now() AS created_at,
                        now() AS updated_at, 20L AS size_bytes, concat('{"', id, '": {"event": []}}') AS body FROM range(3)""")


@pytest.fixture
def lines(documents):
    return documents.selectExpr("'matches.json' AS file_name", "generation AS line_no", "body AS line")


@pytest.fixture
def kept_steps(documents, monkeypatch):
    """The Python steps of every table that a job keeps for reuse."""
    steps, frame = [], type(documents)
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: (steps.append(python_steps(df)), persist(df, *level))[1])
    return steps


def test_ingest_stream_decodes_few_documents_at_a_time(documents, kept_steps, scratch_dir):
    landing_streams.IngestBatch(scratch_dir)(documents, 0)
    assert kept_steps[0] == {"BatchEvalPython"}


def test_landing_documents_are_decoded_few_at_a_time(documents):
    assert python_steps(landing.decode_landing_documents(documents)) == {"BatchEvalPython"}


def test_duplicate_keys_are_found_in_few_documents_at_a_time(documents):
    assert python_steps(landing.duplicate_key_report(documents)) == {"BatchEvalPython"}


def test_record_history_decodes_few_documents_at_a_time(documents):
    assert python_steps(documents.select(J.keyed_records("body"))) == {"BatchEvalPython"}


def test_offside_restatements_decode_few_documents_at_a_time(documents):
    assert python_steps(uploads.offside_total_restatements(documents)) == {"BatchEvalPython"}


def test_upsert_stream_decodes_few_documents_at_a_time(documents):
    assert python_steps(landing_streams.upload_writes(documents)) == {"BatchEvalPython"}
    assert python_steps(landing_streams.undecodable_uploads(documents)) == {"BatchEvalPython"}


def test_refresh_decodes_few_documents_at_a_time(spark, documents, kept_steps, scratch_dir):
    taken = spark.createDataFrame([("in/feed_1.json", 1, 1)], refresh.TAKEN)
    refresh._load_batch(documents, taken, 1, f"{scratch_dir}/matches", f"{scratch_dir}/staging")
    assert kept_steps[0] == {"BatchEvalPython"}


def test_staged_lines_are_loaded_few_at_a_time(lines):
    assert python_steps(staging.load_staged_records(lines)) == {"BatchEvalPython"}


def test_field_kinds_are_read_from_few_lines_at_a_time(lines):
    assert python_steps(lines.select(J.field_kinds("line"))) == {"BatchEvalPython"}


def test_daily_load_decodes_few_documents_at_a_time(spark, documents, kept_steps, scratch_dir):
    assert daily_load.load_new_days(spark, documents, scratch_dir) == 1
    assert kept_steps[0] == {"BatchEvalPython"}


def test_duplicate_records_are_found_in_few_lines_at_a_time(lines):
    assert python_steps(staging.duplicate_staged_records(lines)) == {"BatchEvalPython"}


def test_upsert_by_arrival_decodes_few_documents_at_a_time(documents):
    assert python_steps(landing.upsert_matches_by_arrival(documents)) == {"BatchEvalPython"}
