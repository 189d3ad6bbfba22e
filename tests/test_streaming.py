"""Streams split into many micro-batches, stopped and restarted, equal the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from conftest import data_root, rows_of
from pitchline.streaming import arrivals as A
from pitchline.streaming import matches as SM
from pitchline.streaming.common import latest_view, run_available_now, table_stream


def split_table(src: str, out_dir: str, parts: int, order: str | None = None) -> list[str]:
    """Write a table as ``parts`` files (optionally in delivery order); returns the file paths."""
    t = pq.read_table(src)
    if order:
        t = t.sort_by(order)
    step = max(1, -(-t.num_rows // parts))
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_notifications_stream_in_small_batches_equals_batch(spark, scratch_dir, folder):
    src = f"{data_root()}/{folder}/arrival_events.parquet"
    split_table(src, f"{scratch_dir}/in", 5, order="delivered_at")
    events = table_stream(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
    run_available_now(A.notifications_stream(events, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    streamed = A.notifications_view(spark, f"{scratch_dir}/out")
    batch = A.notifications(spark.read.parquet(src))
    assert rows_of(A.audit_arrivals(streamed)) == rows_of(A.audit_arrivals(batch))
    assert rows_of(A.hourly_counts(streamed)) == rows_of(A.hourly_counts(batch))
    assert rows_of(A.object_state(streamed)) == rows_of(A.object_state(batch))
    assert rows_of(A.activity_sessions(streamed)) == rows_of(A.activity_sessions(batch))


def test_restart_resumes_without_loss_or_repeats(spark, scratch_dir):
    src = f"{data_root()}/sf0.01/match_stats.parquet"
    t = pq.read_table(src)
    half = t.num_rows // 2
    os.makedirs(f"{scratch_dir}/in")
    pq.write_table(t.slice(0, half), f"{scratch_dir}/in/a.parquet")
    rows = table_stream(spark, f"{scratch_dir}/in")
    run_available_now(SM.live_starter_counts_stream(rows, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    pq.write_table(t.slice(half), f"{scratch_dir}/in/b.parquet")
    rows = table_stream(spark, f"{scratch_dir}/in")
    run_available_now(SM.live_starter_counts_stream(rows, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = rows_of(latest_view(spark, f"{scratch_dir}/out", ["starters"]))
    want = rows_of(SM.starter_counts(spark.read.parquet(src)))
    assert got == want


def test_compacted_changelog_reads_the_same(spark, scratch_dir):
    from pitchline.streaming.common import compact_changelog
    src = f"{data_root()}/odd/arrival_events.parquet"
    split_table(src, f"{scratch_dir}/in", 4, order="delivered_at")
    events = table_stream(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
    writer = A.notifications_stream(events, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    run_available_now(writer.option("maxFilesPerTrigger", 1))
    before = rows_of(A.notifications_view(spark, f"{scratch_dir}/out"))
    assert compact_changelog(spark, f"{scratch_dir}/out", ["event_id"]) is not None
    assert rows_of(A.notifications_view(spark, f"{scratch_dir}/out")) == before


def test_sessions_equal_one_ordered_pass(spark):
    import datetime as dt
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    # made-up notifications: one busy object with bursts crossing slot edges
    base = dt.datetime(2024, 1, 1)
    gaps = [0, 3, 9, 10, 11, 2, 25, 1, 1, 9, 9, 9, 30, 0, 0, 12, 8, 8, 8, 8]
    rows, t = [], base
    for i, g in enumerate(gaps * 5):
        t = t + dt.timedelta(minutes=g, seconds=i % 2)
        rows.append(("busy", f"e{i}", t))
    rows += [("quiet", "q1", base), ("quiet", "q2", base + dt.timedelta(hours=5))]
    notes = spark.createDataFrame(rows, "object_name string, event_id string, updated timestamp")
    w = Window.partitionBy("object_name").orderBy("updated", "event_id")
    ts = F.unix_micros("updated")
    plain = (notes.withColumn("new", F.when(ts - F.lag(ts).over(w) <= 600_000_000, 0).otherwise(1))
             .withColumn("s", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("object_name", "s").agg(F.min("updated").alias("a"),
                                              (F.max("updated") + F.expr("INTERVAL 10 MINUTES")).alias("b"),
                                              F.count_distinct("event_id").alias("n")).drop("s"))
    want = rows_of(plain)
    assert rows_of(A.activity_sessions(notes)) == want


def test_windowed_hourly_stream_equals_view_when_redeliveries_repeat(spark, scratch_dir):
    from pyspark.sql import functions as F
    src = f"{data_root()}/sf0.01/arrival_events.parquet"
    events = spark.read.parquet(src)
    # this feed's redeliveries carry equal values, the case the windowed stream assumes
    spread = events.groupBy("event_id").agg(F.count_distinct("updated", "event_type", "size_bytes").alias("v"))
    assert spread.where("v > 1").count() == 0
    split_table(src, f"{scratch_dir}/in", 3, order="delivered_at")
    stream = table_stream(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
    run_available_now(A.hourly_counts_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    from pitchline.streaming.common import latest_view
    got = rows_of(latest_view(spark, f"{scratch_dir}/out", ["hour_start", "event_type"]))
    assert got == rows_of(A.hourly_counts(A.notifications(events)))
