"""Streaming ingestion: landing uploads and staged files as they arrive.

* ``stream_upsert_match_keys``   - keyed table of the latest upload of each match key
* ``stream_load_staged_records`` - staged JSON Lines into per-file tables, exactly once
* ``ingest_landing_stream``      - consolidate and load every micro-batch of uploads
* ``ingest_ledger``              - what became of each upload the stream has met

Uploads are rows of the landing inventory (``file_path``, ``generation``,
``created_at``, ``body`` ...); :func:`landing_directory_stream` gives the same
shape for a real landing folder, with ``cleanSource`` archiving consumed files.
With ``reports_root`` the ingest stream also rebuilds the four reports after
each micro-batch, which is the arrival-triggered form of the refresh job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.functions import json_text as J
from pitchline.plans import landing as L
from pitchline.plans import reports as R
from pitchline.plans import staging as S
from pitchline.session import path_exists, scratch_path
from pitchline.sources.landing import stream_landing_folder
from pitchline.sources.tables import table_path
from pitchline.streaming.common import (latest_view, run_available_now, table_stream,
                                        update_changelog)


def landing_directory_stream(spark: SparkSession, folder: str, prefix: str = L.DEFAULT_PREFIX,
                             archive_dir: str | None = None) -> DataFrame:
    """New documents of a landing folder as uploads (see :mod:`pitchline.sources.landing`)."""
    return stream_landing_folder(spark, folder, prefix, archive_dir)


# ---------------------------------------------------------- keyed upsert stream

def upload_writes(uploads: DataFrame, prefix: str = L.DEFAULT_PREFIX) -> DataFrame:
    """Valid-key members of decodable uploads whose name has the prefix."""
    decoded = (uploads.where(F.col("file_name").startswith(prefix))
               .select("file_path", "generation", "created_at",
                       J.object_members(F.col("body")).alias("members"))
               .where(F.col("members").isNotNull()))
    return (decoded.select("file_path", "generation", "created_at", F.inline("members"))
            .where(J.valid_match_key(F.col("key"))))


def undecodable_uploads(uploads: DataFrame, prefix: str = L.DEFAULT_PREFIX) -> DataFrame:
    return (uploads.where(F.col("file_name").startswith(prefix))
            .where(~J.is_json_object(F.col("body")))
            .select("file_path", "generation", "created_at",
                    F.lit("not_a_json_object").alias("reason")))


def latest_by_key(writes: DataFrame) -> DataFrame:
    order = F.struct("created_at", "generation", "position")
    return writes.groupBy(F.col("key").alias("match_key")).agg(
        F.max_by(F.struct(F.col("value").alias("record"), F.col("file_path").alias("source_path")),
                 order).alias("w")).select("match_key", "w.record", "w.source_path")


def stream_upsert_match_keys(uploads: DataFrame, root: str, prefix: str = L.DEFAULT_PREFIX):
    """Two writers: the keyed changelog and the quarantine of undecodable uploads."""
    keyed = update_changelog(latest_by_key(upload_writes(uploads, prefix)),
                             f"{root}/keyed", f"{root}/checkpoint/keyed")
    quarantine = (undecodable_uploads(uploads, prefix).writeStream.format("parquet")
                  .option("path", f"{root}/quarantine")
                  .option("checkpointLocation", f"{root}/checkpoint/quarantine"))
    return keyed, quarantine


def stream_upsert_match_keys_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "upsert-match-keys")
    for writer in stream_upsert_match_keys(table_stream(spark, table_path(data_dir, "landing_files")), root):
        run_available_now(writer)
    return latest_view(spark, f"{root}/keyed", ["match_key"])


# --------------------------------------------------------- staged loading stream

LOADED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    *J.MATCH_RECORD_TYPE.fields,
    T.StructField("other_fields", T.MapType(T.StringType(), T.StringType())),
    T.StructField("table_name", T.StringType()),
])


def stream_load_staged_records(lines: DataFrame, tables_root: str, quarantine_root: str,
                               checkpoint_root: str):
    """Two writers: records into ``tables_root/table_name=<t>`` and unparseable lines.

    File sinks commit each micro-batch in their metadata log, so every staged
    line is written exactly once across restarts and retries.
    """
    parsed = S.parse_staged(lines)
    good = parsed.where(F.col("r.is_object")).select(
        "file_name", "line_no", *[F.col(f"r.{c}").alias(c) for c in J.MATCH_FIELDS],
        F.col("r.other_fields").alias("other_fields"), "table_name")
    bad = parsed.where(~F.col("r.is_object")).select(
        "table_name", "file_name", "line_no", "line", F.lit("not_a_json_object").alias("reason"))
    records = (good.writeStream.format("parquet").partitionBy("table_name")
               .option("path", tables_root).option("checkpointLocation", f"{checkpoint_root}/tables"))
    quarantine = (bad.writeStream.format("parquet").option("path", quarantine_root)
                  .option("checkpointLocation", f"{checkpoint_root}/quarantine"))
    return records, quarantine


def loaded_tables(spark: SparkSession, tables_root: str) -> DataFrame:
    """Everything the staged-loading stream committed, as the loaded-record columns."""
    rows = spark.read.schema(LOADED_SCHEMA).parquet(tables_root)
    return rows.select(*S.LOADED_COLUMNS)


def stream_load_staged_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-staged")
    lines = table_stream(spark, table_path(data_dir, "staged_lines"))
    for writer in stream_load_staged_records(lines, f"{root}/tables", f"{root}/quarantine",
                                             f"{root}/checkpoint"):
        run_available_now(writer)
    return loaded_tables(spark, f"{root}/tables")


# ------------------------------------------------------------- ingest stream

class IngestBatch:
    """Consolidate, stage and load one micro-batch of uploads, and account for each of them.

    Each output goes to its own folder ``<root>/<table>/batch_id=<n>``, which a
    retry of the batch replaces: ``staged`` lines, ``matches``, ``quarantine``
    (documents and keys that can't be loaded, with the reason), ``archive``
    (loaded documents, only when asked for) and, last, the ``ledger`` with one
    row for each upload.
    """

    def __init__(self, root: str, prefix: str = L.DEFAULT_PREFIX, reports_root: str | None = None, archive: bool = False):
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.reports_root = reports_root
        self.archive = archive

    def __call__(self, uploads: DataFrame, batch_id: int) -> None:
        selected = F.col("file_name").startswith(self.prefix)
        decoded = uploads.select("file_path", "generation", selected.alias("selected"),
                                 J.object_members(F.when(selected, F.col("body"))).alias("members")).persist()
        try:
            self._load(decoded, uploads, batch_id)
        finally:
            decoded.unpersist()

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch_id={batch_id}")

    def _load(self, decoded: DataFrame, uploads: DataFrame, batch_id: int) -> None:
        spark = uploads.sparkSession
        feed = decoded.where("selected")
        # only a path's newest version is loaded; the ledger lists the older ones too
        newest = feed.groupBy("file_path").agg(F.max("generation").alias("generation"))
        live = feed.join(newest, ["file_path", "generation"], "left_semi")
        self._write(L.quarantine_decoded(feed), "quarantine", batch_id)
        staged = f"{self.root}/staged/batch_id={batch_id}"
        if L.stage_consolidated(L.consolidate_decoded(live), staged):
            lines = spark.read.text(staged).select(F.col("value").alias("line"))
            rows = lines.select(J.typed_match_record(F.col("line")).alias("r")).where(F.col("r.is_object"))
            self._write(rows.select(*[F.col(f"r.{c}").alias(c) for c in J.MATCH_FIELDS], F.col("r.other_fields").alias("other_fields")),
                        "matches", batch_id)
            if self.reports_root:
                # every arrival refreshes the reports over all matches loaded so far
                for name, report in R.build_reports(spark.read.parquet(f"{self.root}/matches")).items():
                    R.save_report(report, f"{self.reports_root}/{name}")
        if self.archive:
            self._write(uploads.join(feed.where(F.col("members").isNotNull()).select("file_path", "generation"),
                                     ["file_path", "generation"], "left_semi"), "archive", batch_id)
        self._write(upload_outcomes(decoded), "ledger", batch_id)


def upload_outcomes(decoded: DataFrame) -> DataFrame:
    """Outcome of each upload (file_path, generation, selected, members), with its numbers of valid and bad keys."""
    outcome = F.when(~F.col("selected"), "ignored").when(F.col("members").isNull(), "quarantined").otherwise("loaded")
    names = F.array_distinct(F.coalesce("members.key", F.array().cast("array<string>")))
    valid = F.size(F.filter(names, J.valid_match_key)).cast("long")
    return decoded.select("generation", "file_path", outcome.alias("outcome"), valid.alias("valid_keys"),
                          (F.size(names) - valid).alias("bad_keys"))


def ingest_landing_stream(uploads: DataFrame, root: str, prefix: str = L.DEFAULT_PREFIX,
                          reports_root: str | None = None, archive: bool = False):
    """Writer that consolidates and loads each micro-batch (and refreshes reports or archives documents if asked)."""
    return (uploads.writeStream.foreachBatch(IngestBatch(root, prefix, reports_root, archive))
                   .option("checkpointLocation", f"{root}/checkpoint"))


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for each upload that an ingest stream has met."""
    kinds = "generation long, file_path string, outcome string, valid_keys long, bad_keys long"
    if not path_exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], kinds)
    return spark.read.schema(kinds).parquet(f"{root}/ledger").select("generation", "file_path", "outcome", "valid_keys", "bad_keys")


def ingested_matches(spark: SparkSession, root: str) -> DataFrame:
    """The match rows an ingest stream has loaded so far, none if no document was selected."""
    if not path_exists(spark, f"{root}/matches"):
        return spark.createDataFrame([], T.StructType([*J.MATCH_RECORD_TYPE.fields, T.StructField("batch_id", T.IntegerType())]))
    return spark.read.parquet(f"{root}/matches").select(*J.MATCH_FIELDS, "batch_id")


def ingest_landing_stream_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing inventory as a stream; return the loaded match rows."""
    root = scratch_path(spark, "ingest-landing")
    uploads = table_stream(spark, table_path(data_dir, "landing_files"))
    run_available_now(ingest_landing_stream(uploads, root))
    return ingested_matches(spark, root)


def landing_ingest_ledger_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing inventory as a stream; return what became of each upload."""
    root = scratch_path(spark, "ingest-ledger")
    run_available_now(ingest_landing_stream(table_stream(spark, table_path(data_dir, "landing_files")), root))
    return ingest_ledger(spark, root)
