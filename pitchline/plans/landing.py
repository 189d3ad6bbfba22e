"""The landing area: keyed match documents waiting to be consolidated.

The landing inventory is a table of stored object versions (``file_path``,
``generation``, ``body``, ...). A path's live file is its greatest generation.
The jobs here list, decode, check and merge those documents:

* ``discover_landing_files``       - live files whose name starts with a prefix
* ``decode_landing_documents``     - one row per top-level member of each document
* ``quarantine_landing_files``     - undecodable files and invalid keys, with a reason
* ``duplicate_key_report``         - keys sent more than once, and the winning copy
* ``consolidate_landing_documents``- one record per key, later files winning; staged as JSON Lines
* ``retire_consumed_files``        - the objects a consolidation consumed
* ``upsert_matches_by_arrival``    - keyed table of the latest upload of each key
* ``rewritten_landing_paths``, ``landing_backlog``, ``reconcile_arrivals_with_landing``

The prefix test is on ``file_name``, which every version of a path shares, so
it is applied before the live-version selection and reaches the Parquet scan
as a pushed ``StringStartsWith`` filter. Bodies travel through at most one
shuffle (the live-version selection); everything after works on members.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import json_text as J
from pitchline.sources.tables import over_table, arrival_events, landing_files

DEFAULT_PREFIX = "feed_"


# ---------------------------------------------------------------- live files

def live_files(landing: DataFrame, columns: list[str]) -> DataFrame:
    """The greatest generation of each path, projected to ``columns``.

    ``max_by`` runs partial-then-final, so each task forwards one version per
    path it saw; only the projected columns are shuffled.
    """
    others = [c for c in columns if c != "file_path"]
    latest = landing.groupBy("file_path").agg(
        F.max_by(F.struct(*others), F.col("generation")).alias("_v"))
    return latest.select("file_path", *[F.col(f"_v.{c}").alias(c) for c in others])


def selected_files(landing: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    named = landing.where(F.col("file_name").startswith(prefix))
    return live_files(named, columns)


def discover_landing_files(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The manifest of a consolidation run: live files whose name has the prefix."""
    return selected_files(landing, prefix,
                          ["file_path", "file_name", "generation", "size_bytes", "updated_at"])


def from_manifest(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Only the object versions a discovery run listed; later arrivals wait.

    A semi-join on (file_path, generation); adaptive execution broadcasts the
    manifest when its measured size is small and shuffles it otherwise.
    """
    return landing.join(manifest.select("file_path", "generation"), ["file_path", "generation"], "left_semi")


def discover_landing_files_sql(prefix: str = DEFAULT_PREFIX) -> str:
    return f"""
SELECT file_path, arg_max(file_name, generation) AS file_name, max(generation) AS generation,
       arg_max(size_bytes, generation) AS size_bytes, arg_max(updated_at, generation) AS updated_at
FROM landing_files WHERE starts_with(file_name, '{prefix}') GROUP BY file_path
"""


DISCOVER_LANDING_FILES_SQL = discover_landing_files_sql()


# --------------------------------------------------------------- decoding

def _decoded(landing: DataFrame, prefix: str) -> DataFrame:
    return decoded_documents(selected_files(landing, prefix, ["file_path", "generation", "body"]))


def decoded_documents(documents: DataFrame) -> DataFrame:
    """Documents with their decoded members (null when undecodable)."""
    return documents.select("file_path", "generation", J.object_members(F.col("body")).alias("members"))


def decode_landing_documents(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per member of each decodable selected document, in document order."""
    return (_decoded(landing, prefix).where(F.col("members").isNotNull())
            .select("file_path", F.inline("members"))
            .select("file_path", "position", F.col("key").alias("match_key"),
                    F.col("value").alias("record")))


def quarantine_landing_files(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Files that are not one JSON object, and member names that are not match keys."""
    return quarantine_decoded(_decoded(landing, prefix)).select("file_path", "match_key", "reason")


def quarantine_decoded(decoded: DataFrame, *keep: str) -> DataFrame:
    """What can't be loaded of documents (file_path, generation, members, ``keep``), each once with its reason."""
    def set_aside(key: Column, reason: str) -> Column:
        return F.struct(key.cast("string").alias("match_key"), F.lit(reason).alias("reason"))
    bad_keys = F.array_distinct(F.filter("members.key", lambda key: ~J.valid_match_key(key)))
    return decoded.select("file_path", "generation", *keep, F.inline(
        F.when(F.col("members").isNull(), F.array(set_aside(F.lit(None), "not_a_json_object")))
        .otherwise(F.transform(bad_keys, lambda key: set_aside(key, "invalid_key")))))


def _valid_members(landing: DataFrame, prefix: str) -> DataFrame:
    return (decode_landing_documents(landing, prefix)
            .where(J.valid_match_key(F.col("match_key"))))


def duplicate_key_report(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keys occurring more than once among selected documents.

    Records are canonical JSON (members sorted), so 'all equal as parsed
    values' is ``min(record) == max(record)``, computed map-side.
    """
    members = _valid_members(landing, prefix)
    per_key = members.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files"),
        F.max("file_path").alias("winning_file"),
        (F.min("record") != F.max("record")).alias("differing"))
    return per_key.where(F.col("copies") > 1)


# --------------------------------------------------------------- consolidation

def consolidate_landing_documents(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One record per valid key: the occurrence in the greatest path, later position winning."""
    return consolidate_decoded(_decoded(landing, prefix))


def consolidate_decoded(decoded: DataFrame) -> DataFrame:
    """Consolidation over :func:`decoded_documents` output."""
    members = (decoded.where(F.col("members").isNotNull())
               .select("file_path", F.inline("members"))
               .select("file_path", "position", F.col("key").alias("match_key"), F.col("value").alias("record"))
               .where(J.valid_match_key(F.col("match_key"))))
    winners = members.groupBy("match_key").agg(
        F.max_by(F.struct("file_path", "record"), F.struct("file_path", "position")).alias("w"))
    return winners.select("match_key", F.col("w.file_path").alias("source_file"),
                          F.col("w.record").alias("record"))


def key_order(key):
    """Sort columns that put digit keys in integer order, then by text ('7' before '07')."""
    stripped = F.regexp_replace(key, "^0+(?=.)", "")
    return [F.length(stripped), stripped, key]


def stage_consolidated(consolidated: DataFrame, staged_path: str, single_file: bool = False) -> int:
    """Write the merged records as JSON Lines in ascending key order.

    The output is a dataset folder whose part files are in key order (a
    range-partitioned sort, so no task holds the whole batch). Pass
    ``single_file`` only for small batches: it funnels the rows through one
    task. An empty selection writes nothing. Returns the number of lines.
    """
    # one row per match key; kept so the count and the write decode once
    kept = consolidated.persist()
    try:
        lines = kept.count()
        if lines:
            ordered = kept.orderBy(*key_order(F.col("match_key"))).select(F.col("record").alias("value"))
            if single_file:
                ordered = ordered.coalesce(1)
            ordered.write.mode("overwrite").text(staged_path)
    finally:
        kept.unpersist()
    return lines


def retire_consumed_files(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Selected live files whose body is one JSON object: what a consolidation consumed."""
    files = selected_files(landing, prefix, ["file_path", "generation", "body"])
    return files.where(J.is_json_object(F.col("body"))).select("file_path", "generation")


# ----------------------------------------------------------- upsert by arrival

def _upload_writes(landing: DataFrame, prefix: str) -> DataFrame:
    uploads = (landing.where(F.col("file_name").startswith(prefix))
               .select("file_path", "generation", "created_at",
                       J.object_members(F.col("body")).alias("members"))
               .where(F.col("members").isNotNull()))
    return (uploads.select("file_path", "generation", "created_at", F.inline("members"))
            .where(J.valid_match_key(F.col("key")))
            .select(F.col("key").alias("match_key"), F.col("value").alias("record"),
                    F.col("file_path").alias("source_path"),
                    F.col("created_at").alias("source_created_at"),
                    F.col("generation").alias("source_generation"), "position"))


def latest_writes(writes: DataFrame) -> DataFrame:
    """Per key, the write with the greatest (created_at, generation, position)."""
    order = F.struct("source_created_at", "source_generation", "position")
    return writes.groupBy("match_key").agg(
        F.max_by(F.struct("record", "source_path", "source_created_at", "source_generation",
                          "position"), order).alias("w"),
        F.count(F.lit(1)).alias("writes")).select(
        "match_key", "w.record", "w.source_path", "w.source_created_at", "w.source_generation",
        "w.position", "writes")


def upsert_matches_by_arrival(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keyed match table: each key holds the record of its most recent upload."""
    return latest_writes(_upload_writes(landing, prefix)).select(
        "match_key", "record", "source_path", "source_created_at", "writes")


def merge_keyed(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new writes into a keyed table: newer writes win, keys are never deleted.

    Both sides carry (record, source_path, source_created_at,
    source_generation, position, writes). Re-merging the same uploads leaves
    the table unchanged only if ``writes`` is not double counted, so the
    caller passes uploads not merged before (a stream's new files).
    """
    if existing is None:
        return updates
    both = existing.unionByName(updates)
    order = F.struct("source_created_at", "source_generation", "position")
    return both.groupBy("match_key").agg(
        F.max_by(F.struct("record", "source_path", "source_created_at", "source_generation",
                          "position"), order).alias("w"),
        F.sum("writes").alias("writes")).select(
        "match_key", "w.record", "w.source_path", "w.source_created_at", "w.source_generation",
        "w.position", "writes")


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the newest committed snapshot under ``root`` (its uploads list written)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/snapshots")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "uploads/_SUCCESS")
        if name.startswith("v=") and fs.exists(marker):
            done.append((int(name[2:].split("-")[0]), f"{root}/snapshots/{name}"))
    return max(done) if done else None


def merge_uploads_into_table(spark: SparkSession, landing: DataFrame, root: str,
                             prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Merge new uploads into the keyed match table under ``root``; return it.

    Each merge writes a snapshot with the keyed table and the list of uploads
    merged so far, in a folder of its own; a snapshot counts once its upload
    list is committed, so a merge that stopped halfway is simply repeated. Uploads already listed are skipped, so running the merge again
    over the same inventory changes nothing; keys are updated or inserted,
    never deleted.
    """
    latest = _latest_snapshot(spark, root)
    uploads = landing.select("file_path", "generation").distinct()
    if latest is None:
        existing, merged_before = None, None
        fresh = landing
    else:
        existing = spark.read.parquet(f"{latest[1]}/table")
        merged_before = spark.read.parquet(f"{latest[1]}/uploads")
        fresh = landing.join(merged_before, ["file_path", "generation"], "left_anti")
    if latest is not None and fresh.limit(1).count() == 0:
        return existing.select("match_key", "record", "source_path", "source_created_at", "writes")
    updates = latest_writes(_upload_writes(fresh, prefix))
    target = f"{root}/snapshots/v={latest[0] + 1 if latest else 1}-{uuid.uuid4().hex[:12]}"
    merge_keyed(existing, updates).write.mode("errorifexists").parquet(f"{target}/table")
    done = uploads if merged_before is None else merged_before.unionByName(uploads).distinct()
    done.write.mode("errorifexists").parquet(f"{target}/uploads")
    return spark.read.parquet(f"{target}/table").select(
        "match_key", "record", "source_path", "source_created_at", "writes")


# -------------------------------------------------------------- inventory checks

def rewritten_landing_paths(landing: DataFrame) -> DataFrame:
    """Paths written more than once; content compared by a 128-bit body hash."""
    h = F.struct(F.xxhash64("body").alias("a"), F.xxhash64(F.lit("body"), "body").alias("b"))
    per_path = landing.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"),
        (F.min(h) != F.max(h)).alias("content_changed"),
        F.max("generation").alias("latest_generation"))
    return per_path.where(F.col("versions") > 1)


REWRITTEN_LANDING_PATHS_SQL = r"""
SELECT file_path, count(*) AS versions, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, count(DISTINCT body) > 1 AS content_changed,
       max(generation) AS latest_generation
FROM landing_files GROUP BY file_path HAVING count(*) > 1
"""


def landing_backlog(landing: DataFrame) -> DataFrame:
    live = live_files(landing, ["file_path", "file_name", "size_bytes", "created_at"])
    folder = F.when(F.instr("file_path", "/") > 0,
                    F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))
    return live.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
        F.sum(F.when(F.col("file_name").startswith(DEFAULT_PREFIX), 1).otherwise(0))
         .cast("bigint").alias("feed_files"),
        F.min("created_at").alias("oldest_created_at"), F.max("created_at").alias("newest_created_at"))


LANDING_BACKLOG_SQL = r"""
WITH live AS (
  SELECT file_path, arg_max(file_name, generation) AS file_name,
         arg_max(size_bytes, generation) AS size_bytes, arg_max(created_at, generation) AS created_at
  FROM landing_files GROUP BY file_path)
SELECT CASE WHEN strpos(file_path, '/') > 0
            THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(sum(CASE WHEN starts_with(file_name, 'feed_') THEN 1 ELSE 0 END) AS BIGINT) AS feed_files,
       min(created_at) AS oldest_created_at, max(created_at) AS newest_created_at
FROM live GROUP BY 1
"""


def reconcile_arrivals_with_landing(landing: DataFrame, arrivals: DataFrame) -> DataFrame:
    stored = landing.select(F.col("file_path").alias("object_name"), "generation").distinct()
    notified = (arrivals.where(F.col("event_type") == "finalize")
                .select("object_name", "generation").distinct())
    no_event = stored.join(notified, ["object_name", "generation"], "left_anti") \
                     .withColumn("side", F.lit("no_event"))
    no_object = notified.join(stored, ["object_name", "generation"], "left_anti") \
                        .withColumn("side", F.lit("no_object"))
    return no_event.unionByName(no_object).select("side", "object_name", "generation")


RECONCILE_ARRIVALS_SQL = r"""
WITH s AS (SELECT DISTINCT file_path AS object_name, generation FROM landing_files),
n AS (SELECT DISTINCT object_name, generation FROM arrival_events WHERE event_type = 'finalize')
SELECT 'no_event' AS side, * FROM (SELECT * FROM s EXCEPT SELECT * FROM n)
UNION ALL
SELECT 'no_object', * FROM (SELECT * FROM n EXCEPT SELECT * FROM s)
"""


# ------------------------------------------------------- folder entry points



discover_landing_files_from_dir = over_table(discover_landing_files, "landing_files")
decode_landing_documents_from_dir = over_table(decode_landing_documents, "landing_files")
quarantine_landing_files_from_dir = over_table(quarantine_landing_files, "landing_files")
duplicate_key_report_from_dir = over_table(duplicate_key_report, "landing_files")
consolidate_landing_documents_from_dir = over_table(consolidate_landing_documents, "landing_files")
retire_consumed_files_from_dir = over_table(retire_consumed_files, "landing_files")
upsert_matches_by_arrival_from_dir = over_table(upsert_matches_by_arrival, "landing_files")
rewritten_landing_paths_from_dir = over_table(rewritten_landing_paths, "landing_files")
landing_backlog_from_dir = over_table(landing_backlog, "landing_files")


def reconcile_arrivals_with_landing_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_arrivals_with_landing(landing_files(spark, data_dir),
                                           arrival_events(spark, data_dir))
