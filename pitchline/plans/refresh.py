"""The full refresh job: consolidate, stage, load, report, retire.

``refresh_match_reports`` runs the whole pipeline once over the landing
inventory, in order:

1. record the live feed documents that no earlier run took, as a new batch;
2. merge the batch's documents into one record per match key;
3. stage the merged records as JSON Lines (key order);
4. append them to the match table;
5. record which files and keys were set aside (quarantine) and which landing
   objects were consumed, for archiving;
6. rebuild the four report tables and the unreadable-score side output (overwrite).

A batch's list of files is written before anything is loaded and its list of
consumed objects last. So a run that follows an interrupted one first finishes
that batch, with the same files and only the matches that are missing, and then
takes what has arrived since: every match is loaded once. Only consumed objects
are listed for retirement: unrelated, undecodable or newer files stay in the
landing area. Fields beyond the match columns are kept as JSON in
``other_fields``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.functions import json_text as J
from pitchline.operators import matches as M
from pitchline.plans import landing as L
from pitchline.plans import reports as R
from pitchline.session import path_exists, scratch_path
from pitchline.sources.tables import landing_files, match_stats

MATCH_TABLE = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("match_key", T.StringType()), *J.MATCH_RECORD_TYPE.fields,
    T.StructField("other_fields", T.MapType(T.StringType(), T.StringType())),
])
TAKEN = "file_path string, generation long, batch_id long"


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that may not exist yet; columns that older files lack are null."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _load_batch(landing: DataFrame, taken: DataFrame, batch_id: int, match_table: str, staging_root: str) -> None:
    """Load one batch's files, or what an interrupted run left out of them."""
    spark, batch = landing.sparkSession, f"batch_id={batch_id}"
    # documents are decoded once and reused for the merge, the quarantine and the consumed list
    decoded = L.decoded_documents(L.from_manifest(landing, taken.where(F.col("batch_id") == batch_id))).persist()
    try:
        merged = L.consolidate_decoded(decoded)
        if L.stage_consolidated(merged, f"{staging_root}/staged/{batch}"):
            present = _read(spark, match_table, MATCH_TABLE).where(F.col("batch_id") == batch_id).select("match_key")
            typed = merged.join(present, "match_key", "left_anti").select("match_key", J.typed_match_record(F.col("record")).alias("r"))
            typed.where(F.col("r.is_object")).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), "match_key", *[F.col(f"r.{c}").alias(c) for c in J.MATCH_FIELDS],
                F.col("r.other_fields").alias("other_fields")).write.mode("append").parquet(match_table)
        L.quarantine_decoded(decoded).write.mode("overwrite").parquet(f"{staging_root}/quarantine/{batch}")
        decoded.where(F.col("members").isNotNull()).select("file_path", "generation") \
            .write.mode("overwrite").parquet(f"{staging_root}/consumed/{batch}")
    finally:
        decoded.unpersist()


def refresh_match_reports(spark: SparkSession, landing: DataFrame, match_table: str,
                          reports_root: str, staging_root: str,
                          prefix: str = L.DEFAULT_PREFIX, history: DataFrame | None = None) -> dict[str, str]:
    """Run the pipeline; returns the paths of the tables it wrote.

    ``history`` holds match rows from elsewhere that the reports should count
    too; they are read where they are.
    """
    taken_path, columns = f"{staging_root}/taken", ["batch_id", *J.MATCH_FIELDS]

    def matches() -> DataFrame:
        loaded = _read(spark, match_table, MATCH_TABLE).select(*columns)
        return loaded if history is None else loaded.unionByName(history.select(*columns))

    taken = _read(spark, taken_path, TAKEN)
    fresh = L.discover_landing_files(landing, prefix).select("file_path", "generation") \
        .join(taken, ["file_path", "generation"], "left_anti").persist()
    try:
        if not fresh.isEmpty():
            newest = max(matches().agg(F.max("batch_id")).first()[0] or 0, taken.agg(F.max("batch_id")).first()[0] or 0)
            fresh.write.parquet(f"{taken_path}/batch_id={newest + 1}")
    finally:
        fresh.unpersist()
    taken = _read(spark, taken_path, TAKEN)
    for [batch_id] in taken.select("batch_id").distinct().orderBy("batch_id").collect():
        if not path_exists(spark, f"{staging_root}/consumed/batch_id={batch_id}/_SUCCESS"):
            _load_batch(landing, taken, batch_id, match_table, staging_root)
    outputs = {"match_table": match_table, "quarantine": f"{staging_root}/quarantine", "consumed": f"{staging_root}/consumed"}
    reports = R.build_reports(matches())
    # side output of the score reports: rows whose final line gives no score
    reports["unreadable_matches"] = M.unreadable_matches(matches(), with_week=False).select(
        "batch_id", "competition", "matchweek", "team1_name", "team2_name")
    # the four reports are independent jobs; submitting them together lets
    # their stages share the cluster instead of queueing one after another
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        jobs = {name: pool.submit(R.save_report, report, f"{reports_root}/{name}")
                for name, report in reports.items()}
        for name, job in jobs.items():
            job.result()
            outputs[name] = f"{reports_root}/{name}"
    return outputs


def refresh_match_reports_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's landing documents beside its match table; return the weekly goal chart over both."""
    root = scratch_path(spark, "refresh")
    outputs = refresh_match_reports(spark, landing_files(spark, data_dir), f"{root}/match_table", f"{root}/reports",
                                    f"{root}/staging", history=match_stats(spark, data_dir))
    return spark.read.parquet(outputs["total_goal_chart_weekly"])
