"""Daily loads of the landing area into a match table, each upload by one run only.

Every UTC day of uploads is one load. A run takes the days that have uploads no
earlier run has loaded, in one job for all of them, and writes three tables of
its own: match records, quarantine and, last, the uploads it loaded. The match
table holds each day's newest complete run. So an interrupted run leaves
nothing behind that counts, a repeated one adds nothing, and an upload that
turns up late replaces its own day and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import json_text as J
from pitchline.plans import landing as L
from pitchline.session import materialize, path_exists, scratch_path
from pitchline.sources.tables import landing_files

_DAY = 86_400_000_000
_UPLOAD = ["load_date", "file_path", "generation"]
TABLES = {
    "uploads": "load_date date, file_path string, generation long, run long",
    "matches": "load_date date, match_key string, source_file string, record string, run long",
    "quarantine": "load_date date, file_path string, match_key string, reason string, run long",
}


def day_uploads(landing: DataFrame, prefix: str = L.DEFAULT_PREFIX) -> DataFrame:
    """The newest version of each path within each UTC day: (load_date, file_path, generation)."""
    micros = F.unix_micros("created_at")
    day = F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int"))
    return landing.where(F.col("file_name").startswith(prefix)).groupBy(day.alias("load_date"), "file_path").agg(
        F.max("generation").alias("generation"))


def _complete(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of all runs that finished; the list of uploads is written last."""
    if not path_exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], TABLES[table])
    rows = spark.read.schema(TABLES[table]).parquet(f"{root}/{table}")
    runs = [r.run for r in rows.select("run").distinct().collect()]
    return rows.where(F.col("run").isin([n for n in runs if path_exists(spark, f"{root}/uploads/run={n}/_SUCCESS")]))


def daily_table(spark: SparkSession, root: str, table: str = "matches") -> DataFrame:
    """The current rows of ``matches``, ``quarantine`` or ``uploads``: each day as its newest complete run left it."""
    newest = _complete(spark, root, "uploads").groupBy("load_date").agg(F.max("run").alias("run"))
    return _complete(spark, root, table).join(newest, ["load_date", "run"], "left_semi").drop("run")


def load_new_days(spark: SparkSession, landing: DataFrame, root: str, prefix: str = L.DEFAULT_PREFIX,
                  archive: bool = False) -> int:
    """Load every day that has uploads not loaded before; return how many days that were.

    Within a day the greatest path wins a key, then the later member of that
    file. Records keep all their fields. With ``archive`` the run also copies
    the documents it loaded to ``<root>/archive``; the landing area is never
    changed.
    """
    uploads = day_uploads(landing, prefix)
    loaded = _complete(spark, root, "uploads").select(*_UPLOAD)
    days = uploads.join(loaded, _UPLOAD, "left_anti").select("load_date").distinct()
    taken = materialize(uploads.join(days, "load_date", "left_semi"), "day-uploads")
    count = taken.select("load_date").distinct().count()
    if not count:
        return 0
    run = _next_run(spark, root)
    documents = landing.join(taken, ["file_path", "generation"])
    decoded = documents.select(*_UPLOAD, J.object_members(F.col("body")).alias("members")).persist()
    try:
        members = decoded.where(F.col("members").isNotNull()).select("load_date", "file_path", F.inline("members")) \
            .where(J.valid_match_key(F.col("key")))
        winners = members.groupBy("load_date", F.col("key").alias("match_key")).agg(
            F.max_by(F.struct("file_path", "value"), F.struct("file_path", "position")).alias("w"))
        winners.select("load_date", "match_key", F.col("w.file_path").alias("source_file"), F.col("w.value").alias("record")) \
            .write.parquet(f"{root}/matches/run={run}")
        L.quarantine_decoded(decoded, "load_date").select("load_date", "file_path", "match_key", "reason") \
            .write.parquet(f"{root}/quarantine/run={run}")
        if archive:
            good = decoded.where(F.col("members").isNotNull()).select(*_UPLOAD)
            landing.join(good, ["file_path", "generation"]).write.parquet(f"{root}/archive/run={run}")
    finally:
        decoded.unpersist()
    taken.write.parquet(f"{root}/uploads/run={run}")
    return count


def _next_run(spark: SparkSession, root: str) -> int:
    """A number above those of all runs, interrupted ones included."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/matches")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return 1 + max((int(name[4:]) for name in names if name.startswith("run=")), default=0)


def incremental_match_load_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days of a folder's landing inventory into a fresh match table and return it."""
    root = scratch_path(spark, "daily-load")
    load_new_days(spark, landing_files(spark, data_dir), root)
    return daily_table(spark, root)
