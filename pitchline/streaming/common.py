"""Building blocks shared by the streaming jobs.

* :func:`table_stream` - a Parquet table (folder or single file) as a file stream
* :class:`ChangelogSink` - ``foreachBatch`` writer for update-mode aggregates:
  batch ``n`` goes to ``<path>/batch_id=n`` with overwrite, so a retried
  micro-batch replaces its own output and nothing is written twice
* :func:`latest_view` - the current table: the newest row per key
* :func:`compact_changelog` - fold the batches so far into a snapshot, so
  reads of a long-running stream's table stop growing with its age
* :func:`run_available_now` - drain everything available, then stop

Aggregation state lives in the query's checkpoint (use the RocksDB state
store provider on a cluster); a restarted query resumes from its offsets and
state, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _as_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (file or folder).

    The file stream source needs a folder or a glob; bracketing the last
    character turns a single-file path into a one-match glob.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table; the schema is taken from a batch read."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


class ChangelogSink:
    """Idempotent per-batch writer for the rows an update-mode query emits."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Highest batch folded into a committed snapshot of ``path``, if any."""
    root, fs = _fs(spark, f"{path}.snapshots")
    if not fs.exists(root):
        return None
    done = [int(st.getPath().getName()[len("upto="):]) for st in fs.listStatus(root)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(done) if done else None


def latest_view(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of each key: the latest snapshot plus later batches."""
    log = spark.read.parquet(path)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snap = spark.read.parquet(f"{path}.snapshots/upto={upto}")
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Write the current table as a snapshot of all batches so far.

    The snapshot keeps each key's newest row with its batch id, so later
    reads combine it with the batches after it. Batch folders stay in place
    (the stream owns them); returns the batch the snapshot covers.
    """
    log = spark.read.parquet(path)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, path):
        return upto
    view = latest_view(spark, path, keys)
    newest = log.where(F.col("batch_id") <= upto).groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    view.join(newest, keys).write.mode("overwrite").parquet(f"{path}.snapshots/upto={upto}")
    return upto


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available in micro-batches, then stop; raises on failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def update_changelog(df: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Writer for an update-mode aggregate into a changelog folder."""
    return (df.writeStream.outputMode("update").foreachBatch(ChangelogSink(out_path))
              .option("checkpointLocation", checkpoint))
