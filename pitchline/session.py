"""Session helpers: a sensible default session and the shared checkpoint root."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pitchline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and UTC timestamps.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, explicit: str | None = None) -> str:
    """The shared folder for checkpoints and lineage cuts.

    An explicit argument wins; otherwise the cluster's ``spark.checkpoint.dir``
    (or the context's checkpoint folder) is used. Only a local-mode session,
    whose executors share one machine, may fall back to a fresh temporary
    folder; on a cluster a missing setting is an error, since executors on
    other hosts could not read a machine-local folder.
    """
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "no checkpoint location: pass one or set spark.checkpoint.dir "
                "to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchline-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str, explicit: str | None = None) -> str:
    """A fresh, run-unique folder under the checkpoint root."""
    return f"{checkpoint_root(spark, explicit)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage its path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def cut_lineage(df):
    """Reliable checkpoint in the shared checkpoint folder (eager).

    Suits loops whose plans join a fixed input with the previous round: the
    checkpoint keeps the size estimate of the plan before it, which then
    grows by a constant factor per round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df, purpose: str = "round"):
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage of iterative jobs like ``checkpoint()`` does, and the
    re-read table carries statistics from its files. Use it for loops that
    join a round's result with itself (or with something derived from it):
    there a checkpoint's carried size estimate squares every round.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
