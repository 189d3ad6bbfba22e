"""Landing documents stored as files, in the shape of the landing inventory.

The inventory table has one row per stored object version; a folder of
documents gives the same columns from each file's metadata: the path, the
name, the modification time as the version (``generation``, microseconds) and
the creation and update times, the size and the whole text. Each document is
read whole (``wholetext``), so a file is one task's input and scale comes
from the number of files. The prefix is a ``pathGlobFilter`` on file names,
applied while listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _inventory_columns(docs: DataFrame) -> DataFrame:
    mtime = F.col("_metadata.file_modification_time")
    return docs.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("string").alias("bucket"),
        F.unix_micros(mtime).alias("generation"), F.col("_metadata.file_size").alias("size_bytes"),
        mtime.alias("created_at"), mtime.alias("updated_at"), F.col("value").alias("body"))


def read_landing_folder(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """The documents of a landing folder (recursively) whose names start with ``prefix``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if prefix:
        reader = reader.option("pathGlobFilter", f"{prefix}*")
    return _inventory_columns(reader.text(folder, wholetext=True))


def stream_landing_folder(spark: SparkSession, folder: str, prefix: str = "",
                          archive_dir: str | None = None) -> DataFrame:
    """New documents of a landing folder as a stream, optionally archived once committed.

    With ``archive_dir`` the file source moves the files of a committed
    micro-batch there (the last batch's files move when the next one runs).
    """
    reader = spark.readStream
    if prefix:
        reader = reader.option("pathGlobFilter", f"{prefix}*")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return _inventory_columns(reader.text(folder, wholetext=True))
