"""Staged JSON Lines files: routing, schema inference, loading and checks.

A staged file is routed when its name contains ``.json`` anywhere (so
``.jsonl`` and ``.json.bak`` files route too); its table is the text before
the first ``.json``. Lines that are white space only are skipped; every other
line of a routed file must be one JSON object, else it is quarantined.

Input is the ``staged_lines`` table (file_name, line_no, line). For staged
files on storage, :func:`read_staged_folder` builds the same shape with
``spark.read.text`` and the file's ``_metadata``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import json_text as J
from pitchline.sources.tables import over_table, match_stats, staged_lines

ROUTE_MARK = ".json"


def target_table(file_name):
    return F.when(F.instr(file_name, ROUTE_MARK) > 0, F.substring_index(file_name, ROUTE_MARK, 1))


def read_staged_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files of a folder as (file_name, line_no, line).

    Large files are read in blocks by several tasks. A line's number is its
    place in its block plus the lines of the file's earlier blocks, so only
    one summary row per block is shuffled.
    """
    block = ["file_path", "block"]
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        *block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, block).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


# ------------------------------------------------------------------ routing

def route_staged_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(J.is_json_object(F.col("line")), 1).otherwise(0)).cast("bigint").alias("record_lines"),
    ).select("file_name", target_table(F.col("file_name")).alias("target_table"), "lines", "record_lines")


def _records(lines: DataFrame) -> DataFrame:
    """Lines of routed files that are exactly one JSON object."""
    routed = lines.where(F.instr("file_name", ROUTE_MARK) > 0)
    return routed.where(J.is_json_object(F.col("line")))


# -------------------------------------------------------------- inference

def _type_of(kinds, elem_type):
    def only(kind):
        return (F.size(kinds) == 1) & F.array_contains(kinds, kind)
    return (F.when(F.size(kinds) == 0, F.lit("string"))
             .when(only("object"), F.lit("struct"))
             .when(only("array"), F.concat(F.lit("array<"), F.coalesce(elem_type, F.lit("string")), F.lit(">")))
             .when(only("integer"), F.lit("bigint"))
             .when(F.array_contains(kinds, "fraction")
                   & (F.size(F.array_except(kinds, F.array(F.lit("integer"), F.lit("fraction")))) == 0),
                   F.lit("double"))
             .when(only("boolean"), F.lit("boolean"))
             .otherwise(F.lit("string")))


def infer_staged_schema(lines: DataFrame) -> DataFrame:
    """Field paths of staged records, the JSON kinds seen and the column type needed.

    Each record reports its (path, kind) pairs; the aggregation is per path.
    Array element types come from ``path[]`` pseudo-paths, folded from the
    deepest nesting level up; the number of levels is that of the data's
    deepest array, one small join per level.
    """
    pairs = _records(lines).select(F.inline(J.field_kinds(F.col("line"))))
    per_path = pairs.groupBy("path").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.sum(F.when(F.col("top") & F.col("kind").isNotNull(), 1).otherwise(0)).alias("present"),
        F.max(F.col("top").cast("int")).alias("is_top"))
    depth = F.size(F.split("path", r"\[\]", -1)) - 1
    # schema-sized (one row per distinct path); kept for the per-level joins
    per_path = per_path.withColumn("depth", depth).cache()
    levels = per_path.agg(F.max("depth")).first()[0] or 0
    typed = None
    for level in range(levels, -1, -1):
        at = per_path.where(F.col("depth") == level)
        if typed is None:
            at = at.withColumn("elem_type", F.lit(None).cast("string"))
        else:
            elem = typed.select(F.col("path").alias("_epath"), F.col("inferred_type").alias("elem_type"))
            at = at.join(elem, F.concat(F.col("path"), F.lit("[]")) == F.col("_epath"), "left").drop("_epath")
        at = at.withColumn("inferred_type", _type_of(F.col("kinds"), F.col("elem_type")))
        typed = at if typed is None else typed.unionByName(at)
    result = typed.where(F.col("is_top") == 1).select(
        F.col("path").alias("field_path"), "kinds", F.col("present").cast("bigint").alias("present"),
        "inferred_type")
    return result


# ------------------------------------------------------------------ loading

def parse_staged(lines: DataFrame) -> DataFrame:
    """Routed, non-blank lines with their decoded match fields and a parse flag."""
    routed = lines.where(F.instr("file_name", ROUTE_MARK) > 0) \
                  .where(F.trim(F.regexp_replace("line", r"\s+", " ")) != "")
    return routed.select(target_table(F.col("file_name")).alias("table_name"), "file_name", "line_no",
                         "line", J.typed_match_record(F.col("line")).alias("r"))


LOADED_COLUMNS = ["table_name", "file_name", "line_no", *J.MATCH_FIELDS]


def load_staged_records(lines: DataFrame) -> DataFrame:
    """One row per loaded line: table, file, line number and the typed match fields."""
    parsed = parse_staged(lines).where(F.col("r.is_object"))
    return parsed.select("table_name", "file_name", "line_no",
                         *[F.col(f"r.{c}").alias(c) for c in J.MATCH_FIELDS])


def staged_quarantine(lines: DataFrame) -> DataFrame:
    """Routed non-blank lines that are not one JSON object."""
    return (parse_staged(lines).where(~F.col("r.is_object"))
            .select("table_name", "file_name", "line_no", "line",
                    F.lit("not_a_json_object").alias("reason")))


def write_staged_tables(lines: DataFrame, tables_root: str, quarantine_path: str | None = None) -> DataFrame:
    """Create or append one Parquet table per target name, idempotently.

    Rows are written under ``<tables_root>/<table>/source_file=<file>/`` with
    dynamic partition overwrite, so a retried load of the same files replaces
    its own partitions instead of adding rows twice, while other files'
    rows stay. Fields beyond the match columns are kept in ``other_fields``.
    Returns each table's total row count after the load.
    """
    spark = lines.sparkSession
    parsed = parse_staged(lines)
    good = parsed.where(F.col("r.is_object")).select(
        "table_name", F.col("file_name").alias("source_file"), "line_no",
        *[F.col(f"r.{c}").alias(c) for c in J.MATCH_FIELDS], F.col("r.other_fields").alias("other_fields"))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (good.write.mode("overwrite")
             .partitionBy("table_name", "source_file").parquet(tables_root))
        if quarantine_path:
            staged_quarantine(lines).write.mode("overwrite").partitionBy("table_name", "file_name").parquet(quarantine_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(tables_root).groupBy("table_name").agg(F.count(F.lit(1)).alias("total_rows"))


# --------------------------------------------------------------- duplicates

def duplicate_staged_records(lines: DataFrame) -> DataFrame:
    """Records staged more than once (equal as parsed JSON values).

    The canonical JSON text is reduced to a 128-bit fingerprint before the
    shuffle, so only 16 bytes per record move, not whole lines.
    """
    recs = _records(lines).select("file_name", "line_no",
                                  J.canonical_object(F.col("line")).alias("canon"))
    keyed = recs.select("file_name", "line_no", F.xxhash64("canon").alias("h1"),
                        F.xxhash64(F.lit("staged"), "canon").alias("h2"))
    groups = keyed.groupBy("h1", "h2").agg(
        F.min(F.struct("file_name", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("first.file_name").alias("first_file"), F.col("first.line_no").alias("first_line"),
        "copies", "files")


# ------------------------------------------------------------- schema drift

def schema_drift_report(lines: DataFrame, table: DataFrame) -> DataFrame:
    """New and missing fields of staged records against the table's columns."""
    fields = [c for c in table.columns if c != "batch_id"]
    recs = _records(lines).select(J.object_members(F.col("line")).alias("m")) \
                          .select(F.array_distinct(F.col("m.key")).alias("keys"))
    table_fields = F.array(*[F.lit(c) for c in fields])
    extra = (recs.select(F.explode(F.array_except("keys", table_fields)).alias("field"))
             .groupBy("field").agg(F.count(F.lit(1)).alias("records"))
             .withColumn("direction", F.lit("extra")))
    missing = (recs.select(F.explode(F.array_except(table_fields, "keys")).alias("field"))
               .groupBy("field").agg(F.count(F.lit(1)).alias("records"))
               .withColumn("direction", F.lit("missing")))
    return extra.unionByName(missing).select("field", "direction", "records")


# ------------------------------------------------------- folder entry points



route_staged_files_from_dir = over_table(route_staged_files, "staged_lines")
infer_staged_schema_from_dir = over_table(infer_staged_schema, "staged_lines")
load_staged_records_from_dir = over_table(load_staged_records, "staged_lines")
duplicate_staged_records_from_dir = over_table(duplicate_staged_records, "staged_lines")


def schema_drift_report_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift_report(staged_lines(spark, data_dir), match_stats(spark, data_dir))

