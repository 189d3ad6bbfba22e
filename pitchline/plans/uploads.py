"""What became of every landing upload, older versions of a file included.

* ``match_record_history``  - each version of a match record, when it was valid and what changed
* ``landing_pickup_delays`` - which triggered run picked an upload up, and how long it waited
* ``offside_total_restatements`` - why a club's offsides total changed: new matches or corrections
* ``landing_storage_by_day`` - objects and bytes held on each day
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import json_text as J
from pitchline.functions import scores
from pitchline.operators.blocks import following_minimum, in_blocks
from pitchline.plans.landing import DEFAULT_PREFIX
from pitchline.sources.tables import arrival_events, landing_files, over_table

DAY_MICROS = 24 * 3600 * 1_000_000


def match_record_history(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per version of a match record.

    A key's writes are ordered by upload time; one that repeats the record
    before it starts no version. ``changed_fields`` names the top-level fields
    that were added, removed or changed since the version before. Records are
    compared by digests of their fields, so their text is only carried along.
    """
    order, place = ["created_at", "generation"], ["match_key", "block"]
    uploads = landing.where(F.col("file_name").startswith(prefix)).select(
        "file_path", *order, F.inline(J.keyed_records(F.col("body"))))
    writes = in_blocks(uploads, "match_key", *order)
    inside = Window.partitionBy(*place).orderBy(*order)
    across = Window.partitionBy("match_key").orderBy("block")

    ends = writes.groupBy(*place).agg(F.max_by("fields", F.struct(*order)).alias("last")).select(
        *place, F.lag("last").over(across).alias("carried"))
    versions = writes.withColumn("before", F.lag("fields").over(inside)).join(ends, place) \
        .withColumn("before", F.coalesce("before", "carried")) \
        .where(~F.col("fields").eqNullSafe(F.col("before")))

    totals = versions.groupBy(*place).agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first")).select(
        *place, F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(across).alias("next_first"))
    differing = F.array_union(F.array_except("fields", "before"), F.array_except("before", "fields"))
    return versions.withColumns({"number": F.row_number().over(inside), "next": F.lead("created_at").over(inside)}) \
        .join(totals, place).select(
            "match_key", (F.col("earlier") + F.col("number")).alias("version"), "record",
            F.col("file_path").alias("source_path"), F.col("created_at").alias("valid_from"),
            F.coalesce("next", "next_first").alias("valid_to"),
            F.coalesce(F.array_sort(F.array_distinct(differing["name"])), F.array().cast("array<string>")).alias("changed_fields"))


def landing_pickup_delays(landing: DataFrame, arrivals: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per upload: picked up (when, after how long), overwritten before any run, or waiting.

    Every notification of a finished write starts a run, which sees all uploads
    made until then. The next run after an upload is found by sorting both
    together by time, not by comparing times pair by pair.
    """
    replaced = following_minimum(landing.select("file_path", "file_name", "generation", "updated_at"),
                                 ["file_path"], ["generation"], "updated_at", "replaced_at")
    uploads = replaced.where(F.col("file_name").startswith(prefix)).select(
        F.col("updated_at").alias("at"), F.lit(0).alias("is_run"), "generation", "file_path", "replaced_at",
        F.lit(None).cast("timestamp").alias("run_at"))
    runs = arrivals.where((F.col("event_type") == "finalize") & F.col("delivered_at").isNotNull()) \
        .select(F.col("delivered_at").alias("at")).distinct().withColumns({"is_run": F.lit(1), "run_at": F.col("at")})
    # a run at the very moment of an upload sorts after it, and so picks it up
    timeline = following_minimum(uploads.unionByName(runs, allowMissingColumns=True), [], ["at", "is_run", "generation"],
                                 "run_at", "next_run")
    lost = F.col("replaced_at").isNotNull() & (F.col("next_run").isNull() | (F.col("next_run") >= F.col("replaced_at")))
    status = F.when(lost, "overwritten").when(F.col("next_run").isNotNull(), "picked_up").otherwise("waiting")
    picked = F.when(status == "picked_up", F.col("next_run"))
    return timeline.where(F.col("is_run") == 0).select(
        "generation", "file_path", status.alias("status"), picked.alias("picked_up_at"),
        ((F.unix_micros(picked) - F.unix_micros("at")) / 1e6).alias("wait_seconds"))


LANDING_PICKUP_DELAYS_SQL = r"""
WITH uploads AS (
  SELECT generation, file_path, updated_at,
         (SELECT min(delivered_at) FROM arrival_events WHERE event_type = 'finalize' AND delivered_at >= u.updated_at) AS run,
         (SELECT min(updated_at) FROM landing_files l WHERE l.file_path = u.file_path AND l.generation > u.generation) AS gone
  FROM landing_files u WHERE starts_with(file_name, 'feed_')),
judged AS (
  SELECT *, CASE WHEN gone IS NOT NULL AND (run IS NULL OR run >= gone) THEN 'overwritten'
                 WHEN run IS NOT NULL THEN 'picked_up' ELSE 'waiting' END AS status FROM uploads)
SELECT generation, file_path, status, CASE WHEN status = 'picked_up' THEN run END AS picked_up_at,
       CASE WHEN status = 'picked_up' THEN (epoch_us(run) - epoch_us(updated_at)) / 1e6 END AS wait_seconds
FROM judged
"""


def offside_total_restatements(landing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Daily changes of each club's offsides total, split into new matches and corrections.

    Each match key keeps its last write of a day, reduced to club names and
    offsides. A key's first day adds to its clubs; each later one takes back
    what the key added before and adds the new values.
    """
    writes = landing.where(F.col("file_name").startswith(prefix)).select(
        "created_at", "generation", F.inline(J.object_members("body"))) \
        .where(J.valid_match_key(F.col("key")) & F.col("value").startswith("{")) \
        .select("key", F.to_date("created_at").alias("load_date"), F.struct("created_at", "generation", "position").alias("place"),
                J.typed_match_record("value").alias("r"))
    sides = F.array(*(F.struct(scores.offside_name(F.col(f"r.team{i}_name")).alias("team_names"),
                               F.coalesce(f"r.team{i}_stat.offsides", F.lit(0)).alias("offsides")) for i in (1, 2)))
    daily = writes.select("key", "load_date", "place", sides.alias("sides")).groupBy("key", "load_date").agg(
        F.max_by("sides", "place").alias("sides"))
    daily = daily.withColumn("before", F.lag("sides").over(Window.partitionBy("key").orderBy("load_date")))

    def changes(column: str, sign: int) -> Column:
        return F.transform(column, lambda s: F.struct(s["team_names"].alias("team_names"), (s["offsides"] * sign).alias("change")))
    is_new = F.col("before").isNull()
    totals = daily.select("load_date", is_new.alias("is_new"), F.inline(
        F.when(is_new, changes("sides", 1)).otherwise(F.concat(changes("sides", 1), changes("before", -1))))) \
        .groupBy("load_date", "team_names").agg(*(F.sum(F.when(F.col("is_new") == new, F.col("change")).otherwise(0)).alias(name)
                                                  for name, new in (("from_new", True), ("from_corrections", False))))
    return totals.withColumn("total_offsides", F.sum(F.col("from_new") + F.col("from_corrections")).over(
        Window.partitionBy("team_names").orderBy("load_date"))).where((F.col("from_new") != 0) | (F.col("from_corrections") != 0)) \
        .select("load_date", "team_names", "from_new", "from_corrections", "total_offsides")


def landing_storage_by_day(arrivals: DataFrame) -> DataFrame:
    """Objects and bytes held at the end of each day, and the byte hours used in it.

    Each version adds one change where its storage starts and one where it
    ends. Running totals over one row per day give the rest, so a version costs
    the same however long it stays.
    """
    written = F.col("event_type") == "finalize"
    versions = arrivals.groupBy("object_name", "generation").agg(
        F.min(F.when(written, F.col("updated"))).alias("start"),
        F.min(F.when(F.col("event_type").isin("archive", "delete"), F.col("updated"))).alias("end"),
        F.coalesce(F.max(F.when(written, F.col("size_bytes"))), F.lit(0)).alias("size")) \
        .where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("start"))))

    def change(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(sign).alias("objects"), (F.col("size") * sign).alias("bytes"))
    changes = versions.select(F.inline(F.array(change("start", 1), change("end", -1)))).where(F.col("at").isNotNull())
    # what happens at midnight already counts for that midnight, so for the day before
    changes = changes.withColumn("day", F.to_date(F.col("at") - F.expr("INTERVAL 1 MICROSECOND")))
    left = F.unix_micros(F.date_add("day", 1).cast("timestamp")) - F.unix_micros("at")
    days = changes.groupBy("day").agg(F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"), F.sum(
        F.col("bytes").cast("decimal(20,0)") * left.cast("decimal(12,0)")).alias("part"))
    span = arrivals.agg(F.to_date(F.min(F.when(written, F.col("updated")))).alias("first"), F.to_date(F.max("updated")).alias("last")) \
        .where(F.col("first").isNotNull())
    # the day before the first one takes in versions written at the very first midnight
    calendar = span.select("first", F.explode(F.sequence(F.date_sub("first", 1), "last")).alias("day"))
    until = Window.orderBy("day")
    held = calendar.join(days, "day", "left").select(
        "day", "first", F.coalesce("part", F.lit(0)).alias("part"),
        *(F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in ("objects", "bytes")))
    return held.withColumn("before", F.lag("bytes", 1, 0).over(until)).where(F.col("day") >= F.col("first")).select(
        "day", "objects", "bytes",
        ((F.col("before").cast("decimal(20,0)") * DAY_MICROS + F.col("part")).cast("double") / 3.6e9).alias("byte_hours"))


LANDING_STORAGE_BY_DAY_SQL = r"""
WITH v AS (
  SELECT min(updated) FILTER (event_type = 'finalize') AS s, min(updated) FILTER (event_type IN ('archive', 'delete')) AS e,
         coalesce(max(size_bytes) FILTER (event_type = 'finalize'), 0) AS size
  FROM arrival_events GROUP BY object_name, generation),
d AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(updated) FILTER (event_type = 'finalize'))::TIMESTAMP,
                                     date_trunc('day', max(updated))::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM arrival_events),
x AS (
  SELECT day, size, s <= day + INTERVAL 1 DAY AND (e IS NULL OR e > day + INTERVAL 1 DAY) AS held,
         greatest(epoch_us(least(coalesce(e::TIMESTAMP, day + INTERVAL 1 DAY), day + INTERVAL 1 DAY)) - epoch_us(greatest(s::TIMESTAMP, day::TIMESTAMP)), 0) AS us
  FROM d LEFT JOIN v ON s IS NOT NULL AND (e IS NULL OR e > s))
SELECT day, count_if(held) AS objects, CAST(coalesce(sum(size) FILTER (held), 0) AS BIGINT) AS bytes,
       coalesce(sum(size::HUGEINT * us), 0)::DOUBLE / 3.6e9 AS byte_hours
FROM x GROUP BY day
"""


landing_storage_by_day_from_dir = over_table(landing_storage_by_day, "arrival_events")
offside_total_restatements_from_dir = over_table(offside_total_restatements, "landing_files")
match_record_history_from_dir = over_table(match_record_history, "landing_files")


def landing_pickup_delays_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_pickup_delays(landing_files(spark, data_dir), arrival_events(spark, data_dir))
