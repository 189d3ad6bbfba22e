"""Streaming jobs over storage notifications for the landing area.

Notifications arrive late, out of order and more than once; an ``event_id``
identifies one notification, whose values are those of its earliest
delivery. The stream keeps exactly that per-notification aggregate as its
state (no watermark: a delivery counts however late it is) and writes each
micro-batch's updated notifications to a changelog. The reports are views
over the current notifications, so a late earlier delivery that changes a
notification's values also moves it to the right hour or object state, which
an update-mode window count could not retract.

* ``audit_arrivals``          - one audit row per notification
* ``arrivals_per_hour``       - tumbling one-hour counts per event type
* ``current_object_state``    - the live version of every object
* ``delivery_latency_alerts`` - notifications delivered long after the change
* ``object_activity_sessions``- bursts of activity separated by quiet gaps

``notifications_stream`` returns a ready writer (start it with any trigger);
``notifications_view`` reads the current notifications; ``*_from_dir`` runs
the stream over a table folder to completion and returns a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.session import scratch_path
from pitchline.sources.tables import table_path
from pitchline.streaming.common import latest_view, run_available_now, table_stream, update_changelog

FIRST_VALUES = ["event_type", "object_name", "generation", "size_bytes", "updated"]
NOTIFICATION_VALUES = [*FIRST_VALUES, "metageneration", "bucket"]


# ------------------------------------------------------------- notifications

def notifications(events: DataFrame) -> DataFrame:
    """Per event_id: values of the earliest delivery, delivery span and count."""
    agg = events.groupBy("event_id").agg(
        F.min_by(F.struct(*NOTIFICATION_VALUES), F.col("delivered_at")).alias("first"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("event_id", *[F.col(f"first.{c}").alias(c) for c in NOTIFICATION_VALUES],
                      "first_delivered_at", "last_delivered_at", "deliveries")


def notifications_stream(events: DataFrame, out_path: str, checkpoint: str):
    """Update-mode stream of per-notification aggregates into a changelog."""
    return update_changelog(notifications(events), out_path, checkpoint)


def notifications_view(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_view(spark, out_path, ["event_id"])


# ----------------------------------------------------------------- audit table

def audit_arrivals(notes: DataFrame) -> DataFrame:
    """Audit rows from current notifications."""
    return notes.select("event_id", "event_type", "object_name",
                        F.substring_index(F.col("object_name"), "/", -1).alias("file_name"),
                        "generation", "size_bytes", "updated",
                        "first_delivered_at", "last_delivered_at", "deliveries")


# ----------------------------------------------------------------- per hour

def hourly_counts(notes: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of ``updated``: notifications and bytes per event type."""
    return notes.groupBy(F.window("updated", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes")
    ).select(F.col("w.start").alias("hour_start"), "event_type", "notifications", "bytes")


def hourly_counts_stream(events: DataFrame, out_path: str, checkpoint: str):
    """Low-latency windowed counts with window state in the checkpoint.

    Exact when redeliveries repeat their values (the first delivery seen
    stands for the notification); :func:`hourly_counts` over the
    notification view is exact in every case.
    """
    once = events.dropDuplicates(["event_id"])
    return update_changelog(hourly_counts(once), out_path, checkpoint)


ARRIVALS_PER_HOUR_SQL = r"""
WITH n AS (SELECT event_id, arg_min(event_type, delivered_at) AS event_type,
                  arg_min(updated, delivered_at) AS updated, arg_min(size_bytes, delivered_at) AS size_bytes
           FROM arrival_events GROUP BY event_id)
SELECT date_trunc('hour', updated) AS hour_start, event_type, count(*) AS notifications,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
FROM n GROUP BY ALL
"""


# ------------------------------------------------------------- object state

def object_state(notes: DataFrame) -> DataFrame:
    """Per object: the notification with the greatest (updated, generation, metageneration, type)."""
    order = F.struct("updated", "generation", "metageneration", "event_type")
    last = F.max_by(F.struct("generation", "size_bytes", "event_type", "updated"), order)
    return notes.groupBy("object_name").agg(last.alias("l"), F.count(F.lit(1)).alias("notifications")) \
        .select("object_name", F.col("l.generation").alias("generation"),
                F.col("l.size_bytes").alias("size_bytes"),
                (~F.col("l.event_type").isin("delete", "archive")).alias("exists"),
                F.col("l.updated").alias("last_change"), "notifications")


CURRENT_OBJECT_STATE_SQL = r"""
WITH n AS (SELECT event_id, arg_min(event_type, delivered_at) AS event_type,
                  arg_min(object_name, delivered_at) AS object_name,
                  arg_min(generation, delivered_at) AS generation,
                  arg_min(metageneration, delivered_at) AS metageneration,
                  arg_min(size_bytes, delivered_at) AS size_bytes,
                  arg_min(updated, delivered_at) AS updated
           FROM arrival_events GROUP BY event_id),
r AS (SELECT *, row_number() OVER (PARTITION BY object_name
                 ORDER BY updated DESC, generation DESC, metageneration DESC, event_type DESC) AS rn,
             count(*) OVER (PARTITION BY object_name) AS notifications FROM n)
SELECT object_name, generation, size_bytes, event_type NOT IN ('delete', 'archive') AS "exists",
       updated AS last_change, notifications
FROM r WHERE rn = 1
"""


# ------------------------------------------------------------ latency alerts

DEFAULT_THRESHOLD_SECONDS = 15 * 60


def latency_alerts(notes: DataFrame, threshold_seconds: int = DEFAULT_THRESHOLD_SECONDS) -> DataFrame:
    """Notifications first delivered more than ``threshold_seconds`` after the change.

    Over the current notifications, so an earlier delivery that arrives late
    withdraws an alert raised on a later one.
    """
    micros = F.unix_micros("first_delivered_at") - F.unix_micros("updated")
    return (notes.where(micros > threshold_seconds * 1_000_000)
                 .select("event_id", "event_type", "object_name", "updated", "first_delivered_at",
                         F.floor(micros / 1_000_000).cast("bigint").alias("latency_seconds")))


DELIVERY_LATENCY_ALERTS_SQL = r"""
WITH n AS (SELECT event_id, arg_min(event_type, delivered_at) AS event_type,
                  arg_min(object_name, delivered_at) AS object_name,
                  arg_min(updated, delivered_at) AS updated, min(delivered_at) AS first_delivered_at
           FROM arrival_events GROUP BY event_id)
SELECT event_id, event_type, object_name, updated, first_delivered_at,
       CAST(floor((epoch_us(first_delivered_at) - epoch_us(updated)) / 1000000) AS BIGINT) AS latency_seconds
FROM n WHERE epoch_us(first_delivered_at) - epoch_us(updated) > 900 * 1000000
"""


# ------------------------------------------------------------ activity sessions

DEFAULT_GAP_MINUTES = 10


def activity_sessions(notifications: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Sessions per object: a gap above ``gap_minutes`` starts a new one.

    Takes one row per notification. Those in one time slot as wide as the gap always belong together,
    so they are first reduced to one row per object and slot. Only these rows
    are put in order, however many notifications an object has.
    """
    gap = gap_minutes * 60 * 1_000_000
    slots = notifications.groupBy("object_name", F.floor(F.unix_micros("updated") / gap).alias("slot")).agg(
        F.min("updated").alias("first"), F.max("updated").alias("last"), F.count("event_id").alias("n"))
    in_order = Window.partitionBy("object_name").orderBy("slot")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (slots.withColumn("starts", F.coalesce(quiet > gap, F.lit(True)).cast("int"))
                 .withColumn("session", F.sum("starts").over(in_order))
                 .groupBy("object_name", "session").agg(
                     F.min("first").alias("session_start"),
                     (F.max("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                     F.sum("n").alias("notifications"))
                 .drop("session"))


OBJECT_ACTIVITY_SESSIONS_SQL = r"""
WITH n AS (SELECT event_id, arg_min(object_name, delivered_at) AS object_name,
                  arg_min(updated, delivered_at) AS updated FROM arrival_events GROUP BY event_id),
m AS (SELECT *, CASE WHEN epoch_us(updated) - epoch_us(lag(updated) OVER w) <= 600000000 THEN 0 ELSE 1 END AS new
      FROM n WINDOW w AS (PARTITION BY object_name ORDER BY updated, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY object_name ORDER BY updated, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM m)
SELECT object_name, min(updated) AS session_start, max(updated) + INTERVAL 10 MINUTES AS session_end,
       count(DISTINCT event_id) AS notifications
FROM s GROUP BY object_name, session
"""

AUDIT_ARRIVALS_SQL = r"""
SELECT event_id, arg_min(event_type, delivered_at) AS event_type,
       arg_min(object_name, delivered_at) AS object_name,
       regexp_extract(arg_min(object_name, delivered_at), '[^/]*$') AS file_name,
       arg_min(generation, delivered_at) AS generation, arg_min(size_bytes, delivered_at) AS size_bytes,
       arg_min(updated, delivered_at) AS updated, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at, count(*) AS deliveries
FROM arrival_events GROUP BY event_id
"""


# ------------------------------------------------------- folder entry points

def current_notifications(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the notification stream over a data folder to completion; return the view."""
    root = scratch_path(spark, "arrival-notifications")
    events = table_stream(spark, table_path(data_dir, "arrival_events"), max_files)
    run_available_now(notifications_stream(events, f"{root}/out", f"{root}/checkpoint"))
    return notifications_view(spark, f"{root}/out")


def audit_arrivals_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_arrivals(current_notifications(spark, data_dir))


def arrivals_per_hour_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_counts(current_notifications(spark, data_dir))


def current_object_state_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_state(current_notifications(spark, data_dir))


def delivery_latency_alerts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_alerts(current_notifications(spark, data_dir))


def object_activity_sessions_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_sessions(current_notifications(spark, data_dir))
