"""Visits from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.sources.tables import load


def event_sessions(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each user's events grouped into sessions that end after ``idle_minutes`` without one.

    An event exactly ``idle_minutes`` after the one before still belongs to
    its session.
    ``steps`` lists the known event types in order of time, event id and
    type. Events that repeat another one exactly count once; those without a
    user or time belong to no session.
    """
    rows = events.filter("user_id is not null and ts is not null").distinct()
    session = F.session_window("ts", f"{idle_minutes} minutes")
    found = rows.groupBy("user_id", session.alias("session")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.sort_array(F.collect_list(F.when(F.col("event_type").isNotNull(), F.struct("ts", "event_id", "event_type"))))
        .alias("steps"))
    return found.select("user_id", "session_start", "session_end", "events", F.col("steps.event_type").alias("steps"))


def event_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_sessions(load(spark, source_dir, "events"))


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens FROM e),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY ts) AS nth FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       coalesce(list(event_type ORDER BY ts, event_id, event_type) FILTER (WHERE event_type IS NOT NULL), []) AS steps
FROM s GROUP BY user_id, nth
"""
