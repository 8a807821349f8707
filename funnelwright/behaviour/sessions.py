"""Sessionisation by inactivity gap, since client-provided session ids are unstable.

Neither job sorts all of a user's events in one task: a shared account can produce a large share
of all events, in a single unbounded session.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct

from funnelwright.definitions import RUN_TIME, SESSION_GAP
from funnelwright.functions.text import blank_to_null
from funnelwright.functions.times import SECOND, MICROSECOND, elapsed, slot
from funnelwright.operators.ordered import assign_range_blocks, with_running_aggregate
from funnelwright.operators.runs import assign_run_ids, bucket_events_by_time
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise

_EVENT_ORDER = ("event_ts", "event_type")


def event_sessions(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild each user's sessions, with their event counts and entry and exit events."""
    layers = Layers(spark, source, run_time)
    return sessionise(layers.silver_events, activity=layers.activity)


def event_transitions(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report transition probabilities between event types within a session."""
    return transitions(Layers(spark, source, run_time).silver_events)


def sessionise(
    events: DataFrame,
    max_gap: timedelta = SESSION_GAP,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Return one row per user session, in which consecutive events are at most `max_gap` apart.

    Session numbers are assigned to time buckets, then joined to events on user and bucket.
    Retries do not affect session boundaries, so numbering can use non-deduplicated `activity`.
    """
    buckets = bucket_events_by_time(events if activity is None else activity, max_gap)
    session_numbers = assign_run_ids(
        buckets, "session_start", "session_end", max_gap
    ).select("user_id", "slot", col("run").alias("session_number"))
    sort_key = struct(*_EVENT_ORDER)
    return (
        events.withColumn("slot", slot("event_ts", max_gap))
        .join(session_numbers, ["user_id", "slot"])
        .groupBy("user_id", "session_number")
        .agg(
            F.min(sort_key)["event_ts"].alias("session_start"),
            F.max(sort_key)["event_ts"].alias("session_end"),
            count("*").alias("events"),
            F.min(sort_key)["event_type"].alias("entry_type"),
            F.max(sort_key)["event_type"].alias("exit_type"),
            count_distinct(blank_to_null("session_id")).alias("client_sessions"),
        )
    )


def transitions(events: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the transition count, user count and probability per pair of consecutive event types.

    Events are sorted in equal-sized blocks, which split even a burst sharing a single timestamp.
    """
    user_events = events.select("user_id", *_EVENT_ORDER)
    blocks = materialise(
        assign_range_blocks(user_events, "user_id", _EVENT_ORDER), "transitions"
    )
    lag_columns = {"previous": struct(*_EVENT_ORDER)}
    from_type_window = Window.partitionBy("from_type")
    return (
        with_running_aggregate(
            blocks, "user_id", _EVENT_ORDER, F.max, lag_columns, include_current=False
        )
        .withColumn("ticks", elapsed("previous.event_ts", "event_ts", MICROSECOND))
        .filter(col("ticks") <= max_gap // MICROSECOND)
        .withColumn("from_type", col("previous.event_type"))
        .groupBy("from_type", col("event_type").alias("to_type"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("users"),
            (avg("ticks") / (SECOND // MICROSECOND)).alias("mean_gap_seconds"),
        )
        .withColumn(
            "probability",
            col("transitions") / F.sum("transitions").over(from_type_window),
        )
        .select(
            "from_type",
            "to_type",
            "transitions",
            "users",
            "probability",
            "mean_gap_seconds",
        )
    )
