"""Streaming hourly counts, sessions and milestones.

Events are deduplicated in streaming state, however late their retries arrive. Each batch's new
events are then aggregated and merged into only the affected rows of the target table.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from funnelwright.definitions import SESSION_GAP
from funnelwright.functions.columns import explode_rows
from funnelwright.functions.times import DAY, HOUR, time_bucket_start
from funnelwright.operators.runs import assign_run_ids, bucket_events_by_time
from funnelwright.operators.signup_pairs import Signups
from funnelwright.plans.gold import compute_milestones
from funnelwright.plans.silver import (
    EVENT_KEY,
    first_signups,
    get_signup_times,
    valid_events,
)
from funnelwright.sources.exports import FILES_PER_BATCH, read_export, stream_export
from funnelwright.sources.scratch import staged
from funnelwright.sources.warehouse import (
    CHANGE_COLUMN,
    DELETE,
    INSERT,
    Layout,
    Progress,
    Table,
    Warehouse,
)
from funnelwright.streaming.runner import (
    PARTITION_COLUMN,
    RunTime,
    resolve_run_time,
    deduplicate_stream,
    upsert_aggregates,
    build_partition_filter,
    run_exactly_once,
)

USER_BUCKETS = 64

_MILESTONE_MERGE_AGGREGATES = {
    "activated_at": F.min,
    "trial_started_at": F.min,
    "retained_7d": F.max,
    "event_depth_48h": F.sum,
    "last_event_at": F.max,
}


def stream_hourly_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: RunTime = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain exact counts of events and distinct users per hour and event type.

    Each event also emits a row marking its user as active in that hour. Both kinds of row are
    deduplicated across batches, so distinct user counts are additive, just like event counts.
    """
    table = Warehouse(spark, output)["hourly_activity"]
    event_and_user_rows = explode_rows(
        [
            {"is_event": lit(True), "moment": col("event_ts")},
            {"is_event": lit(False), "moment": time_bucket_start("event_ts", HOUR)},
        ]
    )
    events = _stream_valid_events(
        spark, source, resolve_run_time(run_time, every), files_per_batch
    )
    deduplicated = deduplicate_stream(
        events.select("user_id", "event_type", event_and_user_rows)
    )

    def upsert_counts(batch: DataFrame, progress: Progress) -> None:
        counts = batch.groupBy(
            time_bucket_start("moment", HOUR).alias("hour_start"), "event_type"
        ).agg(
            count_if("is_event").alias("events"),
            count_if(~col("is_event")).alias("users"),
        )
        aggregates = {"events": F.sum, "users": F.sum}
        day = col("hour_start").cast("date")
        upsert_aggregates(
            table, counts, ["hour_start", "event_type"], aggregates, day, progress
        )

    return run_exactly_once(deduplicated, table, upsert_counts, every)


def stream_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: RunTime = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Sessionize the event stream; a late event may extend a session or merge two sessions."""
    table = Warehouse(spark, output)["live_sessions"]
    deduplicated = deduplicate_stream(
        _stream_valid_events(
            spark, source, resolve_run_time(run_time, every), files_per_batch
        )
    )
    return run_exactly_once(deduplicated, table, partial(extend_sessions, table), every)


def stream_user_milestones(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: RunTime = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain each user's activation, trial start, retention and 48-hour event depth."""
    table = Warehouse(spark, output)["user_milestones"]
    deduplicated = deduplicate_stream(
        _stream_valid_events(
            spark, source, resolve_run_time(run_time, every), files_per_batch
        )
    )
    users = get_signup_times(read_export(spark, source, "raw_users"))
    with staged(spark, first_signups(users)) as signups:

        def upsert_milestones(events: DataFrame, progress: Progress) -> None:
            milestones = compute_milestones(events, Signups(signups, crowded=None))
            bucket = pmod(xxhash64("user_id"), lit(USER_BUCKETS))
            upsert_aggregates(
                table,
                milestones,
                ["user_id"],
                _MILESTONE_MERGE_AGGREGATES,
                bucket,
                progress,
            )

        return run_exactly_once(deduplicated, table, upsert_milestones, every)


def extend_sessions(table: Table, events: DataFrame, progress: Progress) -> None:
    """Merge previously unprocessed events into the table, replacing the affected sessions.

    Sessions are partitioned by end date; those longer than a day go in the null partition.
    """
    intervals = (
        bucket_events_by_time(events, SESSION_GAP)
        .drop("slot")
        .withColumn("is_new", lit(True))
    )
    if table.exists():
        start_date = (col("event_ts") - lit(SESSION_GAP)).cast("date")
        end_date = (col("event_ts") + lit(SESSION_GAP + DAY)).cast("date")
        days = events.select(
            explode(sequence(start_date, end_date)).alias(PARTITION_COLUMN)
        )
        partition_filter = build_partition_filter(days) | col(PARTITION_COLUMN).isNull()
        existing = table.read(
            events.select("user_id").distinct(), within=partition_filter
        ).drop(PARTITION_COLUMN)
        intervals = intervals.unionByName(existing.withColumn("is_new", lit(False)))

    affected = (
        assign_run_ids(intervals, "session_start", "session_end", SESSION_GAP)
        .withColumn(
            "is_touched", F.max("is_new").over(Window.partitionBy("user_id", "run"))
        )
        .filter("is_touched")
    )
    merged = affected.groupBy("user_id", "run").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        lit(INSERT).alias(CHANGE_COLUMN),
    )
    superseded = affected.filter(~col("is_new")).withColumn(CHANGE_COLUMN, lit(DELETE))
    is_short = col("session_end") - col("session_start") <= lit(DAY)
    day = when(is_short, col("session_end").cast("date"))
    changes = merged.union(superseded.select(*merged.columns))
    changes = changes.drop("run").withColumn(PARTITION_COLUMN, day)
    table.apply(
        changes,
        ["user_id", "session_start"],
        progress,
        Layout(PARTITION_COLUMN, "user_id"),
    )


def _stream_valid_events(
    spark: SparkSession, source: str, run_time: Column, files_per_batch: int
) -> DataFrame:
    raw_events = stream_export(spark, source, "raw_events", files_per_batch)
    return valid_events(raw_events, run_time).select(*EVENT_KEY)
