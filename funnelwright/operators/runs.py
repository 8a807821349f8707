"""Gaps-and-islands grouping of a user's intervals into runs, such as sessions or paid periods."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from funnelwright.functions.times import slot


def bucket_events_by_time(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events per user and time bucket of width `gap`. No bucket can span two sessions."""
    return events.groupBy("user_id", slot("event_ts", gap).alias("slot")).agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        count("*").alias("events"),
    )


def assign_run_ids(
    intervals: DataFrame, start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Add `run`, a 1-based id per user, and `previous_end`, the latest end of the preceding rows.

    An interval begins a new run when it starts more than `max_gap` after all earlier ones ended.
    Each user's intervals are sorted in one task, so callers pre-aggregate them to one per day or
    time bucket. The row count is then bounded by the date range, however active the user is.
    """
    user_window = Window.partitionBy("user_id").orderBy(start_col, end_col)
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new_run = col(start_col) - col("previous_end") > lit(max_gap)
    return intervals.withColumn(
        "previous_end", F.max(end_col).over(preceding_window)
    ).withColumn("run", count(when(is_new_run, 1)).over(running_window) + 1)
