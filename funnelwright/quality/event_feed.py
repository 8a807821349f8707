"""Event feed health checks: missing user ids, duplicates, pre-signup events, volume anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.text import is_blank
from funnelwright.functions.times import time_format
from funnelwright.operators.calendar import fill_missing_dates
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import (
    EVENT_KEY,
    is_timestamp_in_range,
    with_parsed_timestamp,
)

BASELINE_DAYS = 28
ANOMALY_Z_SCORE = 3.0


def missing_user_share(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Measure the share of raw events without a user id, by day and overall, to find outages."""
    return missing_users_by_day(Layers(spark, source, run_time).bronze_events, run_time)


def raw_duplicate_events(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the retries removed by deduplication and their session id conflicts, per event type."""
    return duplicates_by_type(Layers(spark, source, run_time).valid_events)


def presignup_event_share(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the share of events that precede the user's first signup, per event type."""
    return presignup_share(Layers(spark, source, run_time).events_with_signup)


def event_volume_anomalies(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Flag days whose event volume deviates from the trailing four-week baseline."""
    return detect_volume_anomalies(Layers(spark, source, run_time).silver_events)


def event_time_formats(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the timestamp formats that clients send and the share of events dropped for each."""
    return parse_counts_by_time_format(
        Layers(spark, source, run_time).bronze_events, run_time
    )


def parse_counts_by_time_format(raw_events: DataFrame, run_time: datetime) -> DataFrame:
    """Count total, parseable and in-range event timestamps per format."""
    return (
        with_parsed_timestamp(raw_events)
        .groupBy(time_format("event_ts").alias("time_format"))
        .agg(
            count("*").alias("events"),
            count("instant").alias("readable_events"),
            count_if(is_timestamp_in_range("instant", run_time)).alias(
                "plausible_events"
            ),
        )
        .withColumn("lost_share", 1 - col("plausible_events") / col("events"))
    )


def missing_users_by_day(raw_events: DataFrame, run_time: datetime) -> DataFrame:
    """Count missing user ids per `scope`: each day, undated (invalid timestamp), and total."""
    event_date = when(
        is_timestamp_in_range("instant", run_time), col("instant").cast("date")
    )
    scope = (
        when(grouping("event_date") == 1, "total")
        .when(col("event_date").isNull(), "undated")
        .otherwise("day")
    )
    return (
        with_parsed_timestamp(raw_events)
        .groupBy(event_date.alias("event_date"))
        .agg(count("*").alias("rows"), count_if(is_blank("user_id")).alias("missing"))
        .rollup("event_date")
        .agg(
            scope.alias("scope"),
            F.sum("rows").alias("events"),
            F.sum("missing").alias("missing_user_events"),
            (F.sum("missing") / F.sum("rows")).alias("missing_share"),
        )
        .select("scope", "event_date", "events", "missing_user_events", "missing_share")
    )


def duplicates_by_type(valid_events: DataFrame) -> DataFrame:
    """Summarize duplicate groups per event type; a null session id counts as a distinct value."""
    session = struct("session_id")
    return (
        valid_events.groupBy(*EVENT_KEY)
        .agg(
            count("*").alias("copies"),
            (F.min(session) != F.max(session)).alias("unstable"),
        )
        .groupBy("event_type")
        .agg(
            F.sum("copies").alias("valid_rows"),
            count_if(col("copies") > 1).alias("duplicate_groups"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            count_if("unstable").alias("unstable_session_groups"),
        )
    )


def presignup_share(events_with_signup: DataFrame) -> DataFrame:
    """Count events strictly before `signup_at` and their distinct users, per event type."""
    is_presignup = col("event_ts") < col("signup_at")
    return (
        events_with_signup.groupBy("event_type")
        .agg(
            count("*").alias("events"),
            count_if(is_presignup).alias("presignup_events"),
            count_distinct(when(is_presignup, col("user_id"))).alias("presignup_users"),
        )
        .withColumn("presignup_share", col("presignup_events") / col("events"))
    )


def detect_volume_anomalies(
    events: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = ANOMALY_Z_SCORE,
) -> DataFrame:
    """Compute each calendar day's event count and its z-score against a full trailing window."""
    baseline = Window.orderBy("event_date").rowsBetween(-baseline_days, -1)
    has_full_window = count("*").over(baseline) == baseline_days
    z_score = try_divide(col("events") - col("baseline_mean"), "baseline_stddev")
    daily_counts = events.groupBy("event_date").agg(count("*").alias("events"))
    return (
        fill_missing_dates(daily_counts, "event_date")
        .withColumn(
            "baseline_mean", when(has_full_window, avg("events").over(baseline))
        )
        .withColumn(
            "baseline_stddev",
            when(has_full_window, stddev_samp("events").over(baseline)),
        )
        .withColumn("z_score", z_score)
        .withColumn("is_anomaly", coalesce(F.abs("z_score") > threshold, lit(False)))
    )
