"""Active user counts, growth accounting and cohort retention.

Each job first aggregates events to one row per user and day or week. This limits skew: the rows
a task receives for one user are bounded by the date range, regardless of event volume.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.times import WEEK, elapsed, slot, week_start
from funnelwright.operators.calendar import fill_missing_dates
from funnelwright.plans.layers import Layers

ACTIVE_WINDOWS = (1, 7, 28)


def active_users_daily(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report exact daily, 7-day and 28-day active users and their stickiness for every day."""
    return compute_rolling_active_users(Layers(spark, source, run_time).activity)


def weekly_growth_accounting(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Split each week's active users into new, retained and returning, and count lapsed users."""
    return compute_growth_accounting(Layers(spark, source, run_time).activity)


def cohort_retention_matrix(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the share of each weekly signup cohort that is active in each week since signup."""
    layers = Layers(spark, source, run_time)
    return build_retention_matrix(layers.activity, layers.signups)


def compute_rolling_active_users(events: DataFrame) -> DataFrame:
    """Count distinct users in trailing windows without exploding each user-day into every window.

    Users are counted by their most recent active day, so each active day applies until their next.
    User-days are aggregated by date and that duration, and only the counts are exploded by date.
    """
    max_window_days = max(ACTIVE_WINDOWS)
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    window_counts = [
        F.sum(when(col("age") < days, col("count")).otherwise(0)).alias(
            f"users_{days}d"
        )
        for days in ACTIVE_WINDOWS
    ]
    daily_counts = (
        events.select("user_id", col("event_ts").cast("date").alias("day"))
        .distinct()
        .withColumn(
            "lasts", least(datediff(next_active_day, "day"), lit(max_window_days))
        )
        .groupBy("day", "lasts")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", col("age")).alias("event_date"))
        .agg(*window_counts)
    )
    last_day = F.max(when(col("users_1d") > 0, col("event_date"))).over(
        Window.partitionBy()
    )
    return (
        fill_missing_dates(daily_counts, "event_date")
        .withColumn("observed", col("event_date") <= last_day)
        .filter("observed")
        .drop("observed")
        .withColumn("stickiness", try_divide("users_1d", f"users_{max_window_days}d"))
    )


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Return user counts for every week from the first event to the last. Weeks start on Sunday."""
    previous_week = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    gap_days = col("days_away")
    weekly_counts = (
        events.select("user_id", week_start("event_ts").alias("week_start"))
        .distinct()
        .withColumn("days_away", datediff("week_start", previous_week))
        .groupBy("week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == WEEK.days).alias("retained_users"),
            count_if(gap_days > WEEK.days).alias("returning_users"),
        )
    )
    previous_active_users = lag("active_users", default=0).over(
        Window.orderBy("week_start")
    )
    return fill_missing_dates(weekly_counts, "week_start", WEEK.days).withColumn(
        "lapsed_users", previous_active_users - col("retained_users")
    )


def build_retention_matrix(events: DataFrame, signups: DataFrame) -> DataFrame:
    """Count active users by cohort and week since signup; week 0 starts at each user's signup.

    A fixed 168-hour bucket overlaps at most two signup-relative weeks, and its first and last
    events determine in which of them the user was active. Only those two timestamps are joined.
    """
    cohorts = signups.withColumn(
        "signup_week", week_start("signup_at").cast("timestamp_ntz")
    )
    cohort_sizes = cohorts.groupBy("signup_week").agg(count("*").alias("cohort_users"))
    return (
        events.groupBy("user_id", slot("event_ts", WEEK))
        .agg(array(F.min("event_ts"), F.max("event_ts")).alias("ends"))
        .join(cohorts, "user_id")
        .withColumn("event_ts", explode("ends"))
        .filter(col("event_ts") >= col("signup_at"))
        .withColumn("week_number", elapsed("signup_at", "event_ts", WEEK).cast("int"))
        .groupBy("signup_week", "week_number")
        .agg(count_distinct("user_id").alias("active_users"))
        .join(cohort_sizes, "signup_week")
        .select("signup_week", "week_number", "cohort_users", "active_users")
        .withColumn("retention_rate", col("active_users") / col("cohort_users"))
    )
