"""QuickStart analyses that account for exposure time, which gold's exposure flag ignores."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import flag
from funnelwright.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    WEEK,
    TimeRange,
    at,
    elapsed,
)
from funnelwright.operators.outcomes import row_count
from funnelwright.operators.skew import HotKeys, salted_lookup_join
from funnelwright.plans.layers import Layers

DAYS_AROUND_EXPOSURE = 7
LANDMARK_HOURS = (0, 1, 6, 24, 72)
FOLLOW_UP = WEEK


def exposure_before_after_activity(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report daily activity for the week before and after the first QuickStart exposure."""
    layers = Layers(spark, source, run_time)
    return compute_activity_around_exposure(
        layers.silver_events,
        layers.silver_quickstart_exposure,
        busy_users=layers.busy_users,
    )


def quickstart_landmark_lift(
    spark: SparkSession,
    source: str,
    run_time: datetime = RUN_TIME,
    landmark_hours: Sequence[int] = LANDMARK_HOURS,
) -> DataFrame:
    """Estimate QuickStart's activation lift using only exposures that precede activation."""
    gold = Layers(spark, source, run_time).outcomes
    return compute_landmark_lift(gold, run_time, landmark_hours)


def compute_activity_around_exposure(
    events: DataFrame,
    exposures: DataFrame,
    days: int = DAYS_AROUND_EXPOSURE,
    busy_users: HotKeys | None = None,
) -> DataFrame:
    """Aggregate activity into 24-hour buckets from `days` before exposure to `days` after.

    Day offset 0 starts at the first exposure.
    """
    exposed = exposures.filter(col("first_exposed_at").isNotNull())
    window_starts = exposed.select(
        "user_id", (col("first_exposed_at") - lit(days * DAY)).alias("watched_from")
    )
    observation_window = TimeRange(timedelta(0), 2 * days * DAY - MICROSECOND)
    day_offset = (elapsed("watched_from", "event_ts", DAY) - days).cast("int")
    activity = (
        salted_lookup_join(
            events.select("user_id", "event_ts"),
            window_starts,
            "user_id",
            hot=busy_users,
        )
        .filter(observation_window.holds("event_ts", "watched_from"))
        .groupBy(day_offset.alias("day_offset"))
        .agg(
            count("*").alias("events"), count_distinct("user_id").alias("active_users")
        )
    )
    return (
        events.sparkSession.range(-days, days)
        .select(col("id").cast("int").alias("day_offset"))
        .withColumn("exposed_users", row_count(exposed))
        .join(activity, "day_offset", "left")
        .fillna(0)
        .withColumn("events_per_user", try_divide("events", "exposed_users"))
    )


def compute_landmark_lift(
    gold: DataFrame, run_time: datetime, hours: Sequence[int]
) -> DataFrame:
    """Compare one-week activation rates among users not yet activated at each landmark.

    Landmarks are `hours` after signup. Users are grouped by whether they had seen QuickStart by
    the landmark, which avoids immortal time bias. Rows are excluded if the follow-up week has not
    ended by `run_time`, or if the user was exposed at an unknown time.
    """
    landmark = col("landmark")
    activated_at = col("activated_at")
    exposed_at = col("quickstart_exposed_at")
    follow_up_end = landmark + lit(FOLLOW_UP)
    exposed_by_landmark = flag(exposed_at <= landmark) == 1
    groups = {"exposed": exposed_by_landmark, "unexposed": ~exposed_by_landmark}
    activated = flag(activated_at <= follow_up_end)
    return (
        gold.filter((col("quickstart_exposed") == 0) | exposed_at.isNotNull())
        .withColumn("landmark_hours", explode(lit(sorted(set(hours)))))
        .withColumn("landmark", col("signup_at") + col("landmark_hours") * lit(HOUR))
        .filter(
            (follow_up_end <= at(run_time))
            & (activated_at.isNull() | (activated_at > landmark))
        )
        .groupBy("landmark_hours")
        .agg(
            *(
                count_if(in_group).alias(f"{group}_users")
                for group, in_group in groups.items()
            ),
            *(
                avg(when(groups[group], activated)).alias(f"{group}_rate")
                for group in groups
            ),
        )
        .withColumn("lift", col("exposed_rate") - col("unexposed_rate"))
    )
