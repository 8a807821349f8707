"""Onboarding behaviour and its relationship to activation, retention and payment."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    col,
    collect_list,
    count,
    desc,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from funnelwright.definitions import ACTIVATION_EVENT, RUN_TIME
from funnelwright.functions.columns import flag
from funnelwright.functions.times import DAY, TimeRange
from funnelwright.operators.skew import HotKeys, salted_lookup_join
from funnelwright.plans.gold import deduplicate_users
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise

PATH_LENGTH = 5
TOP_PATHS = 50
FIRST_DAY = TimeRange(timedelta(0), DAY)


def onboarding_paths(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find the most common first steps after signup and how often each leads to activation."""
    return get_top_paths(Layers(spark, source, run_time).events_with_signup)


def activation_proxy_comparison(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test whether another first-day event is a better activation proxy than the quiz."""
    layers = Layers(spark, source, run_time)
    return compare_early_events(layers.outcomes, layers.activity, layers.busy_users)


def get_top_paths(
    events_with_signup: DataFrame,
    path_length: int = PATH_LENGTH,
    top_n: int = TOP_PATHS,
) -> DataFrame:
    """Return the `top_n` most common sequences of the first `path_length` event types since signup.

    Spark also applies the rank limit before the shuffle, so a high-volume user contributes only a
    few rows per task. Quizzes are ranked separately so the same pass detects later activation.
    """
    event_window = Window.partitionBy("user_id", "is_quiz").orderBy(
        "event_ts", "event_type"
    )
    ordered_types = sort_array(collect_list(struct("event_ts", "event_type")))[
        "event_type"
    ]
    popularity_order = [desc("users"), asc("path")]
    return (
        events_with_signup.filter(col("event_ts") >= col("signup_at"))
        .withColumn("is_quiz", flag(col("event_type") == ACTIVATION_EVENT))
        .withColumn("place", row_number().over(event_window))
        .filter(col("place") <= path_length)
        .groupBy("user_id")
        .agg(
            array_join(F.slice(ordered_types, 1, path_length), " > ", "(none)").alias(
                "path"
            ),
            F.max("is_quiz").alias("activated"),
        )
        .groupBy("path")
        .agg(count("*").alias("users"), avg("activated").alias("activation_rate"))
        .orderBy(*popularity_order)
        .limit(top_n)
        .withColumn("path_rank", row_number().over(Window.orderBy(*popularity_order)))
        .select("path", "path_rank", "users", "activation_rate")
    )


def compare_early_events(
    gold: DataFrame, events: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compare retention and paid rates of users with and without each first-day event type."""
    users_with_signup = deduplicate_users(gold, "retained_7d", "paid").filter(
        col("signup_at").isNotNull()
    )
    users = materialise(users_with_signup, "outcomes")
    outcome_counts = struct(
        count("*").alias("users"),
        F.sum("retained_7d").alias("retention"),
        F.sum("paid").alias("paid"),
    )
    counts_by_event = (
        salted_lookup_join(
            events.filter(col("event_type").isNotNull()), users, "user_id", hot=hot_keys
        )
        .filter(FIRST_DAY.holds("event_ts", "signup_at"))
        .select("user_id", "event_type", "retained_7d", "paid")
        .distinct()
        .groupBy("event_type")
        .agg(outcome_counts.alias("doers"))
        .withColumn("everyone", users.agg(outcome_counts).scalar())
    )
    with_event = col("doers")
    totals = col("everyone")
    users_without = totals["users"] - with_event["users"]
    rates = []
    for metric in ("retention", "paid"):
        rates.append((with_event[metric] / with_event["users"]).alias(f"{metric}_with"))
        rates.append(
            try_divide(totals[metric] - with_event[metric], users_without).alias(
                f"{metric}_without"
            )
        )
    return counts_by_event.select(
        "event_type",
        with_event["users"].alias("users_with"),
        users_without.alias("users_without"),
        *rates,
    )
