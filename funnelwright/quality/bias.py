"""Bias in the funnel rates caused by known data-quality issues."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from funnelwright.definitions import RUN_TIME, UNKNOWN_CHANNEL
from funnelwright.functions.columns import explode_rows, flag, total
from funnelwright.operators.outcomes import unpivot_outcomes, count_outcomes
from funnelwright.operators.skew import salted_lookup_join
from funnelwright.plans.gold import (
    with_milestone_weights,
    milestone_aggregates,
    with_funnel_columns,
)
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import EVENT_KEY


def quality_bias_check(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare each outcome's rate with and without the users affected by a data-quality issue."""
    layers = Layers(spark, source, run_time)
    return bias_by_issue(with_event_quality_stats(layers))


def with_event_quality_stats(layers: Layers) -> DataFrame:
    """Return gold rows with each user's `first_event_at` and `most_copies` (max rows per event).

    If gold is not materialized, its milestones are computed in the same aggregation so that events
    are parsed only once.
    """
    event_counts = layers.valid_events.groupBy(*EVENT_KEY).count()
    quality_aggs = [
        F.min("event_ts").alias("first_event_at"),
        F.max("count").alias("most_copies"),
    ]
    if layers.is_stored("gold_user_metrics"):
        user_stats = event_counts.groupBy("user_id").agg(*quality_aggs)
        return salted_lookup_join(
            layers.outcomes, user_stats, "user_id", "left", layers.repeated_users
        )
    weighted_events = with_milestone_weights(
        event_counts, layers.all_signups, layers.busy_users, keep=["count"]
    )
    user_stats = weighted_events.groupBy("user_id").agg(
        *milestone_aggregates(), *quality_aggs
    )
    users = salted_lookup_join(
        layers.profiles, user_stats, "user_id", "left", layers.repeated_users
    )
    return with_funnel_columns(users, "first_event_at", "most_copies")


def bias_by_issue(users: DataFrame) -> DataFrame:
    """Return rates per issue and outcome; `bias` is the overall rate minus the unaffected rate."""
    issues = {
        "presignup_events": flag(col("first_event_at") < col("signup_at")),
        "duplicate_events": flag(col("most_copies") > 1),
        "anomalous_subscription": flag(col("has_anomalous_subscription") == 1),
        "unknown_channel": flag(col("acquisition_channel") == UNKNOWN_CHANNEL),
    }
    issues["any"] = greatest(*issues.values())
    outcome_counts = count_outcomes(users.withColumns(issues), *issues)
    # A zero-user placeholder row keeps every issue in the report even when gold is empty.
    placeholder = users.sparkSession.range(1).select(lit(0).alias("users"))

    is_affected = col("affected") == 1
    return (
        unpivot_outcomes(
            outcome_counts.unionByName(placeholder, allowMissingColumns=True)
        )
        .select(
            "*",
            explode_rows(
                {"issue": lit(name), "affected": col(name)} for name in issues
            ),
        )
        .groupBy("issue", "metric")
        .agg(
            total("users", where=is_affected).alias("affected_users"),
            _rate(lit(True)).alias("rate_all"),
            _rate(is_affected).alias("rate_affected"),
            _rate(~is_affected).alias("rate_unaffected"),
        )
        .withColumn("bias", col("rate_all") - col("rate_unaffected"))
    )


def _rate(condition: Column) -> Column:
    return try_divide(
        total("successes", where=condition), total("users", where=condition)
    )
