"""Data-quality audit: counts of rows with unmatched join keys or out-of-order timestamps."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit

from funnelwright.definitions import BEFORE_SIGNUP, RUN_TIME
from funnelwright.functions.columns import total
from funnelwright.functions.text import is_blank
from funnelwright.operators.signup_pairs import Signups, count_signup_pairs
from funnelwright.operators.skew import HotKeys
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import EVENT_KEY


def data_quality_audit(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count orphans, missing user ids, pre-signup activity, duplicates and attribution sources.

    Returns (`metric`, `value`) rows. The audit is informational; its counts never fail a run.
    """
    return audit_layers(Layers(spark, source, run_time))


def audit_layers(layers: Layers) -> DataFrame:
    """Compute all audit metrics and union them into one DataFrame."""
    events = layers.silver_events
    flags = layers.silver_feature_flags
    reports = [
        count_activity_without_signup(
            events, flags, layers.all_signups, layers.busy_users_in(flags)
        ),
        count_missing_user_ids(layers.bronze_events, "null_user_events"),
        count_subscriptions_before_signup(layers.subscription_starts),
        duplicate_events(events),
        count_missing_user_ids(
            layers.silver_marketing_clicks, "unlinked_marketing_clicks"
        ),
        count_attribution_sources(layers.silver_users),
    ]
    return reduce(DataFrame.union, reports)


def count_missing_user_ids(df: DataFrame, metric: str) -> DataFrame:
    """Count the rows with a blank user id."""
    return _metric(df, metric, count_if(is_blank("user_id")))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Count rows beyond the first per user, type and timestamp; null if there are no duplicates."""
    duplicate_groups = events.groupBy(*EVENT_KEY).count().filter(col("count") > 1)
    return _metric(duplicate_groups, "duplicate_event_rows", F.sum(col("count") - 1))


def count_activity_without_signup(
    events: DataFrame,
    flags: DataFrame,
    signups: Signups,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Count orphan events and (event or flag exposure, later signup) pairs in a single join."""
    activity = events.select("user_id", "event_ts", lit(True).alias("is_event")).union(
        flags.select("user_id", "exposed_at", lit(False))
    )
    is_event = col("is_event")
    counts = {
        "orphan_events": count_if(is_event & col("is_orphan")),
        "events_before_signup": total("early", where=is_event),
        "flag_exposures_before_signup": total("early", where=~is_event),
    }
    time_windows = {"early": BEFORE_SIGNUP}
    return (
        count_signup_pairs(
            activity, signups, "event_ts", time_windows, hot_keys, "left"
        )
        .agg(*(count.alias(metric) for metric, count in counts.items()))
        .unpivot([], list(counts), "metric", "value")
    )


def count_subscriptions_before_signup(subscription_starts: DataFrame) -> DataFrame:
    """Count (silver subscription, later signup date) pairs that share a user id.

    Silver stores each term once per registration, and each of those rows pairs with every later
    signup.
    """
    pair_count = col("copies") * col("is_anomalous") * col("registrations")
    return _metric(subscription_starts, "subscription_anomalies", total(pair_count))


def count_attribution_sources(users: DataFrame) -> DataFrame:
    """Count users by the source of their channel attribution."""
    metric = concat(lit("origin_"), "utm_source_origin")
    return users.groupBy(metric.alias("metric")).agg(F.count("*").alias("value"))


def _metric(df: DataFrame, name: str, agg_expr: Column) -> DataFrame:
    return df.agg(lit(name).alias("metric"), agg_expr.alias("value"))
