"""Consistency checks within and across records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from funnelwright.functions.columns import flag
from funnelwright.functions.text import folded, has_text
from funnelwright.operators.skew import salted_lookup_join
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import get_first_presignup_clicks


def utm_mismatch_share(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often a user's `utm_source` differs from that of their first pre-signup click."""
    layers = Layers(spark, source)
    return count_channel_mismatches(layers.bronze_users, layers.silver_marketing_clicks)


def subscription_date_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """List subscriptions that end before they start or start before signup, for billing."""
    return find_invalid_subscription_dates(Layers(spark, source).silver_subscriptions)


def count_channel_mismatches(bronze_users: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count mismatches per user channel, ignoring case; the null-channel row is the grand total."""
    users_with_source = bronze_users.filter(
        has_text("user_id") & has_text("utm_source")
    )
    first_clicks = get_first_presignup_clicks(bronze_users, clicks).filter(
        col("click_source") != ""
    )
    return (
        salted_lookup_join(users_with_source, first_clicks, "user_id")
        .select(
            folded("utm_source").alias("user_source"),
            (folded("utm_source") != folded("click_source")).alias("differs"),
        )
        .rollup("user_source")
        .agg(
            count("*").alias("compared_users"),
            count_if("differs").alias("mismatched_users"),
        )
        .withColumn("mismatch_share", col("mismatched_users") / col("compared_users"))
    )


def find_invalid_subscription_dates(subscriptions: DataFrame) -> DataFrame:
    """Return the silver subscriptions that fail either date check, with a flag for each check."""
    return subscriptions.select(
        "subscription_id",
        "user_id",
        "invoice_id",
        "start_date",
        "end_date",
        col("is_anomalous").alias("starts_before_signup"),
        flag(col("end_date") < col("start_date")).alias("ends_before_start"),
    ).filter((col("starts_before_signup") == 1) | (col("ends_before_start") == 1))
