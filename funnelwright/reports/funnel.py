"""Strict-order funnel, time-to-activation and time-to-conversion reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
)

from funnelwright.definitions import RUN_TIME, TRIAL_EVENT
from funnelwright.functions.columns import explode_rows
from funnelwright.functions.times import at
from funnelwright.operators.skew import HotKeys, salted_lookup_join
from funnelwright.operators.survival import kaplan_meier
from funnelwright.plans.gold import deduplicate_users
from funnelwright.plans.layers import Layers

STEPS = ("signup", "activation", "trial", "paid")
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def ordered_funnel(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count users who reach signup, activation, trial and payment in order, per exposure group."""
    layers = Layers(spark, source, run_time)
    return build_strict_funnel(
        layers.outcomes, layers.activity, layers.subscription_terms, layers.busy_users
    )


def activation_time_percentiles(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare time to activation by exposure group, from signup and from QuickStart exposure."""
    return compute_activation_percentiles(Layers(spark, source, run_time).outcomes)


def conversion_survival_curve(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate the share of users who have paid by each day since signup, per exposure group."""
    return estimate_conversion_curve(Layers(spark, source, run_time).profiles, run_time)


def build_strict_funnel(
    gold: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per exposure group and step. Unlike in gold, steps must occur in order."""
    users = deduplicate_users(gold, "exposure_group", "activated_at").filter(
        col("signup_at").isNotNull()
    )
    upper_funnel = users.groupBy("exposure_group").agg(
        count("*").alias("signup"), count("activated_at").alias("activation")
    )
    latest_starts = subscriptions.groupBy("user_id").agg(
        F.max("start_date").alias("last_start")
    )
    lower_funnel = (
        salted_lookup_join(
            events.filter(col("event_type") == TRIAL_EVENT),
            users,
            "user_id",
            hot=hot_keys,
        )
        .filter(col("event_ts") >= col("activated_at"))
        .groupBy("user_id", "exposure_group")
        .agg(F.min("event_ts").cast("date").alias("trial_day"))
        .join(latest_starts, "user_id", "left")
        .groupBy("exposure_group")
        .agg(
            count("*").alias("trial"),
            count_if(col("last_start") >= col("trial_day")).alias("paid"),
        )
    )
    step_rows = explode_rows(
        {
            "step": lit(step_number),
            "step_name": lit(step),
            "users": col(step),
            "step_rate": (
                try_divide(step, prev_step) if prev_step else lit(None).cast("double")
            ),
        }
        for step_number, (prev_step, step) in enumerate(
            zip((None, *STEPS), STEPS), start=1
        )
    )
    counts = upper_funnel.join(lower_funnel, "exposure_group", "left").fillna(0)
    return counts.select("exposure_group", step_rows)


def compute_activation_percentiles(gold: DataFrame) -> DataFrame:
    """Compute exact percentiles from a histogram of whole hours rather than individual rows."""
    measures = ["hours_to_activation", "hours_exposure_to_activation"]
    return (
        gold.unpivot("exposure_group", measures, "measure", "hours")
        .filter(col("hours").isNotNull())
        .groupBy("exposure_group", "measure", "hours")
        .count()
        .groupBy("exposure_group", "measure")
        .agg(
            F.sum("count").alias("users"),
            (F.sum(col("hours") * col("count")) / F.sum("count")).alias("mean_hours"),
            percentile("hours", list(PERCENTILES.values()), col("count")).alias(
                "found"
            ),
        )
        .withColumns({name: col("found")[i] for i, name in enumerate(PERCENTILES)})
        .drop("found")
    )


def estimate_conversion_curve(gold: DataFrame, run_time: datetime) -> DataFrame:
    """Compute the Kaplan-Meier conversion curve, censoring non-paying users at the run date."""
    run_date = at(run_time).cast("date")
    duration_days = greatest(
        datediff(least("paid_at", run_date), "signup_date"), lit(0)
    )
    users = gold.filter(col("signup_date") <= run_date)
    return (
        kaplan_meier(users, "exposure_group", duration_days, col("paid_at") <= run_date)
        .withColumnRenamed("occurrences", "conversions")
        .withColumn("converted_share", 1 - col("surviving_share"))
        .drop("surviving_share")
    )
