"""Five breakdowns of the gold table's funnel rates. Duplicate user ids count once per row."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from funnelwright.definitions import OUTCOMES, RUN_TIME
from funnelwright.operators.outcomes import (
    control_value,
    count_outcomes,
    row_count,
    outcome_rate_aggregates,
)
from funnelwright.plans.layers import Layers

MIN_SAMPLE_SIZE = 30


def exposure_group_outcomes(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report outcome rates per exposure group and their difference from control."""
    return rates_by_exposure_group(Layers(spark, source, run_time).outcomes)


def promo_campaign_outcomes(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare funnel rates for users who did and did not click the trial campaign."""
    return rates_by_trial_campaign(Layers(spark, source, run_time).outcomes)


def channel_performance(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare acquisition channels by user count, funnel rates and time to activation."""
    return rates_by_channel(Layers(spark, source, run_time).outcomes)


def weekly_signup_cohorts(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Track funnel rates and early engagement by week of signup."""
    return rates_by_signup_week(Layers(spark, source, run_time).gold_user_metrics)


def exposure_channel_cells(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Cross-tabulate exposure groups and channels, with subtotals, and flag small samples."""
    return rates_by_group_and_channel(Layers(spark, source, run_time).outcomes)


def rates_by_exposure_group(gold: DataFrame) -> DataFrame:
    """Compute rates and absolute lift over control per group; lift is null if control is absent."""
    lifts = {
        f"{prefix}_lift": col(f"{prefix}_rate") - control_value(f"{prefix}_rate")
        for prefix in OUTCOMES.values()
    }
    return (
        gold.groupBy("exposure_group")
        .agg(*outcome_rate_aggregates())
        .withColumns(lifts)
    )


def rates_by_trial_campaign(gold: DataFrame) -> DataFrame:
    """Compute outcome rates and trial-to-paid conversion by trial campaign exposure."""
    return gold.groupBy("trial_campaign_exposed").agg(
        *outcome_rate_aggregates(),
        F.sum("started_trial").alias("trial_starters"),
        avg("trial_to_paid").alias("trial_to_paid_rate"),
    )


def rates_by_channel(gold: DataFrame) -> DataFrame:
    """Compute user share, rates and mean time to activation per channel name, exactly as stored."""
    user_count, *rates = outcome_rate_aggregates()
    return gold.groupBy("acquisition_channel").agg(
        user_count,
        (count("*") / row_count(gold)).alias("user_share"),
        *rates,
        avg("trial_to_paid").alias("trial_to_paid_rate"),
        avg("hours_to_activation").alias("mean_hours_to_activation"),
    )


def rates_by_signup_week(gold: DataFrame) -> DataFrame:
    """Compute rates per weekly cohort, without adjusting for recent cohorts' shorter history."""
    return gold.groupBy("signup_week").agg(
        *outcome_rate_aggregates(), avg("event_depth_48h").alias("mean_event_depth_48h")
    )


def rates_by_group_and_channel(
    gold: DataFrame, min_users: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute rates per exposure group and channel; null in either column marks a subtotal."""
    group_cols = ("exposure_group", "acquisition_channel")
    user_count = F.sum("users")
    return (
        count_outcomes(gold, *group_cols)
        .cube(*group_cols)
        .agg(
            user_count.alias("users"),
            *(
                (F.sum(name) / user_count).alias(f"{prefix}_rate")
                for name, prefix in OUTCOMES.items()
            ),
            (user_count < min_users).alias("small_sample"),
        )
    )
