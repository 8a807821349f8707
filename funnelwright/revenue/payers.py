"""Paying periods, paid conversion and subscriber retention."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    when,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import flag, total
from funnelwright.functions.text import has_text
from funnelwright.functions.times import DAY, at
from funnelwright.operators.runs import assign_run_ids
from funnelwright.operators.survival import kaplan_meier
from funnelwright.plans.gold import deduplicate_users
from funnelwright.plans.layers import Layers


def subscription_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge each user's overlapping and adjacent terms into continuous paying periods."""
    return build_paying_periods(Layers(spark, source).subscription_terms)


def subscription_rollup_clean(spark: SparkSession, source: str) -> DataFrame:
    """Recompute each user's paid conversion, excluding subscriptions that start before signup."""
    return conversions_without_anomalies(Layers(spark, source).subscription_starts)


def subscriber_retention_curve(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate subscriber retention over the first paying period for each exposure group."""
    layers = Layers(spark, source, run_time)
    periods = build_paying_periods(layers.subscription_terms)
    return first_period_survival(periods, layers.profiles, run_time)


def build_paying_periods(terms: DataFrame) -> DataFrame:
    """Return one row per continuous period, with the gap in days since the user's previous one.

    Terms that end before they start are excluded. A period with an open-ended term has a null end.
    """
    last_day = coalesce("end_date", lit(date.max.isoformat()).cast("date"))
    by_start_day = (
        terms.filter(has_text("user_id") & (col("start_date") <= last_day))
        .groupBy("user_id", "start_date")
        .agg(
            F.max(last_day).alias("last_day"),
            bool_or(col("end_date").isNull()).alias("is_open"),
            count("*").alias("terms"),
        )
    )
    gap_days = F.max(datediff("start_date", "previous_end")) - 1
    return (
        assign_run_ids(by_start_day, "start_date", "last_day", max_gap=DAY)
        .groupBy("user_id", "run")
        .agg(
            F.min("start_date").alias("period_start"),
            when(~bool_or("is_open"), F.max("last_day")).alias("period_end"),
            F.sum("terms").alias("terms"),
            when(col("run") > 1, gap_days).alias("gap_days"),
        )
        .drop("run")
    )


def first_period_survival(
    periods: DataFrame, profiles: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of first paying periods per exposure group.

    A period active on the run date is right-censored at that date, regardless of its scheduled end.
    """
    run_date = at(run_time).cast("date")
    first_periods = periods.filter(
        col("gap_days").isNull() & (col("period_start") <= run_date)
    )
    payers = first_periods.join(
        deduplicate_users(profiles, "exposure_group"), "user_id"
    )
    duration_days = datediff(least("period_end", run_date), "period_start") + 1
    curve = kaplan_meier(
        payers, "exposure_group", duration_days, col("period_end") < run_date
    )
    return curve.withColumnsRenamed(
        {"occurrences": "lapses", "surviving_share": "paying_share"}
    )


def conversions_without_anomalies(starts: DataFrame) -> DataFrame:
    """Return each user's earliest subscription start, both with and without anomalous records."""
    is_valid = col("is_anomalous") == 0
    return (
        starts.filter(has_text("user_id"))
        .groupBy("user_id")
        .agg(
            F.min("start_date").alias("paid_at"),
            F.max(flag(is_valid)).alias("clean_paid"),
            F.min(when(is_valid, col("start_date"))).alias("clean_paid_at"),
            total("copies", where=~is_valid).alias("excluded_rows"),
        )
    )
