"""Backfill of point-in-time funnel snapshots from the current tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from funnelwright.definitions import REPORTED_MONTHS, RUN_TIME, TRIAL_CAMPAIGN
from funnelwright.functions.times import date_array, month_start, is_in_dates
from funnelwright.operators.skew import HotKeys, salted_lookup_join
from funnelwright.plans.gold import exposure_group
from funnelwright.plans.layers import Layers
from funnelwright.sources.warehouse import CHANGE_COLUMN, DELETE, INSERT, Warehouse


def funnel_month_end_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Write and return funnel snapshots per exposure group as of each cutoff.

    The cutoffs default to the first days of the most recent months. All snapshots are computed in
    one pass over gold, and existing snapshots for other cutoffs are left unchanged.
    """
    cutoffs = cutoffs or [
        month_start(run_time, months_ago).date()
        for months_ago in range(REPORTED_MONTHS)
    ]
    layers = Layers(spark, source, run_time)
    clicks = layers.silver_marketing_clicks
    snapshots = funnel_as_of(layers.outcomes, clicks, cutoffs, layers.repeated_users)
    deletes = spark.range(1).select(
        explode(date_array(cutoffs)).alias("cutoff_date"),
        lit(DELETE).alias(CHANGE_COLUMN),
    )
    table = Warehouse(spark, output)["funnel_snapshots"]
    table.apply(
        snapshots.withColumn(CHANGE_COLUMN, lit(INSERT)).unionByName(
            deletes, allowMissingColumns=True
        ),
        ["cutoff_date"],
    )
    return table.read().filter(is_in_dates("cutoff_date", cutoffs))


def funnel_as_of(
    gold: DataFrame,
    clicks: DataFrame,
    cutoffs: Sequence[date],
    hot_users: HotKeys | None = None,
) -> DataFrame:
    """Compute funnel counts using only the signups, exposures and outcomes before each cutoff."""
    first_promo_clicks = (
        clicks.filter(
            (col("utm_campaign") == TRIAL_CAMPAIGN) & col("user_id").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.min("clicked_at").alias("promo_clicked_at"))
    )
    group = exposure_group(
        _is_before_cutoff("quickstart_exposed_at"),
        _is_before_cutoff("promo_clicked_at"),
    )
    return (
        salted_lookup_join(gold, first_promo_clicks, "user_id", "left", hot_users)
        .withColumn("cutoff_date", explode(date_array(cutoffs)))
        .filter(_is_before_cutoff("signup_at"))
        .groupBy("cutoff_date", group.alias("exposure_group"))
        .agg(
            count("*").alias("users"),
            count_if(_is_before_cutoff("activated_at")).alias("activated"),
            count_if(_is_before_cutoff("trial_started_at")).alias("trials"),
            count_if(_is_before_cutoff("paid_at")).alias("paid"),
        )
    )


def _is_before_cutoff(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date") < col("cutoff_date")
