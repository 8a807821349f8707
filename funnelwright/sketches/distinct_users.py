"""Approximate distinct user counts from fixed-size, mergeable sketches built map-side."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import explode_rows
from funnelwright.functions.times import week_start
from funnelwright.plans.layers import Layers
from funnelwright.sources.warehouse import Warehouse

# Sketches keep 2**13 entries, for a relative standard error of about 1.1%.
LOG_SKETCH_SIZE = 13
TILES_PER_CORE = 4


def approx_active_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Estimate distinct users per event type by day, week and month from stored daily sketches."""
    sketches = build_daily_sketches(Layers(spark, source, run_time).silver_events)
    return estimate_users_by_period(
        Warehouse(spark, output)["daily_user_sketches"].replace(sketches)
    )


def approx_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the reach of each campaign and feature flag, and their pairwise overlap."""
    layers = Layers(spark, source)
    return estimate_overlaps(
        build_audience_sketches(
            layers.silver_marketing_clicks, layers.silver_feature_flags
        )
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact event count and a HyperLogLog sketch of users per day and event type."""
    return events.groupBy("event_date", "event_type").agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("users"),
    )


def estimate_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users by day, week (starting Sunday) and month."""
    period_starts = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "month": trunc("event_date", "month"),
    }
    periods = explode_rows(
        {"grain": lit(grain), "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def build_audience_sketches(clicks: DataFrame, flags: DataFrame) -> DataFrame:
    """Build a theta sketch of users per campaign and flag; unlike HLL, it supports intersection."""
    members = _audience_members(clicks, "campaign", "utm_campaign").union(
        _audience_members(flags, "flag", "flag_name")
    )
    return (
        members.groupBy("audience")
        .agg(theta_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("sketch"))
        .withColumn("users", theta_sketch_estimate("sketch"))
    )


def estimate_overlaps(audiences: DataFrame, cores: int | None = None) -> DataFrame:
    """Estimate the overlap of each audience pair by joining sketches rather than user rows.

    The upper triangle of the pair matrix is split into a few tiles per core and equi-joined on the
    tile coordinates. `cores` defaults to the session's default parallelism. Tiles are small but
    compute-heavy, so an explicit repartition prevents Spark from coalescing them.
    """
    num_tiles = TILES_PER_CORE * (
        cores or audiences.sparkSession.sparkContext.defaultParallelism
    )
    max_block = lit(math.isqrt(2 * num_tiles) - 1)
    block = pmod(F.hash("audience"), max_block + 1)
    audience = struct("audience", "users")
    left = audiences.select(
        block, explode(sequence(block, max_block)), audience, "sketch"
    )
    right = audiences.select(
        explode(sequence(lit(0), block)), block, audience, "sketch"
    )

    first = least("one", "other")
    second = greatest("one", "other")
    return (
        left.toDF("row", "column", "one", "one_sketch")
        .repartition(num_tiles, "row", "column")
        .join(right.toDF("row", "column", "other", "other_sketch"), ["row", "column"])
        .filter((col("row") < col("column")) | (col("one") < col("other")))
        .select(
            first["audience"].alias("audience_a"),
            second["audience"].alias("audience_b"),
            first["users"].alias("users_a"),
            second["users"].alias("users_b"),
            _estimate_intersection_size("one_sketch", "other_sketch").alias(
                "users_both"
            ),
        )
    )


def _estimate_intersection_size(left_col: str, right_col: str) -> Column:
    return theta_sketch_estimate(theta_intersection(left_col, right_col))


def _audience_members(df: DataFrame, audience_type: str, label_col: str) -> DataFrame:
    return df.filter(col("user_id").isNotNull() & (col(label_col) != "")).select(
        concat(lit(f"{audience_type}:"), label_col).alias("audience"), "user_id"
    )
