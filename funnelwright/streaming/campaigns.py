"""Streaming exposure groups and click-to-trial attribution, each built from two input streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence, when

from funnelwright.definitions import QUICKSTART, TRIAL_CAMPAIGN, TRIAL_EVENT
from funnelwright.functions.times import HOUR, WEEK, TimeRange, elapsed, slot
from funnelwright.operators.ordered import assign_range_blocks, with_running_aggregate
from funnelwright.plans.gold import exposure_group
from funnelwright.plans.silver import clean_clicks, clean_flags, valid_events
from funnelwright.sources.exports import FILES_PER_BATCH, stream_export
from funnelwright.sources.scratch import staged
from funnelwright.sources.warehouse import Layout, Table, Warehouse
from funnelwright.streaming.runner import (
    PARTITION_COLUMN,
    RunTime,
    resolve_run_time,
    upsert_aggregates,
    build_partition_filter,
    get_pending_progress,
    run,
)

ATTRIBUTION_WINDOW = TimeRange(timedelta(0), WEEK)

_CLICK_KEY = ("click_id", "user_id", "utm_campaign", "clicked_at")
_TIME_ORDER = ("moment", "is_trial")
_MERGE_AGGREGATES = {"trial_started_at": F.min, "hours_to_trial": F.min}


def stream_exposure_groups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain each exposed user's experiment group from the flag and click streams."""
    table = Warehouse(spark, output)["exposure_groups"]
    flags = clean_flags(
        stream_export(spark, source, "raw_feature_flags", files_per_batch)
    )
    clicks = clean_clicks(
        stream_export(spark, source, "raw_marketing_clicks", files_per_batch)
    )
    groups = exposed_users(flags, clicks)
    return run(groups, table, lambda batch, _: table.upsert(batch, ["user_id"]), every)


def stream_click_to_trial(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: RunTime = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Match each click with the first trial its user starts within seven days.

    A stream-stream join would pair all of a high-volume user's clicks with all their trials.
    Instead, both are stored in `click_trial_history`, and each batch is matched together with the
    history rows close to it in time. A matched trial can only be replaced by an earlier one, so
    the merge is idempotent and either side may arrive first.
    """
    warehouse = Warehouse(spark, output)
    table = warehouse["click_to_trial"]
    history = warehouse["click_trial_history"]
    clicks = clean_clicks(
        stream_export(spark, source, "raw_marketing_clicks", files_per_batch)
    )
    raw_events = stream_export(spark, source, "raw_events", files_per_batch)
    events = valid_events(raw_events, resolve_run_time(run_time, every))

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(
            spark, batch.distinct().withColumn(PARTITION_COLUMN, _time_bucket("moment"))
        ) as incoming:
            candidates = (
                _union_nearby_history(incoming, history)
                if history.exists()
                else incoming
            )
            with staged(
                spark, assign_range_blocks(candidates, "user_id", _TIME_ORDER)
            ) as blocks:
                matches = _match_clicks_to_trials(blocks)
                upsert_aggregates(
                    table,
                    matches,
                    _CLICK_KEY,
                    _MERGE_AGGREGATES,
                    _time_bucket("clicked_at"),
                )
            if progress := get_pending_progress(history, batch_id):
                history.append(incoming, progress, Layout(PARTITION_COLUMN, "user_id"))

    return run(timeline(clicks, events), table, match_batch, every)


def exposed_users(flags: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each exposed user's first flag exposure, first promo click and exposure group.

    Supports both batch and streaming DataFrames.
    """
    exposures = flags.filter(col("flag_name") == QUICKSTART).withColumn(
        "is_flag", lit(True)
    )
    promo_clicks = clicks.filter(
        (col("utm_campaign") == TRIAL_CAMPAIGN) & col("user_id").isNotNull()
    )
    is_flag = col("is_flag").isNotNull()
    return (
        exposures.unionByName(promo_clicks, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.min("exposed_at").alias("quickstart_exposed_at"),
            F.min("clicked_at").alias("first_promo_click_at"),
            exposure_group(bool_or(is_flag), bool_or(~is_flag)).alias("exposure_group"),
        )
    )


def timeline(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Union trial starts with clicks that have a user and timestamp; `moment` is the event time."""
    valid_clicks = clicks.filter(
        col("user_id").isNotNull() & col("clicked_at").isNotNull()
    ).select("user_id", col("clicked_at").alias("moment"), "click_id", "utm_campaign")
    trials = events.filter(col("event_type") == TRIAL_EVENT).select(
        "user_id", col("event_ts").alias("moment")
    )
    combined = valid_clicks.unionByName(trials, allowMissingColumns=True)
    return combined.withColumn("is_trial", col("click_id").isNull())


def _match_clicks_to_trials(blocks: DataFrame) -> DataFrame:
    """Match each click to the first trial in its attribution window, dropping unmatched clicks.

    Expects deduplicated timeline rows.
    """
    is_trial = col("is_trial")
    trial_times = {"trial_started_at": when(is_trial, col("moment"))}
    return (
        with_running_aggregate(
            blocks, "user_id", _TIME_ORDER, F.min, trial_times, backward=True
        )
        .filter(~is_trial & ATTRIBUTION_WINDOW.holds("trial_started_at", "moment"))
        .withColumnRenamed("moment", "clicked_at")
        .withColumn("hours_to_trial", elapsed("clicked_at", "trial_started_at", HOUR))
    )


def _union_nearby_history(incoming: DataFrame, history: Table) -> DataFrame:
    """Union incoming rows with their users' history from the same and adjacent time buckets."""
    buckets = sequence(col(PARTITION_COLUMN) - 1, col(PARTITION_COLUMN) + 1)
    keys = incoming.select(
        "user_id", explode(buckets).alias(PARTITION_COLUMN)
    ).distinct()
    return incoming.unionByName(
        history.read(keys, within=build_partition_filter(keys))
    ).distinct()


def _time_bucket(timestamp_col: str) -> Column:
    return slot(timestamp_col, ATTRIBUTION_WINDOW.end)
