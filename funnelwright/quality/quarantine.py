"""Quarantine for raw events dropped during cleaning, so that bronze and silver reconcile."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    row_number,
    spark_partition_id,
    when,
)

from funnelwright.definitions import MIN_EVENT_TIME, RUN_TIME
from funnelwright.functions.text import is_blank
from funnelwright.functions.times import at
from funnelwright.operators.outcomes import row_count
from funnelwright.operators.skew import HotKeys, detect_hot_keys, is_hot_key
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import deduplicate_events, with_parsed_timestamp
from funnelwright.sources.exports import EVENT_COLUMNS
from funnelwright.sources.warehouse import Warehouse


class ReconciliationError(RuntimeError):
    """Raised when the accepted and rejected row counts do not sum to the input row count."""


def event_quarantine(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Quarantine each raw event that silver drops, with its reason, and reconcile row counts."""
    layers = Layers(spark, source, run_time)
    table = Warehouse(spark, output)["quarantine_events"]
    rejected_df = table.replace(find_rejected_events(layers.bronze_events, run_time))
    reconcile_row_counts(
        layers.bronze_events, deduplicate_events(layers.valid_events), rejected_df
    )
    return rejected_df


def reconcile_row_counts(
    raw_df: DataFrame, accepted_df: DataFrame, rejected_df: DataFrame
) -> None:
    """Raise `ReconciliationError` unless the accepted and rejected counts sum to the raw count."""
    counts = raw_df.sparkSession.range(1).select(
        *map(row_count, (raw_df, accepted_df, rejected_df))
    )
    raw_count, accepted_count, rejected_count = counts.first()
    if accepted_count + rejected_count != raw_count:
        raise ReconciliationError(
            f"{raw_count} raw events, but {accepted_count} kept and {rejected_count} rejected"
        )


def fault(run_time: datetime) -> Column:
    """Return an event's first rejection reason, or null if valid. Requires the `instant` column."""
    parsed_ts = col("instant")
    return (
        when(is_blank("event_id"), "missing_event_id")
        .when(is_blank("user_id"), "missing_user_id")
        .when(parsed_ts.isNull(), "unreadable_time")
        .when(parsed_ts <= at(MIN_EVENT_TIME), "too_old")
        .when(parsed_ts > at(run_time), "in_future")
    )


def find_rejected_events(
    events: DataFrame, run_time: datetime, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the invalid and duplicate raw events, each with its rejection `reason`.

    A large burst of duplicates makes its user id a hot key. Hot-key rows are deduplicated in two
    stages, within each input partition and then across partitions, so no task receives all
    duplicates of an event. Rows that are already rejected keep their partition id as a salt.
    """
    hot_keys = detect_hot_keys(events, "user_id") if hot_keys is None else hot_keys
    is_hot = is_hot_key("user_id", hot_keys)
    is_rejected = col("reason").isNotNull()
    flagged_df = _flag_duplicates(
        with_parsed_timestamp(events.select(*EVENT_COLUMNS))
        .withColumn("reason", fault(run_time))
        .withColumn("heat", when(is_rejected | is_hot, spark_partition_id()))
    )
    if hot_keys:
        candidates_df = flagged_df.filter(is_rejected | is_hot)
        flagged_df = _flag_duplicates(
            candidates_df.withColumn("heat", when(is_rejected, col("heat")))
        )
    return flagged_df.filter(is_rejected).select(*EVENT_COLUMNS, "reason")


def _flag_duplicates(df: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy(
        "instant", "user_id", "event_type", "heat"
    ).orderBy(asc_nulls_first("reason"), "event_id", "session_id", "event_ts")
    duplicate_reason = when(row_number().over(dedup_window) > 1, "duplicate")
    return df.withColumn("reason", coalesce("reason", duplicate_reason))
