"""Streaming ingestion and data quality monitoring for event files."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from funnelwright.functions.text import has_text
from funnelwright.plans.bronze import with_ingested_at
from funnelwright.plans.incremental import merge_events
from funnelwright.plans.silver import is_timestamp_in_range, with_parsed_timestamp
from funnelwright.sources.exports import FILES_PER_BATCH, stream_export
from funnelwright.sources.warehouse import Warehouse
from funnelwright.streaming.runner import (
    RunTime,
    resolve_run_time,
    get_pending_progress,
    run,
)

LATENESS_THRESHOLD = timedelta(hours=48)


def stream_silver_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: RunTime = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Merge incoming events into the silver table and append every raw row to bronze.

    Events are deduplicated against the silver table itself, so a late duplicate with a lower id
    still replaces the stored row.
    """
    warehouse = Warehouse(spark, output)
    bronze = warehouse["bronze_event_stream"]
    silver = warehouse["silver_events"]

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        if progress := get_pending_progress(bronze, batch_id):
            bronze.append(batch, progress)
        merge_events(silver, batch, col("ingested_at"))

    raw_events = stream_export(spark, source, "raw_events", files_per_batch)
    return run(
        with_ingested_at(raw_events, resolve_run_time(run_time, every)),
        silver,
        ingest_batch,
        every,
    )


def stream_delivery_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: RunTime = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: timedelta | None = None,
) -> DataFrame:
    """Monitor incoming event deliveries for missing ids, invalid timestamps and late rows."""
    table = Warehouse(spark, output)["delivery_health"]
    deliveries = stream_export(spark, source, "raw_event_deliveries", files_per_batch)
    health = delivery_health(deliveries, resolve_run_time(run_time, every))
    return run(
        health, table, lambda batch, _: table.upsert(batch, ["delivered_at"]), every
    )


def delivery_health(deliveries: DataFrame, run_time: Column) -> DataFrame:
    """Count each delivery's rows in four data quality categories that sum to its row count.

    Supports both batch and streaming DataFrames.
    """
    has_ids = has_text("event_id") & has_text("user_id")
    event_ts = col("instant")
    is_late = col("delivered_at") - event_ts > lit(LATENESS_THRESHOLD)
    return (
        with_parsed_timestamp(deliveries)
        .withColumn(
            "instant",
            when(has_ids & is_timestamp_in_range("instant", run_time), event_ts),
        )
        .groupBy("delivered_at")
        .agg(
            count("*").alias("row_count"),
            count_if(~has_ids).alias("missing_id_rows"),
            count_if(has_ids & event_ts.isNull()).alias("bad_time_rows"),
            count_if(is_late).alias("late_rows"),
            count_if(~is_late).alias("timely_rows"),
            F.min(event_ts).alias("oldest_event_ts"),
        )
    )
