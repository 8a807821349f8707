"""Silver events with relaxed cleaning rules, to show what the standard rules exclude."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelwright.definitions import RUN_TIME
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import deduplicate_events, valid_events


def silver_events_us_dates(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean events, also parsing month/day/year timestamps as midnight on that date."""
    events = Layers(spark, source, run_time).bronze_events
    return deduplicate_events(valid_events(events, run_time, us_dates=True))


def silver_events_normalised_types(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean events, trimming and lower-casing event types before deduplication."""
    events = Layers(spark, source, run_time).bronze_events
    return deduplicate_events(valid_events(events, run_time, normalise_types=True))
