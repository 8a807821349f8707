"""Jobs that overwrite one bronze, silver or gold table in the warehouse at `output`.

Each job returns the written table. Upstream tables are read from `source` if they are
materialized there, and otherwise computed from the raw exports.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelwright.definitions import RUN_TIME
from funnelwright.plans import silver
from funnelwright.plans.layers import Layers
from funnelwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def bronze_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the raw users export and add an ingestion timestamp."""
    return Layers(spark, source, run_time).rebuild(
        "bronze_users", Warehouse(spark, output)
    )


def bronze_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the raw events export and add an ingestion timestamp."""
    return Layers(spark, source, run_time).rebuild(
        "bronze_events", Warehouse(spark, output)
    )


def bronze_marketing_clicks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the raw marketing clicks export and add an ingestion timestamp."""
    layers = Layers(spark, source, run_time)
    return layers.rebuild("bronze_marketing_clicks", Warehouse(spark, output))


def bronze_subscriptions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the raw subscriptions export and add an ingestion timestamp."""
    return Layers(spark, source, run_time).rebuild(
        "bronze_subscriptions", Warehouse(spark, output)
    )


def bronze_feature_flags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the raw feature-flag exposures export and add an ingestion timestamp."""
    return Layers(spark, source, run_time).rebuild(
        "bronze_feature_flags", Warehouse(spark, output)
    )


def silver_marketing_clicks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the clicks: normalize campaign tags and keep clicks without a user as unlinked."""
    return Layers(spark, source).rebuild(
        "silver_marketing_clicks", Warehouse(spark, output)
    )


def silver_users(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the users, attribute each to a channel and record the attribution source."""
    return Layers(spark, source).rebuild("silver_users", Warehouse(spark, output))


def silver_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Clean the events: parse timestamps, drop invalid rows and deduplicate retries."""
    return Layers(spark, source, run_time).rebuild(
        "silver_events", Warehouse(spark, output)
    )


def silver_feature_flags(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the feature-flag exposures and normalize the QuickStart flag names."""
    return Layers(spark, source).rebuild(
        "silver_feature_flags", Warehouse(spark, output)
    )


def silver_quickstart_exposure(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find each user's first exposure to QuickStart."""
    return Layers(spark, source).rebuild(
        "silver_quickstart_exposure", Warehouse(spark, output)
    )


def silver_campaign_touches(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Record first-touch and any-touch campaign attribution for every user who clicked."""
    return Layers(spark, source).rebuild(
        "silver_campaign_touches", Warehouse(spark, output)
    )


def silver_subscriptions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the subscriptions, flag those that precede signup, and report unparseable amounts."""
    layers = Layers(spark, source)
    warehouse = Warehouse(spark, output)
    report_load_errors(layers, warehouse)
    return layers.rebuild("silver_subscriptions", warehouse)


def gold_user_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the lifecycle table: exposure, activation, retention, trial and payment per user."""
    return Layers(spark, source, run_time).rebuild(
        "gold_user_metrics", Warehouse(spark, output)
    )


def report_load_errors(layers: Layers, warehouse: Warehouse) -> None:
    """Write subscriptions with non-numeric amounts to `subscription_load_errors`."""
    errors = silver.find_unparseable_amounts(layers.bronze_subscriptions)
    error_count = warehouse["subscription_load_errors"].replace(errors).count()
    if error_count:
        log.error(
            "%d subscription amount(s) are no numbers; see subscription_load_errors",
            error_count,
        )
