"""Nightly full refresh: rebuild every table, then audit and validate the result."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from funnelwright.definitions import RUN_TIME
from funnelwright.plans.layers import (
    TABLE_DEPENDENCIES,
    HEAVY_USERS,
    HEAVY_USERS_FROM,
    Layers,
)
from funnelwright.plans.silver import Cleaning
from funnelwright.plans.tables import report_load_errors
from funnelwright.quality.audit import audit_layers
from funnelwright.quality.validation import PASS, anomaly_distribution, validate_gold
from funnelwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A step's callable and the names of the upstream steps it depends on.
Step = tuple[Callable[[], object], Sequence[str]]


def full_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    us_dates: bool = False,
    normalise_types: bool = False,
    sound_subscriptions: bool = False,
) -> DataFrame:
    """Rebuild the thirteen bronze, silver and gold tables from the exports, and validate them.

    Each table is built from its stored upstream tables and overwritten atomically, so an
    interrupted run can safely be restarted. The audit and validation reports are written alongside
    the tables; failed checks are logged and never fail the run. Returns each table's row count.

    Three options control cleaning. `us_dates` also parses month/day/year event timestamps, and
    `normalise_types` trims and lower-cases event types; both apply before deduplication. With
    `sound_subscriptions`, a subscription that starts before signup or ends before it starts stays
    in silver but does not mark the user as paid. Later merges into the same tables reuse these
    event cleaning options.
    """
    cleaning = Cleaning(us_dates, normalise_types, sound_subscriptions)
    layers = Layers(spark, source, run_time, cleaning)
    refresh_layers(layers, Warehouse(spark, output))
    return reduce(
        DataFrame.union,
        [_count_table_rows(name, getattr(layers, name)) for name in TABLE_DEPENDENCIES],
    )


def refresh_with_cleaning_options(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full refresh with all three cleaning options enabled, and return the gold table."""
    warehouse = Warehouse(spark, output)
    full_refresh(
        spark, source, warehouse.path, run_time, **dict.fromkeys(Cleaning._fields, True)
    )
    return warehouse["gold_user_metrics"].read()


def refresh_layers(layers: Layers, warehouse: Warehouse) -> None:
    """Write every table and report, starting each as soon as its dependencies are written."""
    steps: dict[str, Step] = {
        table_name: (partial(layers.rebuild, table_name, warehouse), dependencies)
        for table_name, dependencies in TABLE_DEPENDENCIES.items()
    }
    build_gold, silver_tables = steps.pop("gold_user_metrics")
    steps |= {
        HEAVY_USERS: (partial(layers.store_heavy_users, warehouse), HEAVY_USERS_FROM),
        "gold": (build_gold, [*silver_tables, HEAVY_USERS]),
        "audit": (
            partial(_write_audit_report, layers, warehouse),
            [*silver_tables, HEAVY_USERS],
        ),
        "validation": (partial(_write_validation_report, layers, warehouse), ["gold"]),
        "load errors": (
            partial(report_load_errors, layers, warehouse),
            ["bronze_subscriptions"],
        ),
    }
    _run_concurrently(layers.spark, steps)


def _run_concurrently(spark: SparkSession, steps: Mapping[str, Step]) -> None:
    """Run independent steps concurrently so that small tables do not leave the cluster idle."""
    futures: dict[str, Future] = {}

    def run_step(step_name: str) -> None:
        action, dependencies = steps[step_name]
        for dependency in dependencies:
            futures[dependency].result()
        action()
        log.info("stored %s", step_name)

    with ThreadPoolExecutor(len(steps)) as pool:
        for step_name in steps:
            futures[step_name] = pool.submit(
                inheritable_thread_target(spark)(run_step), step_name
            )
    for future in futures.values():
        future.result()


def _write_audit_report(layers: Layers, warehouse: Warehouse) -> None:
    warehouse["data_quality_audit"].replace(audit_layers(layers))


def _write_validation_report(layers: Layers, warehouse: Warehouse) -> None:
    gold_df = layers.gold_user_metrics
    warehouse["funnel_anomaly_distribution"].replace(anomaly_distribution(gold_df))
    checks = warehouse["gold_validation_suite"].replace(
        validate_gold(gold_df, layers.silver_users)
    )
    failed_checks = (
        checks.filter(col("status") != PASS).select("test_name", "status").collect()
    )
    for test_name, status in sorted(set(failed_checks)):
        log.warning("%s: %s", test_name, status)


def _count_table_rows(table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"),
        lit(table_name.split("_")[0]).alias("layer"),
        count("*").alias("row_count"),
    )
