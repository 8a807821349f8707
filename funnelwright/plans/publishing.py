"""Publish the thirteen tables to the catalog so they can be queried with plain Spark."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from funnelwright.definitions import RUN_TIME
from funnelwright.plans.incremental import gold_incremental_refresh
from funnelwright.plans.layers import TABLE_DEPENDENCIES, Layers
from funnelwright.plans.refresh import refresh_layers
from funnelwright.sources.catalog import quoted
from funnelwright.sources.warehouse import Warehouse

NAMESPACE = "lifecycle"


def publish_named_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Refresh the tables, register them in the catalog, and merge the event deliveries.

    Later jobs that write to `output` keep the catalog entries up to date. Returns each table's row,
    distinct user id, column and activated row counts, as read from a new Spark session.
    """
    warehouse = Warehouse(spark, output)
    refresh_layers(Layers(spark, source, run_time), warehouse)
    warehouse.publish(namespace)
    gold_incremental_refresh(spark, source, warehouse.path, run_time)

    reader_session = spark.newSession()
    stats = [
        _table_stats(name, reader_session.table(f"{quoted(namespace)}.{name}"))
        for name in TABLE_DEPENDENCIES
    ]
    return spark.createDataFrame(reduce(DataFrame.union, stats).toArrow())


def _table_stats(table_name: str, df: DataFrame) -> DataFrame:
    activated_count = (
        count_if(col("activated") == 1) if "activated" in df.columns else lit(None)
    )
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_ids"),
        lit(len(df.columns)).alias("column_count"),
        activated_count.cast("long").alias("activated_rows"),
    )
