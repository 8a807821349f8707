"""Ingestion of event exports delivered as raw CSV lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelwright.definitions import RUN_TIME
from funnelwright.plans.bronze import (
    LOADED,
    MALFORMED,
    parse_event_lines,
    with_ingested_at,
)
from funnelwright.sources.exports import EVENT_COLUMNS, read_export
from funnelwright.sources.warehouse import Table, Warehouse

_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")


def event_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load CSV event lines into bronze and quarantine malformed ones.

    Valid lines go to `bronze_event_lines`; malformed lines go to `quarantine_event_lines` with their
    raw text. Previously ingested lines are skipped. Returns every stored line with its status.
    """
    warehouse = Warehouse(spark, output)
    lines = parse_event_lines(read_export(spark, source, "raw_event_lines"))
    valid_lines = lines.filter(col("status") == LOADED).select(
        *_LINEAGE_COLUMNS, *EVENT_COLUMNS
    )
    malformed_lines = lines.filter(col("status") == MALFORMED).select(
        *_LINEAGE_COLUMNS, "line"
    )

    loaded = _add_new_lines(
        warehouse["bronze_event_lines"], with_ingested_at(valid_lines, run_time)
    )
    quarantined = _add_new_lines(
        warehouse["quarantine_event_lines"], with_ingested_at(malformed_lines, run_time)
    )
    return (
        loaded.withColumn("status", lit(LOADED))
        .unionByName(
            quarantined.withColumn("status", lit(MALFORMED)), allowMissingColumns=True
        )
        .select(*_LINEAGE_COLUMNS, "status", *EVENT_COLUMNS)
    )


def _add_new_lines(table: Table, lines: DataFrame) -> DataFrame:
    if table.exists():
        lines = lines.join(table.read(), "line_id", "left_anti")
    table.append(lines)
    return table.read()
