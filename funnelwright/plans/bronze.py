"""The bronze layer: raw exports with an ingestion timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from funnelwright.functions.columns import evaluate_once
from funnelwright.functions.csv_lines import field_value, split_fields
from funnelwright.functions.times import at
from funnelwright.sources.exports import EVENT_COLUMNS

LOADED, MALFORMED = "loaded", "malformed"


def with_ingested_at(export: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Add an `ingested_at` column set to `run_time`."""
    return export.withColumn("ingested_at", at(run_time))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line, adding a `status` and the five event columns. Headers are dropped."""
    fields = col("fields")
    return (
        lines.filter(col("line_no") != 1)
        .withColumn("fields", evaluate_once(split_fields("line", len(EVENT_COLUMNS))))
        .select(
            *lines.columns,
            when(fields.isNull(), MALFORMED).otherwise(LOADED).alias("status"),
            *(
                field_value(fields[index]).alias(name)
                for index, name in enumerate(EVENT_COLUMNS)
            ),
        )
    )
