"""Single-pass approximate quantiles and heavy hitters, with guaranteed error bounds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.text import blank_to_null
from funnelwright.functions.times import SECOND, elapsed
from funnelwright.plans.layers import Layers

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# An ID is a heavy hitter if it appears in at least 1 / HEAVY_HITTER_ONE_IN of all rows.
HEAVY_HITTER_ONE_IN = 1000
MERGE_GROUPS = 256


def approx_event_age_quantiles(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate quantiles of the time since signup for each event type."""
    return estimate_event_age_quantiles(
        Layers(spark, source, run_time).events_with_signup
    )


def approx_heavy_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy-hitter user and session IDs in raw events, like shared or placeholder IDs."""
    return find_heavy_hitters(
        Layers(spark, source).bronze_events, ("user_id", "session_id")
    )


def estimate_event_age_quantiles(events_with_signup: DataFrame) -> DataFrame:
    """Estimate quantiles of whole seconds since signup per event type; skip pre-signup events."""
    age = elapsed("signup_at", "event_ts", SECOND)
    return (
        events_with_signup.filter(col("event_ts") >= col("signup_at"))
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            percentile_approx(age, list(QUANTILES.values()), RANK_ACCURACY).alias(
                "found"
            ),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("found")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find the non-blank values of `columns` that appear in at least `1 / one_in` of all rows.

    Raw IDs are not shuffled: each task builds a frequent-items sketch per column, and the sketches
    are merged in two stages. Counts are never underestimated, and are overestimated by less than a
    quarter of the threshold.
    """
    max_tracked = lit(12 * one_in)
    top_k = lit(2 * one_in)
    sketches = [
        call_function(
            "approx_top_k_accumulate", blank_to_null(name), max_tracked
        ).alias(name)
        for name in columns
    ]
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    top_items = call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        df.withColumn("merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "id_column", "sketch")
        .groupBy("id_column")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "id_column",
            inline(top_items).alias("id_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("id_value").isNotNull())
        .filter(col("approx_rows") * one_in >= col("total_rows"))
    )
