"""Per-group aggregations of the four funnel outcomes in the gold table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from funnelwright.definitions import CONTROL, OUTCOMES


def outcome_rate_aggregates() -> list[Column]:
    """Return aggregate expressions for the `users` count and each outcome rate."""
    rates = [
        avg(outcome).alias(f"{prefix}_rate") for outcome, prefix in OUTCOMES.items()
    ]
    return [count("*").alias("users"), *rates]


def count_outcomes(gold: DataFrame, *keys: str) -> DataFrame:
    """Count `users` and the successes for each outcome, grouped by `keys`."""
    successes = [F.sum(outcome).alias(outcome) for outcome in OUTCOMES]
    return gold.groupBy(*keys).agg(count("*").alias("users"), *successes)


def unpivot_outcomes(counts: DataFrame) -> DataFrame:
    """Unpivot outcome counts to one row per `metric`, with its `successes`."""
    id_cols = [name for name in counts.columns if name not in OUTCOMES]
    return counts.unpivot(id_cols, list(OUTCOMES), "metric", "successes")


def control_value(value_col: str, *partition_cols: str) -> Column:
    """Return the control group's value, given one row per exposure group in each partition."""
    value_if_control = when(col("exposure_group") == CONTROL, col(value_col))
    return F.max(value_if_control).over(Window.partitionBy(*partition_cols))


def compare_to_control(gold: DataFrame, *segment_cols: str) -> DataFrame:
    """Return `users`, `successes` and their control values per exposed group, segment and metric."""
    counts = unpivot_outcomes(count_outcomes(gold, "exposure_group", *segment_cols))
    return counts.withColumns(
        {
            f"control_{name}": control_value(name, "metric", *segment_cols)
            for name in ("users", "successes")
        }
    ).filter((col("exposure_group") != CONTROL) & col("control_users").isNotNull())


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return rows.agg(count("*")).scalar()
