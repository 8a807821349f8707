"""Gap filling for time series already aggregated to one row per day or week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    lead,
    posexplode,
    sequence,
    when,
)


def fill_missing_dates(
    series: DataFrame, date_col: str, step_days: int = 1
) -> DataFrame:
    """Add a zero-filled row for each missing date between the first and last dates of `series`.

    The series is sorted in one task; its size is bounded by the date range, not by data volume.
    """
    next_date = lead(date_col).over(Window.orderBy(date_col))
    last_missing = coalesce(date_sub(next_date, step_days), col(date_col))
    dates = sequence(date_col, "last_missing", expr(f"INTERVAL {step_days} DAYS"))
    value_cols = [name for name in series.columns if name != date_col]
    return (
        series.withColumn("last_missing", last_missing)
        .select(*value_cols, posexplode(dates).alias("step", date_col))
        .select(
            date_col,
            *(
                when(col("step") == 0, col(name)).otherwise(0).alias(name)
                for name in value_cols
            ),
        )
    )
