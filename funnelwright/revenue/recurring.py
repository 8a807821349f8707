"""Monthly recurring revenue (MRR) and its month-over-month movements."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    trunc,
    when,
)

from funnelwright.definitions import REPORTED_MONTHS, RUN_TIME
from funnelwright.functions.columns import total
from funnelwright.functions.text import has_text
from funnelwright.functions.times import DAY, date_array, month_start
from funnelwright.plans.layers import Layers


def monthly_recurring_revenue(
    spark: SparkSession,
    source: str,
    run_time: datetime = RUN_TIME,
    month_ends: Sequence[date] = (),
) -> DataFrame:
    """Report subscribers, MRR and its new, changed and churned amounts per month end and currency.

    `month_ends` defaults to the last `REPORTED_MONTHS` month ends before the run time.
    """
    recent_ends = [
        month_start(run_time, offset).date() - DAY for offset in range(REPORTED_MONTHS)
    ]
    return compute_revenue_movements(
        Layers(spark, source).subscription_terms, month_ends or recent_ends
    )


def compute_revenue_movements(
    terms: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute MRR movements, where new - lost + net change exactly equals the monthly change."""
    is_current = col("now")
    was_active = col("before")
    previous_end = date_sub(trunc("month_end", "month"), 1)
    # Sum signed amounts: subtracting decimal(38,9) values would lose the ninth decimal place.
    change = when(~was_active, col("amount")).when(~is_current, -col("amount"))
    per_user = (
        terms.filter(has_text("user_id") & col("amount").isNotNull())
        .withColumn("month_end", explode(date_array(month_ends)))
        .withColumns(
            {"now": is_active(col("month_end")), "before": is_active(previous_end)}
        )
        .filter(is_current | was_active)
        .groupBy("month_end", "currency", "user_id")
        .agg(
            bool_or(is_current).alias("now"),
            bool_or(was_active).alias("before"),
            total("amount", where=is_current).alias("current"),
            total("amount", where=was_active).alias("previous"),
            total(change).alias("change"),
        )
    )
    return per_user.groupBy("month_end", "currency").agg(
        count_if(is_current).alias("subscribers"),
        total("current").alias("revenue"),
        total("current", where=~was_active).alias("new_revenue"),
        total("previous", where=~is_current).alias("lost_revenue"),
        total("change", where=is_current & was_active).alias("net_change"),
    )


def is_active(day: Column) -> Column:
    """Return whether a term is active on `day`, treating a null end date as open-ended."""
    return (col("start_date") <= day) & (coalesce("end_date", day) >= day)
