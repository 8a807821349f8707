"""Survival analysis for right-censored time-to-event data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, product


def kaplan_meier(
    subjects: DataFrame, group_col: str, duration_days: Column, event_observed: Column
) -> DataFrame:
    """Return `at_risk`, `occurrences` and `surviving_share` per group and `day` with an event.

    Each subject is observed for `duration_days` and is censored unless `event_observed` is true.
    Subjects are pre-aggregated by day, so window size depends on the number of days, not users.
    """
    survival_window = Window.partitionBy(group_col).orderBy("day")
    at_risk_window = Window.partitionBy(group_col).orderBy(desc("day"))
    survival_prob = product(1 - col("occurrences") / col("at_risk")).over(
        survival_window
    )
    return (
        subjects.groupBy(group_col, duration_days.alias("day"))
        .agg(
            count("*").alias("subjects"), count_if(event_observed).alias("occurrences")
        )
        .withColumn("at_risk", F.sum("subjects").over(at_risk_window))
        .filter(col("occurrences") > 0)
        .select(
            group_col,
            "day",
            "at_risk",
            "occurrences",
            survival_prob.alias("surviving_share"),
        )
    )
