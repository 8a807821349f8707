"""Validation checks that run after the gold table is built."""

import operator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import explode_rows, flag
from funnelwright.operators.outcomes import row_count
from funnelwright.plans.layers import Layers

# Check result statuses.
PASS = "PASS"
FAIL = "FAIL"
STEPS_SKIPPED = "CHECK — Users may skip steps (non-linear funnel)"
NEGATIVE_TIMES = "FAIL (Negative activation times detected)"


@dataclass(frozen=True)
class Check:
    """A validation check on gold table aggregates. A rule that evaluates to null does not pass."""

    name: str
    evidence: dict[str, Column]
    rules: list[Column]
    otherwise: str = FAIL


def gold_validation_suite(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the eight gold table checks and return one row per metric, with its check's status."""
    layers = Layers(spark, source, run_time)
    return validate_gold(layers.gold_user_metrics, layers.silver_users)


def funnel_anomaly_distribution(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the users who paid or started a trial without activating, and those with no anomaly."""
    return anomaly_distribution(Layers(spark, source, run_time).outcomes)


def validate_gold(gold: DataFrame, users: DataFrame) -> DataFrame:
    """Evaluate all checks in a single pass, so that one failure cannot mask another."""
    checks = _build_checks(users)
    metrics = gold.agg(
        *(
            agg_expr.cast("long").alias(metric)
            for check in checks
            for metric, agg_expr in check.evidence.items()
        )
    )
    check_results = explode_rows(
        {
            "test_name": lit(check.name),
            "evidence": map_from_arrays(
                lit(list(check.evidence)), array(*check.evidence)
            ),
            "status": when(reduce(operator.and_, check.rules), PASS).otherwise(
                check.otherwise
            ),
        }
        for check in checks
    )
    return metrics.select(check_results).select(
        "test_name", explode("evidence").alias("metric", "value"), "status"
    )


def anomaly_distribution(gold: DataFrame) -> DataFrame:
    """Return the user count and percentage per `funnel_anomaly`; null means no anomaly."""
    user_count = col("count")
    return (
        gold.groupBy("funnel_anomaly")
        .count()
        .select(
            lit("Funnel Anomaly Check").alias("test_name"),
            "funnel_anomaly",
            user_count.alias("user_count"),
            F.round(
                100.0 * user_count / F.sum(user_count).over(Window.partitionBy()), 2
            ).alias("pct_of_users"),
        )
        .orderBy(desc("user_count"))
    )


def _build_checks(users: DataFrame) -> list[Check]:
    ranges = (
        _min_max_aggregates("activated", "activated")
        | _min_max_aggregates("retained_7d", "retained")
        | _min_max_aggregates("paid", "paid")
    )
    null_counts = {
        f"null_{name.removesuffix('_7d')}": F.sum(flag(col(name).isNull()))
        for name in ("user_id", "activated", "retained_7d", "paid")
    }
    funnel_counts = {
        "total_signups": count("*"),
        "activated": F.sum("activated"),
        "trials": F.sum("started_trial"),
        "paid": F.sum("paid"),
    }
    steps = [col(step) for step in funnel_counts]
    exposure_range = _min_max_aggregates("quickstart_exposed", "value")
    return [
        Check(
            "Row Count Check",
            {"silver_users": row_count(users), "gold_users": count("*")},
            [col("silver_users") == col("gold_users")],
        ),
        Check(
            "Metric Range Check", ranges, [col(name).between(0, 1) for name in ranges]
        ),
        Check(
            "NULL Check - Key Columns",
            null_counts,
            [zeroifnull(name) == 0 for name in null_counts],
        ),
        Check(
            "Funnel Monotonicity Check",
            funnel_counts,
            [earlier >= later for earlier, later in zip(steps, steps[1:])],
            otherwise=STEPS_SKIPPED,
        ),
        Check(
            "QuickStart Binary Check",
            {"distinct_values": count_distinct("quickstart_exposed")} | exposure_range,
            [
                col("distinct_values") <= 2,
                *(col(name).between(0, 1) for name in exposure_range),
            ],
        ),
        Check(
            "Duplicate User Check",
            {"total_rows": count("*"), "distinct_users": count_distinct("user_id")},
            [col("total_rows") == col("distinct_users")],
        ),
        Check(
            "Activation Timing Check",
            _min_max_aggregates("hours_to_activation", "hours"),
            [zeroifnull("min_hours") >= 0],
            otherwise=NEGATIVE_TIMES,
        ),
        Check(
            "Event Depth Check",
            _min_max_aggregates("event_depth_48h", "depth"),
            [col("min_depth") >= 0],
        ),
    ]


def _min_max_aggregates(column: str, suffix: str) -> dict[str, Column]:
    return {f"min_{suffix}": F.min(column), f"max_{suffix}": F.max(column)}
