"""Statistical significance of differences between the exposure groups and control."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullifzero, sqrt, try_divide

from funnelwright.definitions import RUN_TIME
from funnelwright.operators.outcomes import compare_to_control
from funnelwright.plans.layers import Layers

# Normal quantiles for a two-sided test at the 5% level, and for 80% power.
Z_95 = 1.96
Z_POWER = 0.84
RESAMPLES = 10_000

_INTERVAL_SCHEMA = pa.schema(
    {
        "exposure_group": pa.string(),
        "metric": pa.string(),
        "rate_ratio": pa.float64(),
        "ci_low": pa.float64(),
        "ci_high": pa.float64(),
    }
)


def exposure_significance(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test each exposed group's outcome rates against control, with 95% intervals for the lift."""
    return run_two_proportion_tests(Layers(spark, source, run_time).outcomes)


def bootstrap_lift_intervals(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each exposed group's rate ratios against control."""
    return bootstrap_ratios(Layers(spark, source, run_time).outcomes, seed=seed)


def minimum_detectable_lift(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the minimum detectable lift per exposed group and channel, given its sample size."""
    return compute_min_detectable_lifts(Layers(spark, source, run_time).outcomes)


def run_two_proportion_tests(gold: DataFrame) -> DataFrame:
    """Compute a pooled z-test and a Wald interval per group and outcome.

    Results are not corrected for multiple comparisons.
    """
    users = col("users")
    control_users = col("control_users")
    rate = col("successes") / users
    control_rate = col("control_successes") / control_users
    lift = rate - control_rate
    margin = Z_95 * sqrt(
        rate * (1 - rate) / users + control_rate * (1 - control_rate) / control_users
    )
    z_score = try_divide(lift, _pooled_standard_error())
    return compare_to_control(gold).select(
        "exposure_group",
        "metric",
        "users",
        "control_users",
        rate.alias("rate"),
        control_rate.alias("control_rate"),
        lift.alias("lift"),
        (lift - margin).alias("ci_low"),
        (lift + margin).alias("ci_high"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > Z_95, lit(False)).alias("significant"),
    )


def compute_min_detectable_lifts(
    gold: DataFrame, segment_col: str = "acquisition_channel"
) -> DataFrame:
    """Compute the observed lift and the minimum detectable lift at 80% power for each segment.

    The detectable lift is null when the pooled outcome rate is 0 or 1.
    """
    control_rate = col("control_successes") / col("control_users")
    return compare_to_control(gold, segment_col).select(
        "exposure_group",
        segment_col,
        "metric",
        "users",
        "control_users",
        (col("successes") / col("users") - control_rate).alias("lift"),
        nullifzero((Z_95 + Z_POWER) * _pooled_standard_error()).alias(
            "detectable_lift"
        ),
    )


def bootstrap_ratios(
    gold: DataFrame, num_resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute percentile intervals for rate ratios by resampling each group with replacement.

    For a binary outcome, the success count in a resample is exactly binomial. Spark therefore
    aggregates gold to at most twelve rows of counts, and no rows need to be replicated.
    """
    rng = np.random.default_rng(seed)
    counts = sorted(compare_to_control(gold).collect())
    intervals = [_bootstrap_ratio_interval(row, num_resamples, rng) for row in counts]
    return gold.sparkSession.createDataFrame(
        pa.Table.from_pylist(intervals, _INTERVAL_SCHEMA)
    )


def _pooled_standard_error() -> Column:
    """Return the standard error of the lift under the null hypothesis of no exposure effect."""
    users = col("users")
    control_users = col("control_users")
    pooled_rate = (col("successes") + col("control_successes")) / (
        users + control_users
    )
    return sqrt(pooled_rate * (1 - pooled_rate) * (1 / users + 1 / control_users))


def _bootstrap_ratio_interval(
    counts: Row, num_resamples: int, rng: np.random.Generator
) -> dict:
    result = {"exposure_group": counts.exposure_group, "metric": counts.metric}
    if not counts.control_successes:
        return result
    sizes = np.array([counts.users, counts.control_users])
    rates = np.array([counts.successes, counts.control_successes]) / sizes
    exposed, control = (rng.binomial(sizes, rates, (num_resamples, 2)) / sizes).T
    low, high = np.percentile(exposed[control > 0] / control[control > 0], [2.5, 97.5])
    return result | {"rate_ratio": rates[0] / rates[1], "ci_low": low, "ci_high": high}
