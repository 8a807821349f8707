"""Covariate-adjusted comparisons of exposure groups, using stratification and raking.

Users with the same covariate values are interchangeable, so both methods use per-cell counts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from funnelwright.definitions import OUTCOMES, RUN_TIME
from funnelwright.functions.columns import total
from funnelwright.operators.outcomes import count_outcomes
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise

STRATA = ("acquisition_channel", "country", "trial_campaign_exposed")
MARGINS = ("acquisition_channel", "country", "signup_week")
RAKING_ITERATIONS = 10


def stratified_quickstart_lift(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate QuickStart's effect, stratified by channel, country and campaign exposure."""
    return compute_stratified_lift(Layers(spark, source, run_time).outcomes)


def reweighted_exposure_outcomes(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare exposure groups, each reweighted to the overall mix of channel, country and week."""
    return compute_raked_outcomes(Layers(spark, source, run_time).outcomes)


def compute_stratified_lift(
    gold: DataFrame, strata: Sequence[str] = STRATA
) -> DataFrame:
    """Return the crude lift and the size-weighted mean lift over strata with users in both arms."""
    is_exposed = col("quickstart_exposed") == 1
    cells = gold.groupBy(*strata).agg(
        _aggregate_arm(is_exposed).alias("on"), _aggregate_arm(~is_exposed).alias("off")
    )

    n_treated = col("on.users")
    n_control = col("off.users")
    has_both_arms = (n_treated > 0) & (n_control > 0)
    users_covered = total(n_treated + n_control, where=has_both_arms)
    lifts = []
    for outcome in OUTCOMES:
        treated_successes = col(f"on.{outcome}")
        control_successes = col(f"off.{outcome}")
        crude_lift = _lift(
            *map(F.sum, (treated_successes, n_treated, control_successes, n_control))
        )
        weighted_lift = _lift(
            treated_successes, n_treated, control_successes, n_control
        ) * (n_treated + n_control)
        lifts.append(
            struct(
                lit(outcome).alias("metric"),
                crude_lift.alias("crude_lift"),
                try_divide(F.sum(weighted_lift), users_covered).alias("adjusted_lift"),
                count_if(has_both_arms).alias("strata"),
                users_covered.alias("users_covered"),
            )
        )
    return cells.agg(array(*lifts).alias("lifts")).select(inline("lifts"))


def compute_raked_outcomes(
    gold: DataFrame,
    margins: Sequence[str] = MARGINS,
    iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Return weighted outcome rates per group after iterative proportional fitting to `margins`.

    A user's weight is the product of one factor per margin, so each step updates one small table.
    """
    # Wrap each margin value in a struct to make the join key null-safe.
    join_keys = {
        margin: struct("exposure_group", col(margin).alias("value"))
        for margin in margins
    }
    counts = count_outcomes(gold, "exposure_group", *margins)
    cells = materialise(counts.withColumns(join_keys), "raking")
    factors: dict[str, DataFrame] = {}
    for margin in list(margins) * iterations:
        factors.pop(margin, None)
        factors[margin] = materialise(
            _compute_raking_factors(_apply_weights(cells, factors), margin), "raking"
        )

    weight = col("weight")
    weighted_users = weight * col("users")
    effective_sample_size = least(
        F.pow(F.sum(weighted_users), 2) / F.sum(weighted_users * weight), F.sum("users")
    )
    return (
        _apply_weights(cells, factors)
        .groupBy("exposure_group")
        .agg(
            F.sum("users").alias("users"),
            effective_sample_size.alias("effective_users"),
            *(
                (F.sum(weight * col(outcome)) / F.sum(weighted_users)).alias(
                    f"{label}_rate"
                )
                for outcome, label in OUTCOMES.items()
            ),
        )
    )


def _apply_weights(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    cells = cells.withColumn("weight", lit(1.0))
    for margin, margin_factors in factors.items():
        weight = col("weight") * col("factor")
        cells = (
            cells.join(margin_factors, margin)
            .withColumn("weight", weight)
            .drop("factor")
        )
    return cells


def _compute_raking_factors(cells: DataFrame, margin: str) -> DataFrame:
    """Return factors that scale each group's weighted count to the margin value's overall count."""
    target_count = F.sum("users").over(Window.partitionBy(f"{margin}.value"))
    return (
        cells.groupBy(margin)
        .agg(
            F.sum("users").alias("users"),
            F.sum(col("weight") * col("users")).alias("mass"),
        )
        .select(margin, (target_count / col("mass")).alias("factor"))
    )


def _lift(
    treated_successes: Column,
    n_treated: Column,
    control_successes: Column,
    n_control: Column,
) -> Column:
    return try_divide(treated_successes, n_treated) - try_divide(
        control_successes, n_control
    )


def _aggregate_arm(in_arm: Column) -> Column:
    successes = [total(outcome, where=in_arm).alias(outcome) for outcome in OUTCOMES]
    return struct(count_if(in_arm).alias("users"), *successes)
