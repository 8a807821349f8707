"""Ridge logistic regression of each outcome on the exposures, with one intercept per channel.

Channels are free text, so their cardinality is unbounded and their intercepts are never collected.
Given the five exposure coefficients, each intercept is a one-dimensional problem solved within its
channel's row. A Newton step on the coefficients then needs only sums per exposure pattern, at most
128 rows across the four outcomes, and converges to the exact optimum in a few iterations.
"""

import json
from collections.abc import Callable
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    col,
    collect_list,
    exp,
    from_json,
    getbit,
    inline,
    lit,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from funnelwright.definitions import OUTCOMES, RUN_TIME, TRACKED_CAMPAIGNS
from funnelwright.functions.columns import evaluate_once
from funnelwright.operators.outcomes import count_outcomes
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise

TERMS = ("quickstart_exposed", *(f"touched_{name}" for name in TRACKED_CAMPAIGNS))
TOLERANCE = 1e-6
MAX_ITERATIONS = 200
INTERCEPT_STEPS = 60

# Row p holds the term indicators for exposure pattern p, a bitmask in which bit i is term i.
_DESIGN_MATRIX = (np.arange(2 ** len(TERMS))[:, None] >> np.arange(len(TERMS))) & 1


def outcome_driver_regression(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate QuickStart and campaign effects on each outcome, controlling for channel."""
    return estimate_exposure_odds_ratios(Layers(spark, source, run_time).outcomes)


def estimate_exposure_odds_ratios(gold: DataFrame) -> DataFrame:
    """Estimate odds ratios by maximising log-likelihood - 0.5 * sum(coefficients ** 2)."""
    # The rows are small but expensive to fit, so repartition across all cores regardless of size.
    num_partitions = gold.sparkSession.sparkContext.defaultParallelism
    channels = materialise(
        _aggregate_cells_by_channel(gold).repartition(num_partitions), "regression"
    )
    fit_columns = _build_channel_fit_columns()
    coefficients = np.zeros((len(OUTCOMES), len(TERMS)))
    for _ in range(MAX_ITERATIONS):
        sums = _compute_pattern_sums(
            channels, fit_columns, coefficients @ _DESIGN_MATRIX.T
        )
        steps = np.array(
            [_compute_newton_step(*model) for model in zip(sums, coefficients)]
        )
        coefficients += steps
        if np.abs(steps).max() < TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"the regression did not converge in {MAX_ITERATIONS} steps"
        )

    result = {
        "outcome": np.repeat(list(OUTCOMES), len(TERMS)),
        "term": np.tile(TERMS, len(OUTCOMES)),
        "term_users": (sums[:, :, 0].astype(np.int64) @ _DESIGN_MATRIX).ravel(),
        "odds_ratio": np.exp(coefficients).ravel(),
    }
    return gold.sparkSession.createDataFrame(pa.table(result))


def _aggregate_cells_by_channel(gold: DataFrame) -> DataFrame:
    """Aggregate counts per outcome index and channel, one cell per pattern (at most 32)."""
    pattern = sum(col(term) * 2**bit for bit, term in enumerate(TERMS))
    return (
        count_outcomes(
            gold.withColumn("pattern", pattern), "acquisition_channel", "pattern"
        )
        .select("*", posexplode(array(*OUTCOMES)).alias("outcome", "successes"))
        .groupBy("outcome", "acquisition_channel")
        .agg(
            sort_array(collect_list(struct("pattern", "users", "successes"))).alias(
                "cells"
            )
        )
    )


def _build_channel_fit_columns() -> dict[str, Column]:
    """Build the columns for a channel's optimal intercept and fitted cells, in dependency order.

    `shares` is the fraction of a change in each term's coefficient that the intercept would absorb.
    """
    fitted = col("fitted")
    shares = transform(
        sequence(lit(0), lit(len(TERMS) - 1)),
        lambda bit: _sum_cells(
            fitted, lambda cell: cell.variance * getbit(cell.pattern, bit)
        )
        / (1 + _sum_cells(fitted, lambda cell: cell.variance)),
    )
    return {
        "intercept": evaluate_once(_fit_intercept()),
        "fitted": evaluate_once(_evaluate_cells(col("intercept"))),
        "shares": shares,
    }


def _compute_pattern_sums(
    channels: DataFrame, fit_columns: dict[str, Column], log_odds: np.ndarray
) -> np.ndarray:
    """Sum users, residual, variance and the coupling with each term, by outcome and pattern.

    `log_odds` is the contribution of the exposure terms to each pattern's log-odds.
    """
    offsets = from_json(lit(json.dumps(log_odds.tolist())), "array<array<double>>")
    channels = channels.withColumn("log_odds", offsets[col("outcome")])
    for name, column in fit_columns.items():
        channels = channels.withColumn(name, column)
    rows = (
        channels.select("outcome", "shares", inline("fitted"))
        .groupBy("outcome", "pattern")
        .agg(
            *map(F.sum, ("users", "residual", "variance")),
            *(F.sum(col("variance") * col("shares")[bit]) for bit in range(len(TERMS))),
        )
        .collect()
    )
    sums = np.zeros((*log_odds.shape, 3 + len(TERMS)))
    for outcome, pattern, *values in rows:
        sums[outcome, pattern] = values
    return sums


def _evaluate_cells(intercept: Column) -> Column:
    """Compute the residual and variance of each cell in a channel for the given intercept."""

    def evaluate_cell(cell: Column) -> Column:
        probability = 1 / (1 + exp(-intercept - col("log_odds")[cell.pattern]))
        return struct(
            cell.pattern.alias("pattern"),
            cell.users.alias("users"),
            (cell.successes - cell.users * probability).alias("residual"),
            (cell.users * probability * (1 - probability)).alias("variance"),
        )

    return transform("cells", evaluate_cell)


def _fit_intercept() -> Column:
    """Fit a channel's intercept with Newton's method. Iterations after convergence are no-ops."""

    def update_state(state: Column, _: Column) -> Column:
        fitted = _evaluate_cells(state.intercept)
        gradient = _sum_cells(fitted, lambda cell: cell.residual) - state.intercept
        # Damp large Newton steps logarithmically to avoid overshooting.
        step = (
            asinh(gradient / (1 + _sum_cells(fitted, lambda cell: cell.variance)) * 2)
            / 2
        )
        next_state = build_state(state.intercept + step, state.intercept)
        return when(has_converged(state), state).otherwise(next_state)

    def has_converged(state: Column) -> Column:
        return F.abs(state.intercept - state.previous) < TOLERANCE

    def extract_intercept(state: Column) -> Column:
        error = raise_error(f"an intercept did not converge in {INTERCEPT_STEPS} steps")
        return when(has_converged(state), state.intercept).otherwise(error)

    def build_state(intercept: Column, previous: Column) -> Column:
        return struct(intercept.alias("intercept"), previous.alias("previous"))

    iterations = sequence(lit(1), lit(INTERCEPT_STEPS))
    return aggregate(
        iterations,
        build_state(lit(0.0), lit(float("inf"))),
        update_state,
        extract_intercept,
    )


def _sum_cells(cells: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(cells, lit(0.0), lambda acc, cell: acc + value_fn(cell))


def _compute_newton_step(sums: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Compute the Newton step for one outcome, with the same damping as the intercept steps."""
    residual = sums[:, 1]
    variance = sums[:, 2]
    coupling = sums[:, 3:]
    gradient = _DESIGN_MATRIX.T @ residual - coefficients
    neg_hessian = _DESIGN_MATRIX.T @ (
        variance[:, None] * _DESIGN_MATRIX - coupling
    ) + np.eye(len(TERMS))
    step = np.linalg.solve(neg_hessian, gradient)
    step_norm = np.abs(step).max()
    return step * np.arcsinh(2 * step_norm) / (2 * step_norm) if step_norm else step
