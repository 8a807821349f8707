"""Check iterative and resampling estimators against row-level NumPy reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from funnelwright.attribution.markov import (
    markov_campaign_attribution,
    compute_removal_effects,
)
from funnelwright.definitions import CONTROL, OUTCOMES
from funnelwright.experiments import adjustment, regression
from funnelwright.experiments.regression import (
    TERMS,
    estimate_exposure_odds_ratios,
    outcome_driver_regression,
)
from funnelwright.experiments.significance import (
    bootstrap_lift_intervals,
    bootstrap_ratios,
)
from tests.compare import sql_frame, sql_table
from tests.samples import table


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_odds_ratios(actual_df, gold: pd.DataFrame) -> None:
    channel_dummies = pd.get_dummies(gold["acquisition_channel"])
    design = np.hstack([gold[list(TERMS)], channel_dummies]).astype(float)
    expected = {}
    for outcome in OUTCOMES:
        weights = np.zeros(design.shape[1])
        for _ in range(60):
            probability = 1 / (1 + np.exp(-design @ weights))
            hessian = design.T @ (design * (probability * (1 - probability))[:, None])
            gradient = design.T @ (gold[outcome] - probability) - weights
            weights += np.linalg.solve(hessian + np.eye(len(weights)), gradient) / 2
        for term, weight in zip(TERMS, weights):
            expected[outcome, term] = (
                gold[term].sum(),
                approx(np.exp(weight), rel=1e-8),
            )
    assert {
        (outcome, term): (n, ratio) for outcome, term, n, ratio in actual_df.collect()
    } == expected


def test_regression_converges_to_optimum(spark, source):
    gold = sql_frame(source, "gold_user_metrics")
    assert_odds_ratios(outcome_driver_regression(spark, source), gold)


def test_regression_with_perfect_separation_and_constant_outcomes(spark):
    exposed = np.arange(20_000) % 2
    gold = pd.DataFrame(
        {"quickstart_exposed": exposed, "acquisition_channel": "search"}
    ).assign(
        **dict.fromkeys(TERMS[1:], 0),
        activated=exposed,
        retained_7d=1 - exposed,
        started_trial=1,
        paid=0,
    )
    assert_odds_ratios(estimate_exposure_odds_ratios(spark.createDataFrame(gold)), gold)


def test_raises_when_intercept_does_not_converge(spark, odd_source, monkeypatch):
    monkeypatch.setattr(regression, "INTERCEPT_STEPS", 2)
    with pytest.raises(Exception, match="an intercept did not converge in 2 steps"):
        outcome_driver_regression(spark, odd_source)


def test_cell_level_raking_matches_row_level_raking(spark, odd_source):
    gold = sql_frame(odd_source, "gold_user_metrics").assign(weight=1.0)
    for margin in ["acquisition_channel", "country", "signup_week"] * 10:
        target = gold.groupby(margin, dropna=False)["weight"].transform("size")
        current = gold.groupby(["exposure_group", margin], dropna=False)[
            "weight"
        ].transform("sum")
        gold["weight"] *= target / current

    expected = {}
    for group, rows in gold.groupby("exposure_group"):
        effective_sample_size = rows["weight"].sum() ** 2 / (rows["weight"] ** 2).sum()
        rates = [
            np.average(rows[outcome], weights=rows["weight"]) for outcome in OUTCOMES
        ]
        expected[group] = approx([len(rows), effective_sample_size, *rates], rel=1e-9)
    actual = adjustment.reweighted_exposure_outcomes(spark, odd_source).collect()
    assert {group: values for group, *values in actual} == expected


def test_bootstrap_matches_row_level_resampling(spark, sample_source):
    gold = sql_frame(sample_source, "gold_user_metrics")
    rng = np.random.default_rng(0)
    actual = bootstrap_lift_intervals(spark, sample_source).collect()
    assert len(actual) == 12
    assert actual == bootstrap_lift_intervals(spark, sample_source).collect()
    for group, metric, ratio, ci_lower, ci_upper in actual:
        treatment, control = (
            gold[gold["exposure_group"] == name][metric] for name in (group, CONTROL)
        )
        means = [
            rng.choice(rows, (4000, len(rows))).mean(axis=1)
            for rows in (treatment, control)
        ]
        assert ratio == approx(treatment.mean() / control.mean())
        assert [ci_lower, ci_upper] == approx(
            np.percentile(means[0] / means[1], [2.5, 97.5]), rel=0.04
        )


def test_bootstrap_ratio_is_null_when_control_rate_is_zero(spark):
    schema = "exposure_group string, " + ", ".join(
        f"{outcome} int" for outcome in OUTCOMES
    )
    gold_df = table(
        spark, schema, [(CONTROL, 1, 1, 0, 0), ("quickstart_only", 1, 0, 1, 0)]
    )
    assert {row.metric: row[2:] for row in bootstrap_ratios(gold_df).collect()} == {
        "activated": (1, 1, 1),
        "retained_7d": (0, 0, 0),
        "started_trial": (None, None, None),
        "paid": (None, None, None),
    }


def assert_removal_effects(actual_df, journeys: list[list[str]]) -> None:
    """Verify removal effects by solving the Markov chain with each campaign removed in turn."""
    states = sorted({state for journey in journeys for state in journey})
    counts = pd.DataFrame(0.0, states, states)
    for transition, count in Counter(
        t for path in journeys for t in zip(path, path[1:])
    ).items():
        counts.loc[transition] = count
    transitions = counts.div(counts.sum(axis=1).clip(lower=1), axis=0)

    def conversion_probability(transition_matrix: pd.DataFrame) -> float:
        fundamental_matrix = np.linalg.inv(np.eye(len(states)) - transition_matrix)
        return fundamental_matrix[states.index("Start"), states.index("Paid")]

    effects = {
        campaign: 1
        - conversion_probability(transitions.assign(**{campaign: 0.0}))
        / conversion_probability(transitions)
        for campaign in set(states) - {"Start", "Paid", "Lost"}
    }
    scale_factor = counts["Paid"].sum() / sum(effects.values())
    assert {campaign: values for campaign, *values in actual_df.collect()} == {
        name: approx(
            [sum(name in path for path in journeys), effect, effect * scale_factor],
            abs=1e-9,
        )
        for name, effect in effects.items()
    }


def test_removal_effects_match_direct_solution_per_campaign(spark, source):
    accounts = sql_table(source, "gold_accounts").to_pylist()
    paid_at = {row["user_id"]: row["paid_at"] for row in accounts}
    clicks = sql_frame(source, "silver_marketing_clicks").drop_duplicates()
    clicks = clicks.dropna(subset=["clicked_at", "utm_campaign"]).query(
        "utm_campaign != ''"
    )
    paths = {}
    for click in clicks.sort_values(
        ["clicked_at", "click_id", "utm_campaign"]
    ).itertuples():
        if click.clicked_at.date() <= (
            paid_at.get(click.user_id, date.min) or date.max
        ):
            paths.setdefault(click.user_id, []).append(click.utm_campaign)
    journeys = [
        ["Start", *paths[user], "Paid" if paid_at[user] else "Lost"] for user in paths
    ]
    assert_removal_effects(markov_campaign_attribution(spark, source), journeys)


def make_journey_tables(spark, journeys: list[list[str]]):
    start = datetime(2024, 6, 1)
    users = [
        (f"u{user_index}", start, date(2024, 7, 1) if path[-1] == "Paid" else None)
        for user_index, path in enumerate(journeys)
    ]
    clicks = [
        ("c1", f"u{user_index}", campaign, start + timedelta(minutes=40 * click_index))
        for user_index, path in enumerate(journeys)
        for click_index, campaign in enumerate(path[1:-1])
    ]
    click_schema = (
        "click_id string, user_id string, utm_campaign string, clicked_at timestamp_ntz"
    )
    return (
        table(spark, "user_id string, signup_at timestamp_ntz, paid_at date", users),
        table(spark, click_schema, clicks),
    )


def test_removal_effects_are_exact_with_many_campaigns(spark, as_if_large):
    rng = random.Random(4)
    campaigns = [f"c{i}" for i in range(40)]
    journeys = [
        [
            "Start",
            *rng.choices(campaigns, k=rng.randint(1, 4)),
            rng.choice(["Paid", "Lost"]),
        ]
        for _ in range(60)
    ]
    journeys.append(["Start", "dead_end", "dead_end", "Lost"])
    assert_removal_effects(
        compute_removal_effects(*make_journey_tables(spark, journeys)), journeys
    )


def test_raises_when_markov_chain_does_not_converge(spark):
    tables = make_journey_tables(spark, [["Start", *"ab" * 50, "Paid"]])
    with pytest.raises(ArithmeticError, match="did not converge"):
        compute_removal_effects(*tables, max_passes=8)


def test_removal_effects_are_null_without_conversions(spark):
    actual_df = compute_removal_effects(
        *make_journey_tables(spark, [["Start", "a", "a", "Lost"]])
    )
    assert actual_df.collect() == [("a", 1, None, None)]
