"""Test that models beat baselines on holdout data, avoid leakage, and recover simulated effects."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from funnelwright.definitions import OUTCOMES
from funnelwright.functions.times import at
from funnelwright.jobs import get_jobs_in_area
from funnelwright.models import (
    channels,
    conversion,
    lapse,
    propensity,
    segments,
    training,
    uplift,
)
from funnelwright.models.traits import trait, with_hashed_features
from funnelwright.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, to_pandas, sql_frame
from tests.samples import event, generate_edge_case_exports, table, write_exports


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Simulate users with a known treatment effect, confounded by acquisition channel.

    Search users have higher exposure and baseline success rates, but QuickStart only
    improves outcomes for social users.
    """
    rng = np.random.default_rng(0)
    is_search = rng.random(20_000) < 0.5
    exposed = rng.random(len(is_search)) < np.where(is_search, 0.8, 0.2)
    success = rng.random(len(is_search)) < np.where(is_search, 0.7, 0.2 + 0.3 * exposed)
    users = {
        "user_id": np.arange(len(is_search)).astype(str),
        "acquisition_channel": np.where(is_search, "search", "social"),
        "quickstart_exposed": exposed.astype(int),
    } | dict.fromkeys(OUTCOMES, success.astype(int))
    constant_columns = {"country": lit("Canada"), "signup_at": at(datetime(2024, 6, 1))}
    return spark.createDataFrame(pd.DataFrame(users)).withColumns(constant_columns)


@pytest.mark.parametrize("job", get_jobs_in_area("models").values())
def test_predictions_have_unique_keys_and_no_nulls_on_edge_cases(
    spark, odd_source, job
):
    result = to_pandas(job(spark, odd_source).drop("known_channel"))
    assert len(result) > 0
    assert result.iloc[:, 0].is_unique
    assert result.notna().all(axis=None)


def test_conversion_model_beats_depth_baseline_and_reloads(
    spark, sample_source, tmp_path
):
    scored_df = conversion.paid_conversion_model(spark, sample_source, tmp_path)
    users = to_pandas(scored_df).merge(sql_frame(sample_source, "gold_accounts"))
    train = users.query("split == 'train'")
    test = users.query("split == 'test'")
    assert train["signup_at"].max() < datetime(2024, 10, 1) <= test["signup_at"].min()
    assert train["score"].mean() == approx(train["paid"].mean(), abs=0.01)
    auc = roc_auc(test["paid"], test["score"])
    assert auc > roc_auc(test["paid"], test["event_depth_48h"]) + 0.03

    report_df = Warehouse(spark, tmp_path)["paid_conversion_quality"].read()
    assert report_df.where("split = 'test'").first().roc_auc == approx(auc, abs=0.001)
    rescored_df = conversion.paid_conversion_model(
        spark, sample_source, tmp_path, retrain=False
    )
    assert_same_rows(rescored_df, scored_df)


def test_conversion_scores_ignore_late_events_and_held_out_payments(spark, tmp_path):
    exports = generate_edge_case_exports()
    original_source = write_exports(tmp_path / "before", **exports)
    scored_df = conversion.paid_conversion_model(spark, original_source, test_months=2)
    for user_id, split, *_ in scored_df.collect():
        exports["raw_events"].append(event(user_id, "view_pricing", "2024-12-31"))
        if split == "test":
            exports["raw_subscriptions"].append(
                {"subscription_id": "b1", "user_id": user_id}
            )
    updated_source = write_exports(tmp_path / "after", **exports)
    rescored_df = conversion.paid_conversion_model(spark, updated_source, test_months=2)
    assert scored_df.select("score").distinct().count() > 10
    assert_same_rows(rescored_df.drop("label"), scored_df.drop("label"))


@pytest.mark.parametrize(("month", "score"), [(6, 0), (12, 0.5)])
def test_conversion_score_falls_back_with_fewer_than_two_classes(
    spark, tmp_path, month, score
):
    user = {"user_id": "u1", "signup_date": datetime(2024, month, 1)}
    source = write_exports(tmp_path, raw_users=[user])
    assert conversion.paid_conversion_model(spark, source).first().score == score


def test_lapse_model_matches_recency_baseline_without_leakage(spark, sample_exports):
    events = sql_frame(sample_exports, "silver_events")
    cutoff = datetime(2024, 11, 1)
    days = (events["event_ts"] - cutoff) / pd.Timedelta(days=1)
    recency = -days[(days >= -28) & (days < 0)].groupby(events["user_id"]).max()
    retained_user_ids = events["user_id"][(days >= 0) & (days < 28)]

    scored_df = lapse.user_lapse_model(spark, sample_exports)
    users = to_pandas(scored_df).set_index("user_id").sort_index()
    assert list(users.index) == list(recency.index)
    assert list(users["lapsed"] == 0) == list(users.index.isin(retained_user_ids))
    assert (
        roc_auc(users["lapsed"], users["lapse_score"])
        > roc_auc(users["lapsed"], recency) - 0.03
    )

    cutoffs = {"train_cutoff": datetime(2024, 10, 1), "score_cutoff": cutoff}
    as_of_cutoff_df = lapse.user_lapse_model(
        spark, sample_exports, run_time=cutoff, **cutoffs
    )
    assert_same_rows(as_of_cutoff_df.drop("lapsed"), scored_df.drop("lapsed"))


def test_lapse_score_falls_back_when_all_training_users_lapsed(spark, tmp_path):
    events = [event("u1", "search", "2024-09-03"), event("u2", "search", "2024-10-04")]
    source = write_exports(
        tmp_path, raw_events=[*events, event("u2", "search", "2024-11-01")]
    )
    assert lapse.user_lapse_model(spark, source).collect() == [("u2", 0, 0.5)]


def test_propensity_weights_balance_channels(spark, sample_source, tmp_path):
    users = to_pandas(
        propensity.quickstart_propensity_scores(spark, sample_source, tmp_path)
    )
    exposed = users["quickstart_exposed"] == 1
    share = users["quickstart_exposed"].mean()
    assert users["propensity"].between(0.02, 0.98).all()
    assert users["propensity"].mean() == approx(share, abs=0.01)
    assert (
        np.log(users["weight"]).mean()
        < -np.log(np.where(exposed, share, 1 - share)).mean()
    )

    users = users.merge(sql_frame(sample_source, "gold_accounts"))
    channel_mix = users.pivot_table(
        "weight", "acquisition_channel", "quickstart_exposed", "sum", 0
    )
    channel_mix /= channel_mix.sum()
    assert (channel_mix[1] - channel_mix[0]).abs().max() < 0.03
    report = to_pandas(Warehouse(spark, tmp_path)["propensity_balance"].read())
    reported_shares = report.set_index("acquisition_channel")["exposed_share_after"]
    assert reported_shares.to_dict() == approx(channel_mix[1].to_dict())


def test_propensity_weighting_recovers_simulated_effect(planted):
    lifts = propensity.compute_weighted_lifts(
        propensity.compute_propensity_weights(planted, *OUTCOMES)
    ).collect()
    assert [row.metric for row in lifts] == list(OUTCOMES)
    for row in lifts:
        assert row.standard_error == approx(0.009, abs=0.002)
        assert row.lift == approx(0.15, abs=3 * row.standard_error)


def test_uplift_model_recovers_simulated_effect_per_channel(planted):
    users_df = with_hashed_features(planted, [trait("channel", "acquisition_channel")])
    scored_df = uplift.with_uplift(uplift.fit_uplift(users_df), users_df)
    channel_uplift_df = scored_df.groupBy("acquisition_channel").avg("uplift")
    assert dict(channel_uplift_df.collect()) == approx(
        {"search": 0, "social": 0.3}, abs=0.03
    )


def test_uplift_priorities_are_quintiles_and_model_reloads(
    spark, sample_source, tmp_path
):
    scored_df = uplift.quickstart_uplift_model(spark, sample_source, tmp_path)
    users = to_pandas(scored_df)
    quintiles = users.groupby("priority")["uplift"].agg(["min", "max"])
    assert list(quintiles.index) == [1, 2, 3, 4, 5]
    for priority, cutoff in quintiles["min"].items():
        above = (users["uplift"] > cutoff).mean()
        at_or_above = (users["uplift"] >= cutoff).mean()
        assert above - 0.002 <= priority / 5 <= at_or_above + 0.002
    assert (quintiles["min"].to_numpy()[:-1] > quintiles["max"].to_numpy()[1:]).all()

    for row in (
        Warehouse(spark, tmp_path)["quickstart_uplift_quality"]
        .read()
        .dropna()
        .collect()
    ):
        group = users[
            (users["split"] == row.split) & (users["priority"] == row.priority)
        ]
        rates = group.groupby("quickstart_exposed")["activated"].mean()
        assert row[2:] == approx(
            (len(group), group["uplift"].mean(), rates[1] - rates[0])
        )
    rescored_df = uplift.quickstart_uplift_model(
        spark, sample_source, tmp_path, retrain=False
    )
    assert_same_rows(rescored_df.drop("priority"), scored_df.drop("priority"))


def test_propensity_model_adjusts_for_rare_category(planted):
    is_rare = (col("user_id").cast("int") < 120) & (col("quickstart_exposed") == 1)
    users = planted.withColumn("country", when(is_rare, "Malta").otherwise("Canada"))
    social_df = propensity.compute_propensity_weights(users).where(
        "acquisition_channel = 'social'"
    )
    by_country = dict(social_df.groupBy("country").avg("propensity").collect())
    assert by_country["Canada"] == approx(0.2, abs=0.02) and by_country["Malta"] > 0.7


def test_non_convergence_is_logged(planted, monkeypatch, caplog):
    monkeypatch.setattr(training, "MAX_ITERATIONS", 1)
    propensity.compute_propensity_weights(planted)
    assert "logistic regression did not converge" in caplog.text


def test_segments_form_compact_clusters_and_profiles_are_saved(
    spark, sample_source, tmp_path
):
    events = sql_frame(sample_source, "silver_events")
    sizes = events.groupby("user_id").size()
    top_event_types = events["event_type"].value_counts().index[:10]
    counts = pd.crosstab(events["user_id"], events["event_type"]).reindex(
        sizes.index, fill_value=0
    )
    profiles = counts[top_event_types].div(sizes, axis=0)

    users = to_pandas(segments.behaviour_segments(spark, sample_source, tmp_path))
    users = users.set_index("user_id").sort_index()
    assert users["events"].to_dict() == sizes.to_dict()
    centroids = profiles.groupby(users["segment"]).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == users["segment"]).mean() > 0.97
    assert (
        distances.min(axis=1).sum()
        < 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for segment, size, profile in (
        Warehouse(spark, tmp_path)["segment_profiles"].read().collect()
    ):
        assert size == (users["segment"] == segment).sum()
        assert profile == approx(centroids.loc[segment].to_dict())


@pytest.mark.parametrize("event_type", [None, "search"])
def test_identical_profiles_share_one_segment(spark, tmp_path, event_type):
    events = [event(user_id, event_type, "2024-06-01") for user_id in ("u1", "u2")]
    segments_df = segments.behaviour_segments(
        spark, write_exports(tmp_path, raw_events=events)
    )
    assert sorted(segments_df.collect()) == [("u1", 1, 0), ("u2", 1, 0)]


def test_channel_imputation_beats_majority_class_baseline(
    spark, sample_source, tmp_path
):
    users = to_pandas(
        channels.unknown_channel_imputation(spark, sample_source, tmp_path)
    )
    train = users.query("split == 'train'")
    test = users.query("split == 'test'")
    accuracy = (test["predicted_channel"] == test["known_channel"]).mean()
    assert (
        accuracy
        > (test["known_channel"] == train["known_channel"].mode()[0]).mean() + 0.1
    )
    assert set(users["predicted_channel"]) <= set(train["known_channel"])
    assert list(users["known_channel"].isna()) == list(users["split"] == "unknown")
    report_df = Warehouse(spark, tmp_path)["predicted_channel_accuracy"].read()
    assert report_df.where("split = 'test'").first().accuracy == approx(accuracy)


def test_channel_imputation_predicts_many_minority_classes(spark, tmp_path):
    channel_names = ["large"] * 1000 + [f"small{i}" for i in range(150)] * 10
    users = [
        {
            "user_id": f"u{month}-{i}",
            "signup_date": datetime(2024, month, 1),
            "utm_source": name,
        }
        for month in (6, 12)
        for i, name in enumerate(channel_names)
    ]
    clicks = [user | {"click_id": f"c{i}"} for user in users for i in range(4)]
    source = write_exports(tmp_path, raw_users=users, raw_marketing_clicks=clicks)
    predictions = to_pandas(channels.unknown_channel_imputation(spark, source))
    assert list(predictions["predicted_channel"]) == list(predictions["known_channel"])


@pytest.mark.parametrize(("split", "predicted"), [("train", "search"), ("test", None)])
def test_channel_prediction_falls_back_with_fewer_than_two_classes(
    spark, split, predicted
):
    rows = [("u1", split, "search"), ("u2", "unknown", None)]
    users_df = table(spark, "user_id string, split string, known_channel string", rows)
    predictions_df = channels.predict_channels(with_hashed_features(users_df, []))
    assert {row.predicted_channel for row in predictions_df.collect()} == {predicted}
