"""Uplift model estimating which users would benefit most from QuickStart.

A single logistic regression predicts activation from each feature and its interaction with
exposure. A user's uplift is the difference between the predictions with and without exposure.
L2 regularisation shrinks the coefficients of rare features, so users with those features mostly get
the common treatment effect. Only pre-signup features are used, as anything later may be an effect
of QuickStart. Exposure was not randomised: the estimate is causal only to the extent that these
features control for confounding.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat, count, lit, transform, when

from funnelwright.definitions import BEFORE_SIGNUP, RUN_TIME
from funnelwright.models.histories import build_user_history_features
from funnelwright.models.training import (
    TRAIN,
    fit_binary_classifier,
    load_model,
    save_model,
    split_by_signup,
    with_score,
)
from funnelwright.models.traits import NUM_HASH_BUCKETS, build_feature_vectorizer
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise
from funnelwright.sources.warehouse import Warehouse

MODEL_NAME = "quickstart_uplift_model"
TEST_MONTHS = 2
L2_PENALTY = 2.5
NUM_PRIORITY_TIERS = 5


def quickstart_uplift_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    test_months: int = TEST_MONTHS,
    retrain: bool = True,
    num_hash_buckets: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Estimate how much QuickStart would raise each user's activation probability.

    `priority` is the uplift quintile, with 1 the highest. The model is saved, and
    `quickstart_uplift_quality` compares predicted and observed uplift for held-out later signups.
    """
    layers = Layers(spark, source, run_time)
    warehouse = Warehouse(spark, output)
    # Users without a signup time cannot activate, so they are scored but excluded from training.
    has_signup_time = col("signup_at").isNotNull()
    split = when(has_signup_time, split_by_signup(run_time, test_months)).otherwise(
        "undated"
    )
    gold = layers.outcomes
    gold_cols = ["quickstart_exposed", "activated"]
    users = build_user_history_features(
        layers, gold, gold_cols, BEFORE_SIGNUP, num_hash_buckets, with_flags=False
    )
    users = users.select("user_id", split.alias("split"), *gold_cols, "traits")
    examples = materialise(users, "uplift")
    if retrain:
        model = fit_uplift(examples.filter(col("split") == TRAIN))
        save_model(warehouse, MODEL_NAME, model)
    else:
        model = load_model(warehouse, MODEL_NAME)
    scored = _with_priority(materialise(with_uplift(model, examples), "uplift"))
    warehouse["quickstart_uplift_quality"].replace(uplift_by_priority(scored))
    return scored


def fit_uplift(users: DataFrame) -> PipelineModel:
    """Fit on users with `traits`, `quickstart_exposed` and `activated`."""
    examples = users.select(
        _add_treatment_interactions(col("quickstart_exposed") == 1, "traits").alias(
            "traits"
        ),
        col("activated").alias("label"),
    )
    return fit_binary_classifier(examples, build_feature_vectorizer(), L2_PENALTY)


def with_uplift(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Replace `traits` with activation probabilities with and without QuickStart, and `uplift`."""
    scored = users.withColumnRenamed("traits", "own_traits")
    for score_col, exposed in (("chance_with", True), ("chance_without", False)):
        counterfactual = scored.withColumn(
            "traits", _add_treatment_interactions(lit(exposed), "own_traits")
        )
        scored = with_score(model, counterfactual, score_col)
    uplift = col("chance_with") - col("chance_without")
    return scored.withColumn("uplift", uplift).drop("traits", "own_traits")


def uplift_by_priority(scored: DataFrame) -> DataFrame:
    """Return the mean predicted uplift and the observed uplift per split and priority."""
    exposed_rate, unexposed_rate = (
        avg(when(col("quickstart_exposed") == exposed, col("activated")))
        for exposed in (1, 0)
    )
    return scored.groupBy("split", "priority").agg(
        count("*").alias("users"),
        avg("uplift").alias("predicted_uplift"),
        (exposed_rate - unexposed_rate).alias("observed_uplift"),
    )


def _add_treatment_interactions(exposed: Column, features_col: str) -> Column:
    interactions = transform(
        features_col, lambda feature: concat(lit("exposed "), feature)
    )
    return when(exposed, concat(features_col, interactions)).otherwise(
        col(features_col)
    )


def _with_priority(scored: DataFrame) -> DataFrame:
    probabilities = [tier / NUM_PRIORITY_TIERS for tier in range(1, NUM_PRIORITY_TIERS)]
    quantiles = scored.approxQuantile("uplift", probabilities, relativeError=0.001)
    below_quantile_flags = [
        (col("uplift") < quantile).cast("int") for quantile in quantiles
    ]
    return scored.withColumn("priority", sum(below_quantile_flags, lit(1)))
