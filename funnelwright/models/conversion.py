"""Paid conversion prediction from each user's first 48 hours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelwright.definitions import FIRST_48_HOURS, RUN_TIME
from funnelwright.functions.times import TimeRange
from funnelwright.models.histories import build_user_history_features
from funnelwright.models.training import (
    TRAIN,
    fit_binary_classifier,
    load_model,
    compute_ranking_metrics,
    save_model,
    split_by_signup,
    with_score,
)
from funnelwright.models.traits import NUM_HASH_BUCKETS, build_feature_vectorizer
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise
from funnelwright.sources.warehouse import Warehouse

MODEL_NAME = "paid_conversion_model"
TEST_MONTHS = 3
L2_PENALTY = 15.0


def paid_conversion_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    test_months: int = TEST_MONTHS,
    retrain: bool = True,
    trait_codes: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Train a paid conversion model on earlier signups and score every user with a signup time.

    The model is saved, and its train and test metrics are written to `paid_conversion_quality`.
    If `retrain` is false, the saved model is used instead, and `trait_codes` must match the value
    it was trained with.
    """
    layers = Layers(spark, source, run_time)
    warehouse = Warehouse(spark, output)
    feature_window = TimeRange(end=FIRST_48_HOURS.end)
    split = split_by_signup(run_time, test_months)
    users = (
        build_user_history_features(
            layers, layers.profiles, ["paid"], feature_window, trait_codes
        )
        .filter(col("signup_at").isNotNull())
        .select("user_id", split.alias("split"), col("paid").alias("label"), "traits")
    )
    examples = materialise(users, "conversion")
    if retrain:
        model = fit_binary_classifier(
            examples.filter(col("split") == TRAIN),
            build_feature_vectorizer(),
            L2_PENALTY,
        )
        save_model(warehouse, MODEL_NAME, model)
    else:
        model = load_model(warehouse, MODEL_NAME)
    scored_df = with_score(model, examples, "score").drop("traits")
    warehouse["paid_conversion_quality"].replace(
        compute_ranking_metrics(scored_df, "label", "score", "split")
    )
    return scored_df
