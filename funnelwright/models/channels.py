"""Acquisition channel imputation for users whose channel is unknown."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.models.training import TRAIN, split_by_signup
from funnelwright.models.traits import (
    BIAS_FEATURE,
    NUM_HASH_BUCKETS,
    observed,
    trait,
    with_hashed_features,
)
from funnelwright.operators.skew import salted_lookup_join
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import FROM_CLICK, FROM_USER, get_first_registrations
from funnelwright.sources.scratch import materialise
from funnelwright.sources.warehouse import Warehouse

TEST_MONTHS = 2


def unknown_channel_imputation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    test_months: int = TEST_MONTHS,
    trait_codes: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Predict users' channels from country, events and clicks, training on self-reported channels.

    Predictions are written to a separate table, `predicted_channels`, and never overwrite the
    attributed channel. Accuracy on users with a self-reported channel is written to
    `predicted_channel_accuracy`.
    """
    layers = Layers(spark, source, run_time)
    warehouse = Warehouse(spark, output)
    split = split_by_signup(run_time, test_months)
    tables = layers.silver_users, layers.silver_events, layers.silver_marketing_clicks
    examples = build_channel_examples(*tables, split, trait_codes)
    predictions = predict_channels(materialise(examples, "channels"))
    saved_predictions = warehouse["predicted_channels"].replace(predictions)
    warehouse["predicted_channel_accuracy"].replace(accuracy(saved_predictions))
    return saved_predictions


def build_channel_examples(
    users: DataFrame,
    events: DataFrame,
    clicks: DataFrame,
    split: Column,
    trait_codes: int,
) -> DataFrame:
    """Build one example per user who was not attributed through a click.

    The user's own `utm_source` is the label, so it is excluded from the features.
    """
    is_self_reported = col("utm_source_origin") == FROM_USER
    eligible_users = get_first_registrations(
        users, "utm_source", "utm_source_origin", "country"
    ).filter(col("utm_source_origin") != FROM_CLICK)
    activity_features = [
        _frequency_features(events, "event", "event_type"),
        _frequency_features(
            clicks.withColumn("channel", lower("utm_source")), "click", "channel"
        ),
    ]
    return with_hashed_features(
        eligible_users, [trait("country", "country")], activity_features, trait_codes
    ).select(
        "user_id",
        when(is_self_reported, split).otherwise("unknown").alias("split"),
        when(is_self_reported, lower("utm_source")).alias("known_channel"),
        "traits",
    )


def predict_channels(examples: DataFrame) -> DataFrame:
    """Replace `traits` with `predicted_channel`, using Laplace-smoothed multinomial naive Bayes.

    Channels are free text, so the model is kept in DataFrames and can predict any number of them.
    Each user is scored against the channels they share a feature with, falling back to the most
    frequent channel if there are none.
    """
    features_df = examples.withColumn("traits", array_remove("traits", BIAS_FEATURE))
    train_df = features_df.filter(col("split") == TRAIN).withColumnRenamed(
        "known_channel", "channel"
    )
    exploded_feature = explode("traits").alias("trait")
    grouped_features = train_df.select("channel", exploded_feature).groupBy(
        "channel", "trait"
    )
    feature_counts = materialise(grouped_features.count(), "channels")
    channel_totals = train_df.groupBy("channel").agg(
        count("*").alias("users"), F.sum(size("traits")).alias("mass")
    )
    channel_totals = materialise(channel_totals, "channels")

    user_features = features_df.select(
        "user_id", size("traits").alias("size"), exploded_feature
    )
    vocab_size = feature_counts.agg(count_distinct("trait")).scalar()
    weights = salted_lookup_join(
        feature_counts,
        channel_totals.withColumn("mass", col("mass") + vocab_size),
        "channel",
    )
    # A feature never seen with a channel adds log(0 + 1) = 0, so the score still accounts for the
    # pairs that the join omits.
    base_score = F.max(log("users") - col("size") * log("mass"))
    best_channels = (
        salted_lookup_join(user_features, materialise(weights, "channels"), "trait")
        .groupBy("user_id", "channel")
        .agg(F.round(base_score + F.sum(log1p("count")), 9).alias("score"))
        .groupBy("user_id")
        .agg(_argmax_channel("score").alias("best"))
    )
    predicted = coalesce("best", channel_totals.agg(_argmax_channel("users")).scalar())
    return examples.join(best_channels, "user_id", "left").select(
        "user_id", "split", "known_channel", predicted.alias("predicted_channel")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy per split for users with a known channel."""
    is_correct = (col("predicted_channel") == col("known_channel")).cast("int")
    return (
        predictions.filter(col("known_channel").isNotNull())
        .groupBy("split")
        .agg(count("*").alias("users"), avg(is_correct).alias("accuracy"))
    )


def _argmax_channel(score_col: str) -> Column:
    """Aggregate to the channel with the highest `score_col`, breaking ties alphabetically."""
    return min_by("channel", struct(-col(score_col), "channel"))


def _frequency_features(df: DataFrame, namespace: str, value_col: str) -> DataFrame:
    """Emit one feature per user and value for each count threshold reached (1, 2, 4, ...)."""
    log2_levels = sequence(lit(0), floor(log2("count")).cast("int"))
    levels_df = (
        df.groupBy("user_id", value_col)
        .count()
        .withColumn("level", explode(log2_levels))
    )
    return observed(levels_df, namespace, value_col, "level")
