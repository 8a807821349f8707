"""K-means segmentation of users by their event type distribution."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, lit, map_from_arrays

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import total
from funnelwright.models.training import MAX_ITERATIONS, warn_if_not_converged
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise
from funnelwright.sources.warehouse import Warehouse

NUM_SEGMENTS = 4
NUM_PROFILE_EVENT_TYPES = 10


def behaviour_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Segment users by their shares of the most common event types, weighting all users equally.

    Each segment's size and mean profile are written to `segment_profiles`.
    """
    profiles, event_types = build_behaviour_profiles(
        Layers(spark, source, run_time).silver_events
    )
    if event_types:
        segmented_df = assign_segments(profiles, segments)
    else:
        segmented_df = profiles.withColumn("segment", lit(0))
    Warehouse(spark, output)["segment_profiles"].replace(
        describe_segments(segmented_df, event_types)
    )
    return segmented_df.select("user_id", "events", "segment")


def build_behaviour_profiles(
    events: DataFrame, max_event_types: int = NUM_PROFILE_EVENT_TYPES
) -> tuple[DataFrame, list[str]]:
    """Return per-user behaviour profiles and the most common event types.

    `events` is the user's event count, and `profile` holds each of those types' share of it.
    """
    counts = materialise(events.groupBy("user_id", "event_type").count(), "profiles")
    ranked_types = (
        counts.filter(col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.sum("count").alias("events"))
        .orderBy(desc("events"), "event_type")
    )
    event_types = [row["event_type"] for row in ranked_types.take(max_event_types)]
    shares = [
        total("count", where=col("event_type") == name) / F.sum("count")
        for name in event_types
    ]
    profiles = counts.groupBy("user_id").agg(
        F.sum("count").alias("events"),
        array(*shares).cast("array<double>").alias("profile"),
    )
    return materialise(profiles, "profiles"), event_types


def assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Fit k-means on the profiles and add `segment`, the index of the nearest centroid."""
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimator = KMeans(
        k=n_segments, predictionCol="segment", maxIter=MAX_ITERATIONS, tol=1e-3, seed=0
    )
    model = estimator.fit(features_df)
    warn_if_not_converged("k-means", model.summary.numIter)
    return model.transform(features_df).drop("features")


def describe_segments(segmented_df: DataFrame, event_types: list[str]) -> DataFrame:
    """Return each segment's user count and a map from event type to mean share."""
    means = array(*(avg(col("profile")[i]) for i in range(len(event_types))))
    profile = map_from_arrays(array(*map(lit, event_types)), means).cast(
        "map<string,double>"
    )
    return segmented_df.groupBy("segment").agg(
        count("*").alias("users"), profile.alias("mean_profile")
    )
