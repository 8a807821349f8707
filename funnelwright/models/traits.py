"""Feature hashing for binary user features (traits), e.g. "came from search" or "viewed pricing".

The underlying values are free text, so each feature is hashed into one of `trait_codes` buckets.
This bounds the model size and the row size, even for the most active users. Colliding features
share a coefficient, so use many more buckets than features. Rare features are never dropped.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, concat, lit, pmod

from funnelwright.functions.columns import ColumnOrName

NUM_HASH_BUCKETS = 2**18

# Constant feature present for every user.
BIAS_FEATURE = "everyone"

_MAX_VOCAB_SIZE = 2**31 - 1


def trait(namespace: str, *values: ColumnOrName) -> Column:
    """Hash a feature from its namespace and values; null values also produce a feature."""
    return F.hash(lit(namespace), *values)


def observed(df: DataFrame, namespace: str, *values: ColumnOrName) -> DataFrame:
    """Map each row of an activity table to its `user_id` and hashed feature, `trait`."""
    return df.select("user_id", trait(namespace, *values).alias("trait"))


def with_hashed_features(
    users: DataFrame,
    static_features: Sequence[Column],
    activity_features: Sequence[DataFrame] = (),
    trait_codes: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Add `traits`, an array of the bias feature and each user's static and activity features.

    `users` must have one row per user.
    """

    def to_bucket(feature_hash: ColumnOrName) -> Column:
        return pmod(feature_hash, lit(trait_codes)).cast("string")

    features = array(lit(BIAS_FEATURE), *map(to_bucket, static_features))
    if activity_features:
        by_user = reduce(DataFrame.union, activity_features).groupBy("user_id")
        users = users.join(
            by_user.agg(collect_set(to_bucket("trait")).alias("seen")),
            "user_id",
            "left",
        )
        features = concat(features, coalesce("seen", array()))
    return users.withColumn("traits", features).drop("seen")


def build_feature_vectorizer() -> CountVectorizer:
    """Build the stage that encodes `traits` as sparse binary `features`, one per bucket seen."""
    return CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE, binary=True
    )
