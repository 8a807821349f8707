"""Salted joins that distribute a hot key, such as a shared kiosk account, across many tasks.

Adaptive query execution (AQE) cannot split these joins: it skips skew optimisation when one side is
an aggregate on the join key, as almost every per-user table here is.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from funnelwright.session import shuffle_partitions

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[Hashable, int]

MIN_SALT_BUCKETS = 1000
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

_SALT = "salt"


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Sample `df` to find the values of `key` with more than one salt bucket's share of the rows.

    There are two buckets per shuffle partition, and at least MIN_SALT_BUCKETS in total, which also
    caps the number of hot keys. The result affects only work distribution, never query output.
    """
    if _reads_only_small_tables(df):
        return {}
    num_buckets = max(MIN_SALT_BUCKETS, 2 * shuffle_partitions(df.sparkSession))
    top_counts = (
        df.select(key)
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("rows"), grouping_id().alias("is_total"))
        .filter(col("rows") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("is_total"), desc("rows"))
        .take(num_buckets + 1)
    )
    if not top_counts:
        return {}
    grand_total, *key_counts = top_counts
    rows_per_bucket = grand_total["rows"] / num_buckets
    return {
        value: math.ceil(count / rows_per_bucket)
        for value, count, _ in key_counts
        if count > rows_per_bucket
    }


def merge_hot_keys(*hot_key_maps: HotKeys) -> HotKeys:
    """Merge hot key mappings, keeping the maximum bucket count for each key."""
    return {
        value: max(hot.get(value, 0) for hot in hot_key_maps)
        for keys in hot_key_maps
        for value in keys
    }


def is_hot_key(key: str, hot: HotKeys) -> Column:
    """Return whether `key` is one of the non-null hot keys. The result is never null."""
    return col(key).isNotNull() & col(key).isin(
        [value for value in hot if value is not None]
    )


def salted_lookup_join(
    facts: DataFrame,
    dimensions: DataFrame | Sequence[DataFrame],
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `facts` to one or more tables that have few rows per `key`, salting the hot keys.

    A hot key's dimension rows are replicated to each of its salt buckets, so total replication is
    bounded by the bucket count, not by data volume. The salt is derived from the partition id:
    unlike a hash it separates exact duplicates, and unlike a random number it is stable across
    task retries.

    `how` is inner, left, left_semi or left_anti. Pass `hot` when the hot keys are known or cheaper
    to detect in another table; otherwise `facts` is sampled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of a dimension row")
    dimensions = [dimensions] if isinstance(dimensions, DataFrame) else dimensions
    hot = detect_hot_keys(facts, key) if hot is None else hot
    if not hot:
        for dimension in dimensions:
            facts = facts.join(dimension, key, how)
        return facts

    num_buckets = _salt_bucket_count(key, hot)
    facts = facts.withColumn(_SALT, pmod(spark_partition_id(), num_buckets))
    for dimension in dimensions:
        salted_dimension = dimension.filter(col(key).isNotNull()).withColumn(
            _SALT, explode(sequence(lit(0), num_buckets - 1))
        )
        facts = facts.join(salted_dimension, [key, _SALT], how)
    return facts.drop(_SALT)


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames, handling hot keys on either side.

    A key that is hot on the right always has a match, so it is inner joined with the sides swapped.
    """
    hot = detect_hot_keys(right, key)
    if not hot:
        return salted_lookup_join(left, right, key, "left")
    is_hot = is_hot_key(key, hot)
    return salted_lookup_join(
        left.filter(~is_hot), right.filter(~is_hot), key, "left"
    ).unionByName(
        salted_lookup_join(right.filter(is_hot), left.filter(is_hot), key, hot=hot)
    )


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    """Return each key's bucket count, rounded up to a power of two so a few IN sets cover all keys."""
    keys_by_bucket_count = defaultdict(list)
    for value, count in hot.items():
        if value is not None:
            keys_by_bucket_count[1 << (count - 1).bit_length()].append(value)
    num_buckets = when(col(key).isNull(), hot.get(None, 1))
    for count, values in keys_by_bucket_count.items():
        num_buckets = num_buckets.when(col(key).isin(values), count)
    return num_buckets.otherwise(1)


def _reads_only_small_tables(df: DataFrame) -> bool:
    """Return whether all inputs are broadcastable, and so too small to need sampling for skew."""
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        int(plan_leaves.apply(index).stats().sizeInBytes()) <= broadcast_threshold
        for index in range(plan_leaves.size())
    )
