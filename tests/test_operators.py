"""Test the generic operators against simple reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, when

from funnelwright.definitions import BEFORE_SIGNUP, FIRST_48_HOURS, RETENTION_WEEK
from funnelwright.operators import skew
from funnelwright.operators.components import connected_components
from funnelwright.operators.ordered import assign_range_blocks, with_running_aggregate
from funnelwright.operators.signup_pairs import (
    MAX_JOINED_SIGNUPS,
    Signups,
    count_signup_pairs,
)
from funnelwright.operators.skew import (
    detect_hot_keys,
    skew_safe_left_join,
    salted_lookup_join,
)
from funnelwright.sources.scratch import materialise
from tests.compare import assert_same_rows
from tests.samples import table

START = datetime(2024, 6, 1)


@pytest.fixture
def skewed(spark):
    """Return a multi-partition DataFrame in which more than half the rows have key 0."""
    key = when(col("id") % 5 < 3, 0).when(col("id") % 50 != 4, col("id"))
    return spark.range(0, 6000, numPartitions=24).select(key.alias("key"), "id")


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_hot_key_salt_buckets_are_proportional_to_row_count(skewed, as_if_large):
    assert detect_hot_keys(skewed, "key") == {0: 600, None: 20}


def test_high_partition_count_salts_thousands_of_hot_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 3000)
    df = spark.range(20_000, numPartitions=6).select(
        (col("id") % 2000).alias("key"), "id"
    )
    lookup = spark.range(0, 3000, 2).toDF("key")
    hot_keys = detect_hot_keys(df, "key")
    assert hot_keys == dict.fromkeys(range(2000), 3)
    assert_same_rows(
        salted_lookup_join(df, lookup, "key", hot=hot_keys), df.join(lookup, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup = table(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    assert_same_rows(
        salted_lookup_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salting_reduces_partition_skew(spark, skewed, as_if_large):
    lookup = spark.range(6000).toDF("key")
    assert largest_partition_share(skewed.join(lookup, "key")) > 0.7
    assert largest_partition_share(salted_lookup_join(skewed, lookup, "key")) < 0.5


def test_left_join_reduces_right_side_skew(spark, skewed, as_if_large):
    left_df = table(
        spark, "key bigint, name string", [(0, "a"), (3, "b"), (5, "c"), (None, "d")]
    )
    joined_df = skew_safe_left_join(left_df, skewed, "key")
    assert_same_rows(joined_df, left_df.join(skewed, "key", "left"))
    assert largest_partition_share(joined_df) < 0.6


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_lookup_join(skewed, skewed, "key", "full")


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("backward", [True, False])
def test_running_sum_matches_window_function(
    spark, as_if_large, include_current, backward
):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), START + timedelta(rng.randrange(9)), i) for i in range(99)
    ]
    df = table(spark, "key string, moment timestamp_ntz, id bigint", rows)
    blocks = materialise(assign_range_blocks(df, "key", ["moment", "id"]), "test")
    assert blocks.filter("key = 'a'").select("block").distinct().count() == 3
    value = when(col("id") % 4 > 0, col("id"))
    window = (
        Window.partitionBy("key")
        .orderBy(*map(desc if backward else asc, ["moment", "id"]))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    options = {"include_current": include_current, "backward": backward}
    assert_same_rows(
        with_running_aggregate(
            blocks, "key", ["moment", "id"], F.sum, {"so_far": value}, **options
        ),
        df.withColumn("so_far", F.sum(value).over(window)),
    )


def test_running_sum_balances_duplicate_rows_across_partitions(skewed, as_if_large):
    blocks = materialise(assign_range_blocks(skewed.select("key"), "key", []), "test")
    numbered_df = with_running_aggregate(blocks, "key", [], F.sum, {"number": lit(1)})
    row_numbers = sorted(row.number for row in numbered_df.filter("key = 0").collect())
    assert row_numbers == list(range(1, 3601))
    assert largest_partition_share(numbered_df.filter("number > 0")) < 0.45


def test_signup_pair_counts_match_reference_for_join_and_timeline_strategies(spark):
    rng = random.Random(2)

    def generate_rows(user_id: str, count: int) -> list[tuple]:
        return [
            (user_id, START + timedelta(days=rng.randrange(12))) for _ in range(count)
        ]

    signups = generate_rows("few", 3) + generate_rows("many", 5 * MAX_JOINED_SIGNUPS)
    events = (
        generate_rows("few", 20)
        + generate_rows("many", 60)
        + generate_rows("unknown", 2)
    )
    expected = Counter()
    for user_id, event_ts in events:
        for age in [
            (event_ts - signup_at).days for uid, signup_at in signups if uid == user_id
        ]:
            expected[user_id, "before"] += age < 0
            expected[user_id, "early"] += 0 <= age <= 2
            expected[user_id, "week"] += 1 < age <= 7

    windows = {"before": BEFORE_SIGNUP, "early": FIRST_48_HOURS, "week": RETENTION_WEEK}
    users_df = table(
        spark, "user_id string, signup_at timestamp_ntz", [*signups, ("few", None)]
    )
    pair_counts_df = count_signup_pairs(
        table(spark, "user_id string, moment timestamp_ntz", [*events, ("many", None)]),
        Signups.of(users_df),
        "moment",
        windows,
    )
    actual = Counter()
    for row in pair_counts_df.collect():
        actual.update({(row.user_id, name): row[name] for name in windows})
    assert actual == expected


def test_connected_components_resolves_long_chains(spark, as_if_large):
    chain = random.Random(3).sample(range(200), 200)
    star = [(1000, leaf) for leaf in range(900, 960)]
    edges = [*zip(chain, chain[1:]), *star, *star, (500, 501), (501, 500), (600, 600)]
    components_df = connected_components(
        table(spark, "one int, other int", edges), "one", "other"
    )
    roots = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(901, 960), 1000], 900
    )
    assert sorted(components_df.collect()) == sorted((roots | {501: 500}).items())
