"""Test that sketch estimates are within tolerance of the exact results."""

from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when
from pytest import approx

from funnelwright.sketches import distinct_users, distributions
from tests.compare import sql_frame


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_users_by_period(spark, source):
    events = sql_frame(source, "silver_events").fillna({"event_type": "(null)"})
    expected = {}
    for grain, frequency in {"day": "D", "week": "W-SAT", "month": "M"}.items():
        period_starts = events["event_ts"].dt.to_period(frequency).dt.start_time.dt.date
        for key, users in events.groupby([period_starts, "event_type"])["user_id"]:
            expected[(grain, *key)] = (
                len(users),
                approx(users.nunique(), rel=0.03, abs=1),
            )
    actual = (
        distinct_users.approx_active_users(spark, source).fillna("(null)").collect()
    )
    assert {row[:3]: row[3:] for row in actual} == expected


def test_audience_sizes_and_overlaps(spark, source):
    audiences = {}
    for audience_type, table, name_col in [
        ("campaign", "silver_marketing_clicks", "utm_campaign"),
        ("flag", "silver_feature_flags", "flag_name"),
    ]:
        for name, users in (
            sql_frame(source, table).dropna(subset="user_id").groupby(name_col)
        ):
            if name:
                audiences[f"{audience_type}:{name}"] = set(users["user_id"])
    assert sorted(distinct_users.approx_audience_overlap(spark, source).collect()) == [
        (a, b, len(audiences[a]), len(audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]


def test_overlap_when_audiences_exceed_sketch_capacity(spark):
    user_id = col("id").cast("string").alias("user_id")
    clicks = spark.range(0, 300_000).select(user_id, lit("sale").alias("utm_campaign"))
    flags = spark.range(200_000, 400_000).select(
        user_id, lit("beta").alias("flag_name")
    )
    (pair,) = distinct_users.estimate_overlaps(
        distinct_users.build_audience_sketches(clicks, flags)
    ).collect()
    assert pair[2:] == approx((300_000, 200_000, 100_000), rel=0.05)


@pytest.mark.parametrize("cores", [2, 30])
def test_audience_pairs_are_partitioned_across_all_cores(spark, cores):
    members = spark.range(80).selectExpr(
        "'u1' user_id", "string(id) utm_campaign", "'' flag_name"
    )
    pairs = distinct_users.estimate_overlaps(
        distinct_users.build_audience_sketches(members, members), cores
    )
    actual = pairs.select("audience_a", "audience_b", spark_partition_id()).collect()
    audience_names = sorted(f"campaign:{i}" for i in range(80))
    assert sorted(row[:2] for row in actual) == list(combinations(audience_names, 2))
    assert (
        cores
        < len({part_id for *_, part_id in actual})
        <= distinct_users.TILES_PER_CORE * cores
    )


def test_event_age_quantiles(spark, source):
    events = sql_frame(source, "silver_events").merge(
        sql_frame(source, "first_signups")
    )
    events["age"] = (events["event_ts"] - events["signup_at"]) // pd.Timedelta(
        seconds=1
    )
    by_type = (
        events.fillna({"event_type": "(null)"})
        .query("age >= 0")
        .groupby("event_type")["age"]
    )
    actual = (
        distributions.approx_event_age_quantiles(spark, source)
        .fillna("(null)")
        .collect()
    )
    assert {row.event_type: row.events for row in actual} == by_type.size().to_dict()
    for row in actual:
        ages = by_type.get_group(row.event_type)
        tolerance = 0.002 * row.events + 1
        for name, fraction in distributions.QUANTILES.items():
            lower_rank = (ages < row[name]).sum()
            upper_rank = (ages <= row[name]).sum()
            assert (
                lower_rank - tolerance
                <= fraction * row.events
                <= upper_rank + tolerance
            )


def test_heavy_hitter_ids(spark, source):
    events = sql_frame(source, "bronze_events")
    expected = {
        (column, value): approx(count, abs=len(events) / 4000)
        for column in ("user_id", "session_id")
        for value, count in events[column].value_counts().items()
        if value.strip() and count * 1000 >= len(events)
    }
    actual = distributions.approx_heavy_ids(spark, source).collect()
    assert {row[:2]: row.approx_rows for row in actual} == expected
    assert {row.total_rows for row in actual} == {len(events)}


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    offset = col("id") % 3000
    value = (
        when(offset < 1000, "third")
        .when(offset < 1003, "just")
        .when(offset == 1003, "light")
    )
    df = spark.range(0, 600_000, numPartitions=6).select(
        value.otherwise(col("id").cast("string")).alias("name")
    )
    result_df = distributions.find_heavy_hitters(df, ["name"]).select(
        "id_value", "approx_rows"
    )
    assert dict(result_df.collect()) == approx({"third": 200_000, "just": 600}, abs=150)
