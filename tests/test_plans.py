"""Test the physical plan properties that determine job performance at scale."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from funnelwright.behaviour.activity import active_users_daily
from funnelwright.behaviour.sessions import transitions
from funnelwright.experiments.assumptions import exposure_covariate_balance
from funnelwright.plans.layers import Layers
from funnelwright.plans.refresh import full_refresh
from funnelwright.quality.audit import data_quality_audit
from funnelwright.quality.bias import quality_bias_check
from funnelwright.reports.outcomes import weekly_signup_cohorts
from funnelwright.sketches.distributions import approx_heavy_ids
from tests.stops import unreadable


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*?), \d+\), ", plan)


def scan_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", re.sub(r":\w+", "", plan))


def test_events_are_parsed_once_and_preaggregated_before_one_shuffle(
    spark, sample_exports, capsys
):
    plan = get_query_plan(Layers(spark, sample_exports).silver_events, capsys)
    assert shuffle_keys(plan) == ["event_ts, user_id, event_type"]
    assert plan.count("timestamp_millis") == 1
    assert "partial_min" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(user_id\)", plan)


def test_gold_scans_events_once_and_uses_salted_join(
    spark, sample_exports, as_if_large, capsys
):
    plan = get_query_plan(Layers(spark, sample_exports).gold_user_metrics, capsys)
    assert [columns for columns in scan_schemas(plan) if "event_ts" in columns] == [
        "event_id,user_id,event_type,event_ts"
    ]
    assert shuffle_keys(plan).count("user_id, salt") == 2
    assert not re.search("Broadcast|Cartesian|Python|Window", plan)


def test_covariate_balance_does_not_scan_events(spark, sample_exports, capsys):
    assert "event_ts" not in get_query_plan(
        exposure_covariate_balance(spark, sample_exports), capsys
    )


def test_reports_prune_unused_columns(spark, sample_source, capsys):
    assert scan_schemas(
        get_query_plan(active_users_daily(spark, sample_source), capsys)
    ) == ["user_id,event_ts"]
    assert scan_schemas(
        get_query_plan(weekly_signup_cohorts(spark, sample_source), capsys)
    ) == ["signup_week,activated,retained_7d,event_depth_48h,started_trial,paid"]


def test_event_date_filter_prunes_partitions(spark, sample_source, capsys):
    day_df = Layers(spark, sample_source).silver_events.filter(
        col("event_date") == "2024-06-01"
    )
    assert re.search(
        r"PartitionFilters: .*event_date = 2024-06-01", get_query_plan(day_df, capsys)
    )


def test_heavy_hitter_detection_does_not_shuffle_by_id(spark, sample_exports, capsys):
    plan = get_query_plan(approx_heavy_ids(spark, sample_exports), capsys)
    assert shuffle_keys(plan) == ["merge_group", "id_column"]


def test_bias_check_parses_events_once(spark, sample_exports, capsys):
    assert (
        get_query_plan(quality_bias_check(spark, sample_exports), capsys).count(
            "timestamp_millis"
        )
        == 1
    )


def test_audit_scans_stored_silver_events_twice(spark, sample_source, capsys):
    plan = get_query_plan(data_quality_audit(spark, sample_source), capsys)
    assert (
        len([columns for columns in scan_schemas(plan) if "event_ts" in columns]) == 2
    )


def test_hot_user_keys_load_without_scanning_silver(
    spark, odd_source, tmp_path, as_if_large
):
    full_refresh(spark, odd_source, tmp_path)
    layers = Layers(spark, tmp_path)
    with unreadable(tmp_path, "silver_*/**/*.parquet"):
        assert max(layers.busy_users, key=layers.busy_users.get) == "kiosk"
        assert "kiosk" in layers.repeated_users
        assert layers.all_signups.crowded.collect() == [("kiosk",)]


def test_single_user_event_burst_is_sorted_across_tasks(spark, as_if_large):
    ts_expr = "TIMESTAMP_NTZ '2024-06-01' + id * INTERVAL '0.000001' SECOND AS event_ts"
    burst_df = spark.range(3000).selectExpr(
        "'u1' user_id", "string(id % 2) event_type", ts_expr
    )
    result_df = transitions(burst_df)
    assert sorted(row[:3] for row in result_df.collect()) == [
        ("0", "1", 1500),
        ("1", "0", 1499),
    ]
    blocks = [
        pq.read_metadata(file.removeprefix("file://"))
        for file in result_df.inputFiles()
    ]
    assert max(block.num_rows for block in blocks) < 1300
