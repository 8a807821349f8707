"""Test that batch jobs are idempotent and recover from interrupted runs."""

from datetime import date, datetime

import pytest

from funnelwright.definitions import RUN_TIME
from funnelwright.plans.backfill import funnel_month_end_backfill
from funnelwright.plans.csv_ingest import event_csv_ingest
from funnelwright.plans.incremental import (
    apply_deliveries,
    gold_incremental_refresh,
    silver_events_merge,
)
from funnelwright.plans.refresh import full_refresh
from funnelwright.plans.tables import silver_events
from funnelwright.sources.exports import read_export
from funnelwright.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, sql_table
from tests.samples import add_export_file, event, write_exports
from tests.stops import stopped_at_commit, unreadable


@pytest.mark.parametrize("suffix", ["_changes", "", "_deliveries"])
def test_interrupted_merge_recovers_on_rerun(spark, odd_source, tmp_path, suffix):
    silver_events(spark, odd_source, tmp_path)
    batch = read_export(spark, odd_source, "raw_event_deliveries").filter(
        "month(delivered_at) = 11"
    )
    apply_deliveries(Warehouse(spark, tmp_path), batch, RUN_TIME)
    with stopped_at_commit(f"silver_events{suffix}", after=True):
        silver_events_merge(spark, odd_source, tmp_path)

    expected = sql_table(odd_source, "silver_events_merge")
    for _ in range(2):
        assert_same_rows(silver_events_merge(spark, odd_source, tmp_path), expected)
    assert Warehouse(spark, tmp_path)["silver_events_deliveries"].read().count() == 3


def test_deliveries_are_reapplied_after_table_rebuild(spark, odd_source, tmp_path):
    silver_events_merge(spark, odd_source, tmp_path)
    silver_events(spark, odd_source, tmp_path)
    rerun_df = silver_events_merge(spark, odd_source, tmp_path)
    assert_same_rows(rerun_df, sql_table(odd_source, "silver_events_merge"))


def test_merge_handles_out_of_order_and_partial_deliveries(spark, odd_source, tmp_path):
    silver_events(spark, odd_source, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    deliveries_df = read_export(spark, odd_source, "raw_event_deliveries")
    partial_latest_df = deliveries_df.filter(
        "year(delivered_at) = 2025 AND user_id = 'kiosk'"
    )
    for batch in (partial_latest_df, deliveries_df):
        apply_deliveries(warehouse, batch, RUN_TIME)
    expected = sql_table(odd_source, "silver_events_merge").drop_columns("change")
    assert_same_rows(warehouse["silver_events"].read(), expected)


def test_gold_recovers_from_failure_between_silver_and_gold_commits(
    spark, odd_source, tmp_path
):
    gold = Warehouse(spark, tmp_path)["gold_user_metrics"]
    with stopped_at_commit("gold_user_metrics", 2):
        gold_incremental_refresh(spark, odd_source, tmp_path)
    assert_same_rows(gold.read(), sql_table(odd_source, "gold_user_metrics"))

    expected = sql_table(odd_source, "gold_incremental_refresh")
    assert_same_rows(gold_incremental_refresh(spark, odd_source, tmp_path), expected)
    assert (
        gold_incremental_refresh(spark, odd_source, tmp_path)
        .filter("changed = 1")
        .isEmpty()
    )
    assert gold.version() == 2
    assert_same_rows(gold.read(), expected.drop_columns("changed"))


def test_gold_refresh_reads_only_relevant_date_partitions(spark, tmp_path):
    users = [{"user_id": "u1", "signup_date": datetime(2024, 6, 1, 12)}]
    events = [event("u1", "search", f"2024-06-0{day} 12:00:00") for day in (1, 3, 4)]
    source = write_exports(tmp_path / "source", raw_users=users, raw_events=events)
    gold_incremental_refresh(spark, source, tmp_path)

    late_events = [event("u1", "complete_quiz", "2024-06-02"), events[0]]
    add_export_file(
        source,
        "raw_event_deliveries",
        [row | {"delivered_at": RUN_TIME} for row in late_events],
    )
    with unreadable(tmp_path, "silver_events/*/event_date=2024-06-04/*.parquet"):
        row = gold_incremental_refresh(spark, source, tmp_path).first()
    assert (row.activated, row.retained_7d, row.event_depth_48h, row.changed) == (
        1,
        1,
        3,
        1,
    )


def test_incremental_refresh_reuses_stored_cleaning_options(spark, tmp_path):
    users = [{"user_id": "u1", "signup_date": datetime(2024, 6, 1)}]
    late_events = [
        event("u1", " Complete_Quiz", "6/2/2024") | {"delivered_at": RUN_TIME}
    ]
    source = write_exports(
        tmp_path / "source", raw_users=users, raw_event_deliveries=late_events
    )
    full_refresh(spark, source, tmp_path, us_dates=True, normalise_types=True)
    row = gold_incremental_refresh(spark, source, tmp_path).first()
    assert row.activated_at == datetime(2024, 6, 2)


def test_csv_ingest_loads_each_line_exactly_once(spark, odd_source, tmp_path):
    with stopped_at_commit("quarantine_event_lines"):
        event_csv_ingest(spark, odd_source, tmp_path)
    for _ in range(2):
        lines_df = event_csv_ingest(spark, odd_source, tmp_path)
        assert_same_rows(lines_df, sql_table(odd_source, "event_csv_ingest"))


def test_backfill_overwrites_only_requested_snapshots(
    spark, odd_source, empty_source, tmp_path
):
    snapshots = Warehouse(spark, tmp_path)["funnel_snapshots"]
    full_backfill_df = funnel_month_end_backfill(spark, odd_source, tmp_path)
    cutoffs = [date(2024, 11, 1)]

    funnel_month_end_backfill(spark, empty_source, tmp_path, cutoffs=cutoffs)
    assert_same_rows(
        snapshots.read(), full_backfill_df.filter("cutoff_date != DATE '2024-11-01'")
    )
    funnel_month_end_backfill(spark, odd_source, tmp_path, cutoffs=cutoffs)
    assert_same_rows(snapshots.read(), full_backfill_df)
