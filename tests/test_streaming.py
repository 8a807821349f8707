"""Streams reach the batch result whatever the batches, and across stops."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from funnelwright.jobs import get_jobs_in_area
from funnelwright.sources.exports import SCHEMAS
from funnelwright.sources.warehouse import Warehouse
from funnelwright.streaming import campaigns, engagement, ingest
from funnelwright.streaming.runner import BATCH_TIME
from tests.compare import assert_same_rows, sql_table
from tests.samples import (
    add_export_file,
    event,
    generate_edge_case_exports,
    write_exports,
)
from tests.stops import stopped_at_commit, unreadable


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.stream_silver_events, "silver_events"),
        (ingest.stream_delivery_monitor, "delivery_health"),
        (engagement.stream_hourly_activity, "hourly_activity"),
        (engagement.stream_sessions, "live_sessions"),
        (engagement.stream_user_milestones, "user_milestones"),
        (campaigns.stream_exposure_groups, "exposure_groups"),
        (campaigns.stream_click_to_trial, "click_to_trial"),
    ],
)
def test_three_batches_and_two_stops(spark, tmp_path, job, table):
    source = tmp_path / "source"
    output = tmp_path / "output"
    exports = generate_edge_case_exports(seed=1)
    users = exports.pop("raw_users")
    write_exports(
        source, raw_users=users, **{name: rows[::2] for name, rows in exports.items()}
    )

    with stopped_at_commit(table, 2):
        job(spark, source, output, files_per_batch=1)
    with stopped_at_commit(table, 1, after=True):
        job(spark, source, output, files_per_batch=1)
    for name, rows in exports.items():
        add_export_file(source, name, rows[1::2])
    assert_same_rows(job(spark, source, output), sql_table(source, job.__name__))

    if job is ingest.stream_silver_events:
        bronze = Warehouse(spark, output)["bronze_event_stream"].read()
        assert_same_rows(bronze, sql_table(source, "bronze_events"))


def test_a_late_event_joins_two_sessions(spark, tmp_path):
    nine, half_past, ten = (
        datetime(2024, 6, 1, 9) + timedelta(minutes=n) for n in (0, 30, 60)
    )
    add_export_file(
        tmp_path,
        "raw_events",
        [event("u1", "search", nine), event("u1", "search", ten)],
    )
    assert engagement.stream_sessions(spark, tmp_path, tmp_path).count() == 2

    add_export_file(
        tmp_path,
        "raw_events",
        [event("u1", "search", half_past), event("u1", "search", ten)],
    )
    assert engagement.stream_sessions(spark, tmp_path, tmp_path).collect() == [
        ("u1", nine, ten, 3)
    ]


def test_a_catalog_table_can_be_streamed(spark, tmp_path):
    add_export_file(
        tmp_path, "raw_events", [event("u1", "search", "2024-06-01 09:59:59")]
    )
    spark.catalog.createTable("raw_events", str(tmp_path / "raw_events.parquet"))
    hours = engagement.stream_hourly_activity(spark, "catalog:default")
    assert hours.collect() == [(datetime(2024, 6, 1, 9), "search", 1, 1)]


def test_a_running_stream_waits_for_its_first_csv_file_and_takes_up_more(
    spark, tmp_path
):
    arrivals = tmp_path / "raw_event_deliveries.csv"
    arrivals.mkdir()

    def deliver(day: str) -> None:
        header = "event_id,user_id,event_type,event_ts,session_id,delivered_at"
        draft = tmp_path / "draft"
        draft.write_text(f"{header}\ne1,u1,search,2024-12-28,s1,{day}\n")
        draft.rename(arrivals / f"{day}.csv")

    with ThreadPoolExecutor(1) as pool:
        every = timedelta(seconds=0.2)
        outcome = pool.submit(
            ingest.stream_delivery_monitor, spark, tmp_path, every=every
        )
        while not (spark.streams.active or outcome.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for day in ("2024-12-29", "2024-12-31"):
                deliver(day)
                query.processAllAvailable()
        finally:
            query.stop()
        health = outcome.result().orderBy("delivered_at")
    assert health.select("timely_rows", "late_rows").collect() == [(1, 0), (0, 1)]


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (ingest.stream_silver_events, "count(*)"),
        (ingest.stream_delivery_monitor, "sum(timely_rows)"),
        (engagement.stream_hourly_activity, "sum(events)"),
        (engagement.stream_sessions, "sum(events)"),
        (engagement.stream_user_milestones, "sum(event_depth_48h)"),
        (campaigns.stream_click_to_trial, "count(*)"),
    ],
)
def test_events_that_happen_after_the_launch_count_once(spark, tmp_path, job, count):
    def now() -> datetime:
        return datetime.now(timezone.utc).replace(tzinfo=None)

    def happen() -> None:
        trial = event("u1", "start_trial", moment := now()) | {"delivered_at": moment}
        click = {"click_id": "c1", "user_id": "u1", "clicked_at": moment}
        time.sleep(0.01)
        for name in ("raw_events", "raw_event_deliveries", "raw_marketing_clicks"):
            add_export_file(source, name, [trial | click])

    source = write_exports(
        tmp_path / "source", raw_users=[{"user_id": "u1", "signup_date": now()}]
    )
    with ThreadPoolExecutor(1) as pool:
        outcome = pool.submit(
            job, spark, source, tmp_path, every=timedelta(seconds=0.1)
        )
        while not (spark.streams.active or outcome.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            happen()
            query.processAllAvailable()
        finally:
            query.stop()
        assert outcome.result().selectExpr(count).first() == (1,)
    happen()
    assert job(spark, source, tmp_path, BATCH_TIME).selectExpr(count).first() == (2,)


@pytest.mark.parametrize("name", get_jobs_in_area("streaming"))
def test_folders_without_files_give_an_empty_table(spark, empty_source, tmp_path, name):
    for export in SCHEMAS:
        (tmp_path / f"{export}.parquet").mkdir()
    add_export_file(tmp_path, "raw_users", [])
    assert_same_rows(
        get_jobs_in_area("streaming")[name](spark, tmp_path),
        sql_table(empty_source, name),
    )


def test_a_file_without_a_column_stops_the_stream(spark, tmp_path):
    add_export_file(tmp_path, "raw_events", [event("u1", "search", "2024-06-01")])
    files = tmp_path / "raw_events.parquet"
    pq.write_table(
        pq.read_table(files).drop_columns("user_id"), files / "part-1.parquet"
    )
    with pytest.raises(Exception, match="user_id is missing from .*part-1.parquet"):
        engagement.stream_sessions(spark, tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        engagement.stream_hourly_activity,
        engagement.stream_sessions,
        engagement.stream_user_milestones,
        campaigns.stream_click_to_trial,
    ],
)
def test_a_batch_reads_only_the_partitions_that_it_touches(spark, tmp_path, job):
    source = tmp_path / "source"
    output = tmp_path / "output"
    users = [
        {"user_id": f"u{n}", "signup_date": datetime(2024, n, 1)} for n in (3, 6, 9)
    ]
    write_exports(source, raw_users=users)

    def arrive(user_id: str, signup_date: datetime):
        click = {"click_id": "c1", "user_id": user_id, "clicked_at": signup_date}
        add_export_file(source, "raw_marketing_clicks", [click])
        add_export_file(
            source, "raw_events", [event(user_id, "start_trial", signup_date)]
        )
        return job(spark, source, output)

    arrive(**users[0])
    arrive(**users[2])
    with unreadable(output, "*/table_version=*/**/*.parquet"):
        result = arrive(**users[1])
    assert_same_rows(result, sql_table(source, job.__name__))


def test_a_late_event_joins_sessions_that_run_for_days(spark, tmp_path):
    moments = [
        datetime(2024, 6, 1, 23) + timedelta(minutes=30 * step) for step in range(200)
    ]
    for batch in (
        moments[:2] + moments[3:50] + moments[51:],
        [moments[2]],
        [moments[50]],
    ):
        add_export_file(
            tmp_path,
            "raw_events",
            [event("kiosk", "search", moment) for moment in batch],
        )
        sessions = engagement.stream_sessions(spark, tmp_path, tmp_path)
    assert sessions.collect() == [("kiosk", moments[0], moments[-1], 200)]
