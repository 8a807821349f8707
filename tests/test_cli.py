"""Tests for the command-line interface."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from funnelwright import cli
from funnelwright.jobs import get_all_jobs
from funnelwright.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, sql_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_and_capture(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_and_capture


def test_lists_every_job_with_description(run):
    jobs = [
        line.split(maxsplit=1)
        for line in run("list").splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in jobs] == list(get_all_jobs())
    assert all(description.endswith(".") for _, description in jobs)


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^### (\w+)", text, re.MULTILINE)) == sorted(
        get_all_jobs()
    )


def test_report_is_printed_and_saved_under_job_name(spark, run, odd_source, tmp_path):
    assert "quickstart_only" in run(
        "exposure_group_outcomes", odd_source, "--output", tmp_path
    )
    stored_df = Warehouse(spark, tmp_path)["exposure_group_outcomes"].read()
    assert_same_rows(stored_df, sql_table(odd_source, "exposure_group_outcomes"))


def test_job_parameters_are_exposed_as_cli_options(spark, run, odd_source, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    path_args = (odd_source, "--output", tmp_path)
    run("bronze_users", *path_args, "--run-time", "2025-02-01T09:00:00+01:00")
    assert warehouse["bronze_users"].read().first().ingested_at == datetime(
        2025, 2, 1, 8
    )

    run(
        "funnel_month_end_backfill", *path_args, "--cutoffs", "2024-11-01", "2024-12-01"
    )
    cutoffs = {
        row.cutoff_date for row in warehouse["funnel_snapshots"].read().collect()
    }
    assert cutoffs == {date(2024, 11, 1), date(2024, 12, 1)}


def test_job_that_writes_tables_requires_output_option(run, odd_source):
    with pytest.raises(SystemExit):
        run("full_refresh", odd_source)


def test_compact_lists_superseded_directories(run, odd_source, tmp_path):
    for _ in range(2):
        run("bronze_users", odd_source, "--output", tmp_path, "--show", 0)
    (superseded_dir,) = run("compact", tmp_path).splitlines()
    assert superseded_dir.startswith(f"{tmp_path}/bronze_users/table_version=000000001")
