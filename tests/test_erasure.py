"""Check that erased accounts are absent from all output files and are not re-ingested."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelwright.plans.erasure import account_erasure
from funnelwright.plans.incremental import gold_incremental_refresh
from funnelwright.plans.layers import TABLE_DEPENDENCIES
from funnelwright.plans.refresh import full_refresh
from funnelwright.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, sql_table
from tests.samples import generate_edge_case_exports, write_exports

ERASED_USER_IDS = ("u1", "u2", "kiosk")


@pytest.fixture(scope="module")
def without_them(tmp_path_factory) -> Path:
    filtered_exports = {
        name: [
            row
            for row in rows
            if (row.get("user_id") or "").strip() not in ERASED_USER_IDS
        ]
        for name, rows in generate_edge_case_exports().items()
    }
    return write_exports(tmp_path_factory.mktemp("kept"), **filtered_exports)


def find_files_with_erased_users(folder: Path) -> list[str]:
    tables = {
        str(file): pq.ParquetFile(file).read() for file in folder.rglob("*.parquet")
    }
    return [
        file
        for file, table in tables.items()
        if any(
            (user_id or "").strip() in ERASED_USER_IDS
            for user_id in table.to_pydict().get("user_id", [])
        )
    ]


def test_erasure_removes_users_from_all_files_and_prevents_reingestion(
    spark, odd_source, without_them, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    assert (
        account_erasure(spark, odd_source, tmp_path, accounts=ERASED_USER_IDS).count()
        == 13
    )
    assert find_files_with_erased_users(tmp_path) == []

    versions = [warehouse[name].version() for name in TABLE_DEPENDENCIES]
    rerun_df = account_erasure(spark, odd_source, tmp_path, accounts=ERASED_USER_IDS)
    assert rerun_df.filter("rows_erased > 0").isEmpty()
    assert [warehouse[name].version() for name in TABLE_DEPENDENCIES] == versions

    full_refresh(spark, odd_source, tmp_path)
    refreshed_df = gold_incremental_refresh(spark, odd_source, tmp_path)
    assert_same_rows(refreshed_df, sql_table(without_them, "gold_incremental_refresh"))
    assert find_files_with_erased_users(tmp_path) == []
