"""Permanent erasure of accounts from a warehouse.

The ids are first committed to a suppression list, and every later write filters out their rows.
Erasing them from a table therefore only takes a rewrite, and an interrupted erasure can be rerun.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import total
from funnelwright.functions.text import folded, has_text, trimmed
from funnelwright.plans.layers import TABLE_DEPENDENCIES, Layers
from funnelwright.plans.refresh import refresh_layers
from funnelwright.sources.exports import read_export
from funnelwright.sources.scratch import materialise
from funnelwright.sources.warehouse import ERASED_ACCOUNTS, Table, Warehouse

CLOSED_STAGE = "closed"

log = logging.getLogger(__name__)


def account_erasure(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    accounts: Sequence[str] = (),
) -> DataFrame:
    """Erase accounts from every table, exclude them from future loads, and return erasure counts.

    `accounts` defaults to those whose lifecycle stage is closed. Ids are trimmed before comparison.
    If the warehouse lacks any of the thirteen tables, it is refreshed first. Source exports are not
    modified.

    Older table versions are deleted if this run wrote them. Versions from earlier runs are listed
    in `erasure_leftovers`, and the erasure is complete only once your retention job removes them.
    """
    warehouse = Warehouse(spark, output)
    if not all(warehouse[name].exists() for name in TABLE_DEPENDENCIES):
        refresh_layers(Layers(spark, source, run_time), warehouse)
    if accounts:
        users = spark.range(1).select(explode(lit(list(accounts))).alias("user_id"))
    else:
        users = read_export(spark, source, "raw_users")
        users = users.filter(folded("lifecycle_stage") == CLOSED_STAGE)
    return erase_users(warehouse, users).filter(
        col("table_name").isin(*TABLE_DEPENDENCIES)
    )


def erase_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Erase `users` from every table with a `user_id` column and return counts per table."""
    suppression_table = warehouse[ERASED_ACCOUNTS]
    ids = users.filter(has_text("user_id")).select(
        trimmed("user_id").alias("erased_id")
    )
    suppression_table.append(
        ids.subtract(suppression_table.read())
        if suppression_table.exists()
        else ids.distinct()
    )

    tables = {name: warehouse[name] for name in warehouse.table_names()}
    user_tables = {
        name: table
        for name, table in tables.items()
        if "user_id" in table.read().columns
    }
    counts = [
        _count_erased_rows(name, table, suppression_table.read())
        for name, table in user_tables.items()
    ]
    report = materialise(reduce(DataFrame.union, counts), "erasure")
    for name, rows_erased in report.select("table_name", "rows_erased").collect():
        if rows_erased:
            user_tables[name].rewrite()
        # Rows replaced or deleted by an upsert remain in the data files until compaction.
        user_tables[name].compact()
        user_tables[name].discard_own_history()

    stale_folders = [
        folder for table in user_tables.values() for folder in table.unused_folders()
    ]
    folder_expr = explode(lit(stale_folders).cast("array<string>")).alias("folder")
    warehouse["erasure_leftovers"].replace(warehouse.spark.range(1).select(folder_expr))
    if stale_folders:
        log.warning(
            "%d old folder(s) may hold erased rows; see erasure_leftovers",
            len(stale_folders),
        )
    return report


def _count_erased_rows(
    table_name: str, table: Table, erased_ids: DataFrame
) -> DataFrame:
    rows_per_account = table.read().groupBy(trimmed("user_id").alias("account")).count()
    is_erased = col("erased_id").isNotNull()
    return rows_per_account.join(
        erased_ids, col("account") == col("erased_id"), "left"
    ).agg(
        lit(table_name).alias("table_name"),
        total("count", where=is_erased).alias("rows_erased"),
        total("count", where=~is_erased).alias("rows_left"),
        count_if(is_erased).alias("accounts_erased"),
    )
