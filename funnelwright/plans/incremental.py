"""Incrementally merge late-arriving event deliveries into the stored silver and gold tables.

All pending deliveries are written to a table in one commit, then recorded in its delivery log.
Merges are idempotent, so a job that fails between the two steps can safely be rerun.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from funnelwright.definitions import FIRST_48_HOURS, RUN_TIME
from funnelwright.functions.times import is_in_dates
from funnelwright.operators.joins import null_safe_join
from funnelwright.operators.signup_pairs import Signups
from funnelwright.operators.skew import detect_hot_keys, salted_lookup_join
from funnelwright.plans.gold import (
    MILESTONE_COLUMNS,
    compute_milestones,
    with_funnel_columns,
)
from funnelwright.plans.layers import LAYOUTS, Layers
from funnelwright.plans.silver import (
    EVENT_KEY,
    Cleaning,
    deduplicate_events,
    dedup_rank,
    valid_events,
)
from funnelwright.sources.exports import read_export
from funnelwright.sources.scratch import materialise, staged
from funnelwright.sources.warehouse import (
    CHANGE_COLUMN,
    INSERT,
    UPDATE,
    Progress,
    Table,
    Warehouse,
)

SILVER = "silver_events"
GOLD = "gold_user_metrics"

_DELIVERY_COLUMN = "delivered_at"
_BUILD_VERSION_KEY = "built in version"


def silver_events_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge event deliveries into the silver events table, as if applied in delivery order.

    The table is built from the export if it does not exist yet. Returns the full table with a
    `change` column marking each row as inserted, updated or unchanged. The status is cumulative
    across all runs since the table was last built.
    """
    warehouse = Warehouse(spark, output)
    _build_missing_tables(Layers(spark, source, run_time), warehouse, SILVER)
    apply_deliveries(
        warehouse, read_export(spark, source, "raw_event_deliveries"), run_time
    )

    events = warehouse[SILVER].read()
    changes = _MergeLog(warehouse, SILVER, "changes").read()
    if changes is None:
        return events.withColumn("change", lit("unchanged"))
    change_type = when(bool_or("is_new"), "inserted").otherwise("updated")
    changes_by_event = changes.groupBy(*EVENT_KEY).agg(change_type.alias("change"))
    return null_safe_join(events, changes_by_event, EVENT_KEY, "left").fillna(
        {"change": "unchanged"}
    )


def gold_incremental_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the stored gold table with late-arriving events, recomputing only affected users.

    Missing tables are built from the exports first. Returns the full table, with `changed`
    flagging the rows updated by this run.
    """
    warehouse = Warehouse(spark, output)
    _build_missing_tables(Layers(spark, source, run_time), warehouse, SILVER, GOLD)
    deliveries = read_export(spark, source, "raw_event_deliveries")
    apply_deliveries(warehouse, deliveries, run_time)
    events_table = warehouse[SILVER]
    gold_table = warehouse[GOLD]

    def upsert_gold(pending_events: DataFrame, progress: Progress) -> DataFrame:
        incoming_events = _clean_events_for_table(
            events_table, pending_events, run_time
        )
        updated_rows = materialise(
            get_updated_gold_rows(gold_table.read(), incoming_events, events_table),
            "gold",
        )
        gold_table.upsert(updated_rows, ["user_id"], progress)
        return updated_rows

    updated_rows = _commit_pending_deliveries(warehouse, GOLD, deliveries, upsert_gold)
    if updated_rows is None:
        return gold_table.read().withColumn("changed", lit(0))
    changed_users = updated_rows.select("user_id", lit(1).alias("changed")).distinct()
    return salted_lookup_join(
        gold_table.read(), changed_users, "user_id", "left"
    ).fillna({"changed": 0})


def apply_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> None:
    """Merge deliveries that are missing from the silver delivery log or have since gained rows."""
    table = warehouse[SILVER]

    def merge_pending(pending_events: DataFrame, progress: Progress) -> None:
        with (
            _compute_changes(table, pending_events, run_time) as changes,
            staged(table.spark, changes) as staged_changes,
        ):
            # Write the change log first: once applied, these rows no longer show up as changes.
            is_new = (col(CHANGE_COLUMN) == INSERT).alias("is_new")
            _MergeLog(warehouse, SILVER, "changes").add(
                staged_changes.select(*EVENT_KEY, is_new)
            )
            table.apply(staged_changes, EVENT_KEY, progress)

    _commit_pending_deliveries(warehouse, SILVER, deliveries, merge_pending)


def merge_events(
    table: Table, raw_events: DataFrame, run_time: datetime | Column
) -> None:
    """Clean and upsert raw events. Merges are idempotent and order-independent."""
    if not table.exists():
        table.replace(
            deduplicate_events(valid_events(raw_events, run_time)), LAYOUTS[SILVER]
        )
        return
    with _compute_changes(table, raw_events, run_time) as changes:
        table.apply(changes, EVENT_KEY)


def get_event_upserts(
    existing_events: DataFrame, incoming_events: DataFrame
) -> DataFrame:
    """Return incoming rows that are new or have a lower `dedup_rank` than the existing row.

    Both inputs must have one row per event.
    """
    existing_ranks = existing_events.select(*EVENT_KEY, dedup_rank().alias("rival"))
    existing_rank = col("rival")
    return (
        null_safe_join(incoming_events, existing_ranks, EVENT_KEY, "left")
        .withColumn(
            CHANGE_COLUMN,
            when(existing_rank.isNull(), INSERT).when(
                dedup_rank() < existing_rank, UPDATE
            ),
        )
        .filter(col(CHANGE_COLUMN).isNotNull())
        .drop("rival")
    )


def get_updated_gold_rows(
    gold_df: DataFrame, incoming_events: DataFrame, events_table: Table
) -> DataFrame:
    """Return the gold rows changed by `incoming_events`, with their updated values.

    `events_table` must already contain the incoming events. Milestone timestamps and retention are
    updated from the incoming events alone. To avoid double-counting retries, event depth is
    recomputed for users with an incoming event in their first 48 hours, reading only those dates.
    """
    hot_keys = detect_hot_keys(gold_df, "user_id")
    user_ids = incoming_events.select("user_id").distinct()
    affected_rows = materialise(
        salted_lookup_join(gold_df, user_ids, "user_id", "left_semi", hot_keys), "gold"
    )
    signups = Signups.of(affected_rows)
    new_milestones = materialise(compute_milestones(incoming_events, signups), "gold")

    users_to_recount = new_milestones.filter(col("event_depth_48h") > 0)
    rows_to_recount = materialise(
        salted_lookup_join(
            affected_rows, users_to_recount, "user_id", "left_semi", hot_keys
        ),
        "gold",
    )
    first_48h_dates = sequence(
        "signup_date", date_add("signup_date", FIRST_48_HOURS.end.days)
    )
    partition_dates = [
        day
        for (day,) in rows_to_recount.select(explode(first_48h_dates))
        .distinct()
        .collect()
    ]
    early_events = events_table.read(within=is_in_dates("event_date", partition_dates))
    event_depths = compute_milestones(
        early_events, Signups(rows_to_recount, signups.crowded)
    )

    lookups = [
        new_milestones.select("user_id", struct(*MILESTONE_COLUMNS).alias("new")),
        event_depths.select("user_id", col("event_depth_48h").alias("recounted")),
    ]
    column_updates = {
        "before": struct(*MILESTONE_COLUMNS),
        "activated_at": least("activated_at", "new.activated_at"),
        "trial_started_at": least("trial_started_at", "new.trial_started_at"),
        "retained_7d": greatest("retained_7d", "new.retained_7d"),
        "event_depth_48h": coalesce("recounted", "event_depth_48h"),
    }
    updated_rows = salted_lookup_join(
        affected_rows, lookups, "user_id", "left", hot_keys
    ).withColumns(column_updates)
    return with_funnel_columns(
        updated_rows.filter(~col("before").eqNullSafe(struct(*MILESTONE_COLUMNS)))
    )


class _MergeLog:
    """Log table that tracks merges into a target table and resets when the target is rebuilt."""

    def __init__(self, warehouse: Warehouse, table_name: str, log_type: str):
        self._notes = warehouse[f"{table_name}_{log_type}"]
        table = warehouse[table_name]
        self.build = {
            _BUILD_VERSION_KEY: table.progress().get(
                _BUILD_VERSION_KEY, table.version()
            )
        }

    def read(self) -> DataFrame | None:
        """Return the log entries for the target's current build, or None if there are none."""
        return self._notes.read() if self._notes.progress() == self.build else None

    def add(self, entries: DataFrame) -> None:
        """Append log entries, overwriting any left from a previous build."""
        write = (
            self._notes.append
            if self._notes.progress() == self.build
            else self._notes.replace
        )
        write(entries, progress=self.build)


def _commit_pending_deliveries(
    warehouse: Warehouse,
    table_name: str,
    deliveries: DataFrame,
    commit: Callable[[DataFrame, Progress], DataFrame | None],
) -> DataFrame | None:
    """Call `commit` on the rows of any pending deliveries, then record them in the delivery log."""
    delivery_log = _MergeLog(warehouse, table_name, "deliveries")
    row_counts = deliveries.groupBy(_DELIVERY_COLUMN).agg(count("*").alias("rows"))
    applied = delivery_log.read()
    unapplied = (
        row_counts
        if applied is None
        else row_counts.join(applied, row_counts.columns, "left_anti")
    )
    with staged(warehouse.spark, unapplied) as pending:
        if pending.isEmpty():
            return None
        result = commit(
            salted_lookup_join(deliveries, pending, _DELIVERY_COLUMN, "left_semi"),
            delivery_log.build,
        )
        delivery_log.add(pending)
    return result


def _clean_events_for_table(
    table: Table, raw_events: DataFrame, run_time: datetime | Column
) -> DataFrame:
    cleaning = Cleaning.recorded_in(table.progress())
    return valid_events(
        raw_events, run_time, cleaning.us_dates, cleaning.normalise_types
    )


@contextmanager
def _compute_changes(
    table: Table, raw_events: DataFrame, run_time: datetime | Column
) -> Iterator[DataFrame]:
    """Yield the inserts and updates for `raw_events`, reading only the affected date partitions."""
    cleaned_events = deduplicate_events(
        _clean_events_for_table(table, raw_events, run_time)
    )
    with staged(table.spark, cleaned_events) as incoming_events:
        partition_dates = [
            day for (day,) in incoming_events.select("event_date").distinct().collect()
        ]
        existing_events = table.read(
            incoming_events.select(*EVENT_KEY),
            within=is_in_dates("event_date", partition_dates),
        )
        yield get_event_upserts(existing_events, incoming_events)


def _build_missing_tables(
    layers: Layers, warehouse: Warehouse, *table_names: str
) -> None:
    for table_name in table_names:
        if not warehouse[table_name].exists():
            layers.rebuild(table_name, warehouse)
