"""Shared helpers for writing a stream to a table with exactly-once semantics.

Events can arrive months late and must not be dropped, so no job uses a watermark. State is kept in
RocksDB or in stored tables, not on the heap.

A job processes the files that have arrived since its last run, `files_per_batch` at a time, and
then returns its table. If `every` is set, it polls for new files at that interval until stopped.

Events with timestamps after the run time are dropped, so a long-running job must not use its start
time. Unless `run_time` is given, it validates and stamps each batch with the batch's own timestamp.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from threading import Lock
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.times import at, to_utc_ntz
from funnelwright.sources.scratch import staged
from funnelwright.sources.warehouse import (
    CHANGE_COLUMN,
    INSERT,
    UPDATE,
    Layout,
    Progress,
    Table,
)

# Sentinel `run_time` value that selects each batch's start time.
BATCH_TIME = "batch"
RunTime = datetime | Literal["batch"] | None

# Partition column of streaming tables, so that a batch reads only the partitions it affects.
PARTITION_COLUMN = "part"

# State store defaults, each applied only if it is not already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def resolve_run_time(run_time: RunTime, every: timedelta | None) -> Column:
    """Return the time used to validate a batch. One-off runs default to RUN_TIME, as other jobs do."""
    run_time = run_time or (BATCH_TIME if every else RUN_TIME)
    return to_utc_ntz(current_timestamp()) if run_time == BATCH_TIME else at(run_time)


def run(
    stream: DataFrame,
    table: Table,
    on_batch: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
) -> DataFrame:
    """Process each micro-batch with `on_batch`, then return the table's rows.

    The checkpoint is stored under the table's path, and an interrupted batch is replayed by the
    next run. If no file has arrived yet, an empty batch creates the table.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .foreachBatch(on_batch)
    )
    if every:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    _start_query(stream.sparkSession, writer).awaitTermination()
    if not table.exists():
        on_batch(table.spark.createDataFrame([], stream.schema).limit(0), -1)
    return table.read().drop(PARTITION_COLUMN)


def build_partition_filter(df: DataFrame) -> Column:
    """Build a predicate that matches the partitions present in `df`.

    The values are days or a few buckets, so they are safe to collect to the driver.
    """
    values = [value for (value,) in df.select(PARTITION_COLUMN).distinct().collect()]
    return col(PARTITION_COLUMN).isin(values)


def get_pending_progress(table: Table, batch_id: int) -> Progress | None:
    """Return the progress to commit with a batch, or None if the batch is already committed."""
    key = "stream batch"
    return (
        {key: batch_id} if table.progress().get(key, batch_id - 1) < batch_id else None
    )


def run_exactly_once(
    stream: DataFrame,
    table: Table,
    commit: Callable[[DataFrame, Progress], None],
    every: timedelta | None = None,
) -> DataFrame:
    """Like `run`, but skip batches already committed. `commit` must record the given progress.

    Each batch is staged first. This runs its stateful operators exactly once and lets `commit` use
    adaptive query execution, which Spark disables in the session of a stateful stream.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(table.spark, batch) as staged_batch:
            if progress := get_pending_progress(table, batch_id):
                commit(staged_batch, progress)

    return run(stream, table, on_batch, every)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a retry storm
    does not skew one task. In a stream, `current_timestamp` is the checkpointed batch timestamp,
    so a row is new if and only if it has been seen with a single batch timestamp.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def upsert_aggregates(
    table: Table,
    partials: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    partition: Column,
    progress: Progress | None = None,
) -> None:
    """Merge a batch's partial aggregates with the existing row for each key and upsert the result.

    `partition` must be determined by the key.
    """
    key = [*key, PARTITION_COLUMN]
    partials = partials.withColumn(PARTITION_COLUMN, partition).select(
        *key, *aggregates
    )
    if not table.exists():
        table.replace(partials, Layout(PARTITION_COLUMN, key[0]), progress)
        return
    with staged(table.spark, partials) as incoming:
        existing = table.read(
            incoming.select(*key), within=build_partition_filter(incoming)
        )
        changes = (
            incoming.unionByName(
                existing.withColumn(CHANGE_COLUMN, lit(True)), allowMissingColumns=True
            )
            .groupBy(*key)
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, aggregate in aggregates.items()
                ),
                when(bool_or(CHANGE_COLUMN), UPDATE)
                .otherwise(INSERT)
                .alias(CHANGE_COLUMN),
            )
        )
        table.apply(changes, key, progress=progress)


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the state store defaults temporarily applied.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    with _query_start_lock:
        missing_settings = [
            name for name in STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        try:
            for name in missing_settings:
                spark.conf.set(name, STATE_SETTINGS[name])
            return writer.start()
        finally:
            for name in missing_settings:
                spark.conf.unset(name)
