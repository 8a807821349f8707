"""Parquet tables with atomic commits, so a failed job leaves no partial or duplicate data.

Spark writes each load to a new folder. A small commit file then lists the table's folders and
records which input they cover; until that file exists, readers see the previous version.
A table supports one writer at a time. Files are never overwritten, and a run never deletes files
written by another run.

Plain Parquet has no atomic replace or upsert; this module adds both using only Spark. Jobs depend
only on `Table`, so it is the one class to swap out where Delta Lake or Iceberg is available.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from funnelwright.functions.text import trimmed
from funnelwright.operators.joins import null_safe_join
from funnelwright.session import shuffle_partitions
from funnelwright.sources.catalog import current_rows_query, quoted
from funnelwright.sources.files import Folder
from funnelwright.sources.scratch import new_scratch_path

# The change type column read by `Table.apply`, and its three values.
CHANGE_COLUMN = "row_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# A table is compacted once its changes exceed both thresholds. The second is relative to the
# snapshot size, which prevents many small loads from repeatedly rewriting a large table.
MAX_CHANGE_FOLDERS = 32
MAX_CHANGE_SHARE = 0.25

# About a year of daily partitions. Only affects the number of files written per partition.
EXPECTED_PARTITIONS = 365

# Table of trimmed user ids whose rows are filtered out of every write to the warehouse.
ERASED_ACCOUNTS = "erased_accounts"

_VERSION_COLUMN = "table_version"
_NAMESPACE_FILE = "_published-as-"

Progress = Mapping[str, int]


class Layout(NamedTuple):
    """A table's partition column, and the column that clusters rows within each partition."""

    partition_by: str
    cluster_by: str

    def writer(self, df: DataFrame, *outer_partitions: str) -> DataFrameWriter:
        """Return a partitioned writer, rebalancing so that each task writes few files.

        Spark splits oversized shuffle partitions. The number of buckets per table partition grows
        with the session's shuffle partition count.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        bucket = pmod(
            F.hash(self.cluster_by), lit(1 + num_partitions // EXPECTED_PARTITIONS)
        )
        return (
            df.withColumn("bucket", bucket)
            .hint("rebalance", self.partition_by, "bucket")
            .drop("bucket")
            .sortWithinPartitions(*outer_partitions, self.partition_by, self.cluster_by)
            .write.partitionBy(*outer_partitions, self.partition_by)
        )


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict = field(default_factory=dict)
    layout: Sequence[str] | None = None
    key: Sequence[str] = ()
    snapshot: str = ""
    snapshot_bytes: int = 0
    changes: Sequence[str] = ()
    change_bytes: int = 0
    progress: Progress = field(default_factory=dict)


class Table:
    """A merge-on-read table: a snapshot plus later changes, so upserts write only changed rows.

    `admit` filters rows before they are written, and `announce` is called after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        admit: Callable[[DataFrame], DataFrame],
        announce: Callable[[], None],
    ):
        self.spark = spark
        self.path = path
        self._admit, self._announce = admit, announce
        self._folder = Folder(spark, path)
        self._latest = _Commit()
        self._snapshots: dict[str, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._current().version

    def progress(self) -> Progress:
        """Return the last committed position of each tracked input."""
        return self._current().progress

    def read(
        self, among: DataFrame | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the current version of the table. Later commits do not affect the result.

        `among` filters the table with a null-safe semi join on all of its columns. The join runs
        before upserts are resolved, so looking up a few keys does not shuffle the table.
        `within` is a predicate on the partition column, used for partition pruning.
        """
        commit = self._current()
        within = lit(True) if within is None else within
        df = self._read_snapshot(commit).withColumn(_VERSION_COLUMN, lit(""))
        upserts = self._read_changes(commit, INSERT, UPDATE)
        if upserts is not None:
            df = df.unionByName(upserts)
        df = df.filter(within)
        if among is not None:
            df = null_safe_join(df, among, among.columns, "left_semi")
        tombstones = self._read_changes(commit, UPDATE, DELETE)
        if tombstones is not None:
            latest_version = F.max(_VERSION_COLUMN).alias("retired_in")
            tombstones = (
                tombstones.filter(within).groupBy(*commit.key).agg(latest_version)
            )
            cond = [
                col(f"rows.{name}").eqNullSafe(col(f"gone.{name}"))
                for name in commit.key
            ]
            cond.append(col(_VERSION_COLUMN) < col("retired_in"))
            df = df.alias("rows").join(tombstones.alias("gone"), cond, "left_anti")
        return df.drop(_VERSION_COLUMN)

    def query(self) -> str:
        """Return a SQL query over the table's current files that is equivalent to `read`."""
        commit = self._current()
        has_rows = self._folder.last_name(f"{commit.snapshot}/[!_.]*")
        data_folders = [commit.snapshot] * bool(has_rows) + _changes(
            commit, INSERT, UPDATE
        )
        schema = StructType.fromJson(commit.schema)
        path = self._folder.address_of("")
        tombstone_folders = _changes(commit, UPDATE, DELETE)
        return current_rows_query(
            path, schema, commit.key, data_folders, tombstone_folders
        )

    def replace(
        self,
        df: DataFrame,
        layout: Layout | None = None,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, discard earlier progress, and return the stored rows."""
        version = self._current().version + 1
        folder = self._new_folder(version)
        df = self._admit(df)
        writer = layout.writer(df) if layout else df.write
        writer.parquet(f"{self.path}/{folder}")
        self._publish(
            _Commit(
                version,
                df.schema.jsonValue(),
                layout,
                snapshot=folder,
                snapshot_bytes=self._folder.size_of(folder),
                progress=progress or {},
            )
        )
        return self.read()

    def apply(
        self,
        changes: DataFrame,
        key: Sequence[str] = (),
        progress: Progress | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Atomically commit `progress` and `changes`, whose change types are in `CHANGE_COLUMN`.

        An insert adds its row, a delete removes all stored rows with its `key`, and an update does
        both. Key matching is null-safe. If the table does not exist, it is created with `layout`.
        A row's key must determine its partition, unless the row is deleted and reinserted.
        """
        commit = self._current()
        if not commit.version:
            initial_rows = changes.filter(col(CHANGE_COLUMN) != DELETE).drop(
                CHANGE_COLUMN
            )
            self.replace(initial_rows, layout, progress)
            return
        if key and commit.key and list(key) != list(commit.key):
            raise ValueError(f"{self.path} is keyed by {commit.key}, not by {key}")
        folder = self._new_folder(commit.version + 1)
        df = self._admit(
            changes.select(*StructType.fromJson(commit.schema).names, CHANGE_COLUMN)
        )
        layout = commit.layout and Layout(*commit.layout)
        writer = (
            layout.writer(df, CHANGE_COLUMN)
            if layout
            else df.write.partitionBy(CHANGE_COLUMN)
        )
        writer.parquet(f"{self.path}/{folder}")
        written = [
            f"{folder}/{name}"
            for name in self._folder.names(f"{folder}/{CHANGE_COLUMN}=*")
        ]
        commit = replace(
            commit,
            version=commit.version + 1,
            key=key or commit.key,
            changes=[*commit.changes, *written],
            change_bytes=commit.change_bytes + self._folder.size_of(folder),
            progress={**commit.progress, **(progress or {})},
        )
        self._publish(commit)
        exceeds_size_limit = (
            commit.change_bytes > MAX_CHANGE_SHARE * commit.snapshot_bytes
        )
        if exceeds_size_limit and len(commit.changes) > MAX_CHANGE_FOLDERS:
            self.compact()

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Append rows to the table."""
        self.apply(
            df.withColumn(CHANGE_COLUMN, lit(INSERT)), progress=progress, layout=layout
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Insert rows, replacing all existing rows with the same key."""
        self.apply(df.withColumn(CHANGE_COLUMN, lit(UPDATE)), key, progress=progress)

    def compact(self) -> None:
        """Merge the changes into a new snapshot, so that reads are a plain scan again."""
        if self._current().changes:
            self.rewrite()

    def rewrite(self) -> None:
        """Write the current rows as a new snapshot, preserving the layout and progress."""
        commit = self._current()
        self.replace(
            self.read(), commit.layout and Layout(*commit.layout), commit.progress
        )

    def discard_own_history(self) -> None:
        """Remove the unused folders that this run wrote."""
        for folder in self.unused_folders():
            self._folder.remove_if_own(folder.removeprefix(f"{self.path}/"))

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned loads, for a retention policy to remove."""
        commit = self._current()
        used = {folder.split("/")[0] for folder in (commit.snapshot, *commit.changes)}
        in_flight = f"{_VERSION_COLUMN}={commit.version + 1:09d}"
        return [
            f"{self.path}/{name}"
            for name in self._folder.names(f"{_VERSION_COLUMN}=*")
            if name not in used and name < in_flight
        ]

    def _current(self) -> _Commit:
        """Return the latest commit, listing the folder only if the cache is empty or stale."""
        cached_version = self._latest.version
        if not cached_version or self._folder.has(_commit_file(cached_version + 1)):
            if name := self._folder.last_name("commit-*.json"):
                self._latest = _Commit(**json.loads(self._folder.read_text(name)))
        return self._latest

    def _publish(self, commit: _Commit) -> None:
        self._folder.publish_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._latest = commit
        self._announce()

    def _new_folder(self, version: int) -> str:
        return self._folder.new_child(f"{_VERSION_COLUMN}={version:09d}")

    def _read_snapshot(self, commit: _Commit) -> DataFrame:
        """Read the commit's snapshot. It is immutable, so its files are listed only once."""
        if not commit.version:
            raise FileNotFoundError(f"no table is stored in {self.path}")
        if commit.snapshot not in self._snapshots:
            schema = StructType.fromJson(commit.schema)
            df = self.spark.read.schema(schema).parquet(
                f"{self.path}/{commit.snapshot}"
            )
            self._snapshots = {commit.snapshot: df.select(*schema.names)}
        return self._snapshots[commit.snapshot]

    def _read_changes(self, commit: _Commit, *change_types: str) -> DataFrame | None:
        paths = [f"{self.path}/{name}" for name in _changes(commit, *change_types)]
        if not paths:
            return None
        schema = StructType.fromJson(commit.schema).add(_VERSION_COLUMN, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop(CHANGE_COLUMN)


def _commit_file(version: int) -> str:
    return f"commit-{version:09d}.json"


def _changes(commit: _Commit, *change_types: str) -> list[str]:
    return [folder for folder in commit.changes if folder.endswith(change_types)]


class Warehouse:
    """A folder of tables. Defaults to a new folder under the session's shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "warehouse")
        )
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            table = Table(
                self.spark,
                f"{self.path}/{name}",
                self._admit,
                partial(self._show, name),
            )
            self._tables.setdefault(name, table)
        return self._tables[name]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def table_names(self) -> list[str]:
        """Return the names of the stored tables."""
        return [name for name in self._folder.names("[!_.]*") if self[name].exists()]

    def register_views(self) -> None:
        """Register each stored table as a temporary view of the same name."""
        for name in self.table_names():
            self[name].read().createOrReplaceTempView(name)

    def publish(self, namespace: str) -> None:
        """Create a persistent catalog view for each table, refreshed whenever any job commits."""
        if not re.fullmatch(r"\w+", namespace):
            raise ValueError(f"{namespace!r} is no name for a database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION :folder",
            {"folder": self._folder.address_of(f"_databases/{namespace}")},
        )
        if not self._folder.has(_NAMESPACE_FILE + namespace):
            self._folder.publish_text(_NAMESPACE_FILE + namespace, "")
        for name in self.table_names():
            self._show(name)

    def _show(self, name: str) -> None:
        """Refresh the table's views, skipping namespaces that are not in this session's catalog."""
        for file in self._folder.names(f"{_NAMESPACE_FILE}*"):
            namespace = file.removeprefix(_NAMESPACE_FILE)
            if self.spark.catalog.databaseExists(namespace):
                view = f"{quoted(namespace)}.{quoted(name)}"
                self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {self[name].query()}")

    def _admit(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to erased accounts."""
        if "user_id" not in df.columns or not self[ERASED_ACCOUNTS].exists():
            return df
        is_erased = trimmed("user_id") == col("erased_id")
        return df.join(self[ERASED_ACCOUNTS].read(), is_erased, "left_anti")
