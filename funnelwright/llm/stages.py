"""Materialise intermediate tables in shared scratch storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from funnelwright.sources.files import Folder
from funnelwright.sources.scratch import new_scratch_path, get_scratch_root

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to truncate its lineage."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `stored`, but delete the files when the context exits. Intended for large tables."""
    spark = rows.sparkSession
    with Folder(spark, get_scratch_root(spark)).temporary_child(purpose) as temp_dir:
        yield write_table(rows, f"{temp_dir}/rows")


def write_table(rows: DataFrame, path: str, **options) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back.

    Upstream shuffle files are cleaned up immediately. If left to the garbage collector, shuffle
    files from several steps, each about the size of the corpus, would accumulate on executor disks.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        writer = rows.write.option("parquet.compression.codec.zstd.level", 1)
        writer.options(**options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
