"""Scratch directories on shared storage, so intermediate data survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from funnelwright.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PACKAGE = Path(__file__).parents[1]
_ship_package_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, safe to delete once the application ends.

    Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="funnelwright-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates its lineage and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialise`, but read the data back through `spark` and delete it on exit."""
    with Folder(spark, get_scratch_root(spark)).temporary_child(
        "staged"
    ) as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors' Python workers can import it without installing it.

    Skipped when running from an archive, which `--py-files` has already distributed.
    """
    sc = spark.sparkContext
    zip_name = f"{_PACKAGE.name}-code.zip"
    with _ship_package_lock:
        if not _PACKAGE.is_dir() or any(
            path.endswith(zip_name) for path in sc.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.write_bytes(zip_name, buffer.getvalue())
        sc.addPyFile(folder.address_of(zip_name))
