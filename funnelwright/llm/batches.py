"""Helpers for applying vectorised functions to columns in size-bounded slices.

Spark passes a task thousands of rows per batch, regardless of row size. Slicing by byte size keeps
a task's memory usage proportional to one slice, or to one row if that is larger.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelwright.llm.columns import rename_columns_by_position
from funnelwright.sources.scratch import ship_package

SLICE_BYTES = 1 << 20

# Fixed overhead added to each row's size, which also caps the number of rows in a slice.
ROW_BYTES = 128

# Arrow batch size limit, applied unless the session already sets one. With Spark's 64 MB default,
# several copies of that size are held off-heap and in the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

Batches = Iterable[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with this package available on the executors."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` with this package available on the executors.

    The caller must ensure that every group is bounded in size.
    """
    _prepare_session(rows.sparkSession)
    return rows.groupBy(*key).applyInArrow(lambda group: function(group), schema)


def _prepare_session(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def with_computed_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    fields_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `fields_ddl` by applying `compute` to slices of `input_cols`.

    `compute` returns one array per new column. The first input is the string or binary column used
    to size the slices. Existing columns with the same name as a new one are replaced, those in
    `drop` are dropped, and all others are passed through.
    """
    new_fields = StructType.fromDDL(fields_ddl)
    names = [name.lower() for name in rows.columns]
    dropped_names = {name.lower() for name in (*new_fields.names, *drop)}
    input_indices = [names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in dropped_names
    ]
    positional_df = rename_columns_by_position(rows)
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *new_fields]
    )

    def compute_batches(batches: Batches) -> Batches:
        for batch in slices(batches, input_indices[0]):
            computed = compute(*(batch[i] for i in input_indices))
            yield pa.record_batch(
                [*(batch[i] for i in passthrough_indices), *computed], schema.names
            )

    return map_batches(positional_df, compute_batches, schema).toDF(
        *(rows.columns[i] for i in passthrough_indices), *new_fields.names
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying a vectorised predicate to slices of the `text` column."""
    text_index = [name.lower() for name in docs.columns].index("text")
    positional_df = rename_columns_by_position(docs)

    def filter_batches(batches: Batches) -> Batches:
        return (
            batch.filter(predicate(batch[text_index]))
            for batch in slices(batches, text_index)
        )

    return map_batches(positional_df, filter_batches, positional_df.schema).toDF(
        *docs.columns
    )


def slices(batches: Batches, column: str | int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about SLICE_BYTES of `column`, preserving row order."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.unique(
            sizes_to_bounds(sizes + ROW_BYTES)[:-1] // SLICE_BYTES, return_index=True
        )[1]
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_binary(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into one array plus offsets, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    items = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return items, (bounds - bounds[0]) // items.itemsize


def pack_binary(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of `items` into one binary value. This inverts `flatten_binary`."""
    offsets = pa.array(bounds * items.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_segments(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1, dtype)
    nonempty_segments = np.flatnonzero(np.diff(bounds))
    totals[nonempty_segments] = np.add.reduceat(
        values, bounds[nonempty_segments], dtype=dtype
    )
    return totals
