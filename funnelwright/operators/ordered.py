"""Running aggregates per key that avoid sorting all of a key's rows in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count, desc, spark_partition_id

from funnelwright.session import shuffle_partitions

_BLOCK, _CARRIED = "block", "carried_in"


def assign_range_blocks(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition rows by `key` and `order_cols` into numbered blocks of about equal size.

    Boundaries follow the data distribution rather than fixed time intervals, so they also split
    rows that share a timestamp. They are sampled and non-deterministic: materialise the result
    before using it.
    """
    # Use the input partition id as a tiebreaker so that even exact duplicates can be split.
    with_partition_id = df.withColumn(_BLOCK, spark_partition_id())
    return with_partition_id.repartitionByRange(key, *order_cols, _BLOCK).withColumn(
        _BLOCK, spark_partition_id()
    )


def with_running_aggregate(
    blocks: DataFrame,
    key: str,
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    *,
    include_current: bool = True,
    backward: bool = False,
) -> DataFrame:
    """Add the running `agg_func` (F.sum, F.min or F.max) of `values` for each key.

    `blocks` must be the materialised output of `assign_range_blocks`. The result matches a window
    partitioned by `key`, but each block is sorted independently. It is seeded with a carry-in row
    holding the aggregate of all preceding blocks, and only the per-block aggregates are processed
    in a single task. `backward` reverses the sort order.
    """
    direction = desc if backward else asc
    blocks = blocks.withColumns(values)

    preceding_blocks_window = (
        Window.partitionBy(key)
        .orderBy(direction(_BLOCK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        blocks.groupBy(key, _BLOCK)
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns(
            {name: agg_func(name).over(preceding_blocks_window) for name in values}
            | {_CARRIED: count("*").over(preceding_blocks_window) > 0}
        )
        .filter(_CARRIED)
    )

    running_window = (
        Window.partitionBy(key, _BLOCK)
        .orderBy(desc(_CARRIED), *map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    # Partition directly by block id, as hash partitioning would distribute blocks unevenly.
    return (
        blocks.unionByName(carry_in_rows, allowMissingColumns=True)
        .repartitionById(shuffle_partitions(blocks.sparkSession), _BLOCK)
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter(col(_CARRIED).isNull())
        .drop(_BLOCK, _CARRIED)
    )
