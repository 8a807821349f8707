"""Partition a group's pairwise comparisons into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
)


def replicate_to_tiles(
    members: DataFrame, row_hash: Column, n_core_blocks: Column, n_other_blocks: Column
) -> DataFrame:
    """Assign each row a `block` by `row_hash` and replicate it to every `tile` with that block.

    A tile is a sorted pair of blocks. Rows with `is_core` are already known to be connected, so
    pairs of core blocks are skipped, and a group of almost all core rows needs only one pass.

    Spark's size estimate ignores the replication, so join the result with a merge hint.
    """
    is_core = col("is_core")
    core_block = n_other_blocks + pmod(row_hash, n_core_blocks)
    n_partners = n_other_blocks + when(is_core, 0).otherwise(n_core_blocks)
    return (
        members.filter(n_other_blocks > 0)
        .withColumn(
            "block", when(is_core, core_block).otherwise(pmod(row_hash, n_other_blocks))
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("tile", sort_array(array("block", "partner")))
        .drop("partner")
    )
