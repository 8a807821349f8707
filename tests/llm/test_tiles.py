"""Check that tiles cover every pair with a non-core row while limiting core row replication."""

from collections import defaultdict
from itertools import combinations

from pyspark.sql.functions import col, lit

from funnelwright.llm.tiles import replicate_to_tiles


def test_non_core_pairs_share_a_tile_and_core_replication_is_bounded(spark):
    members_df = spark.range(300).withColumn("is_core", col("id") >= 20)
    tiles = defaultdict(set)
    for row in replicate_to_tiles(members_df, col("id"), lit(28), lit(2)).collect():
        tiles[row.id].add(tuple(row.tile))
    assert all(tiles[i] & tiles[j] for i, j in combinations(range(300), 2) if i < 20)
    assert {len(tiles[member_id]) for member_id in range(20, 300)} == {2}
