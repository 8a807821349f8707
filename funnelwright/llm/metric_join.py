"""Exact set similarity self-join using recursive Voronoi partitioning.

A region that fits in one task is joined locally. A larger one is split around pivots, one chunk at
a time, and its child regions are processed recursively (Jacox and Samet, "Metric Space Similarity
Joins", 2008). The sets linked to a region's pivot form its core: they are already connected and need
no further comparison with each other, so a near-duplicate cluster of any size is resolved in one
pass. A region that splitting cannot reduce falls back to tiles of bounded size.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from funnelwright.functions.columns import total
from funnelwright.llm.batches import map_groups
from funnelwright.llm.set_geometry import (
    PIVOTS,
    MAX_SPLIT_COST_RATIO,
    SetCollection,
    merge_linked_components,
    iter_links_by_region,
    assign_voronoi_regions,
)
from funnelwright.llm.stages import stored
from funnelwright.llm.tiles import replicate_to_tiles
from funnelwright.operators.skew import salted_lookup_join

# Number of sets a task processes at a time; fewer if the sets are larger than _ITEMS_PER_SET.
REGION_SETS = 256
_ITEMS_PER_SET = 4096

_MEMBER_COLUMNS = ("region", "set_id", "weight", "centrality", "is_core")
_LINK_SCHEMA = "set_id long, linked_to long"
_CHILD_SCHEMA = "parent long, child int, set_id long, weight double, centrality double, is_core boolean"


def join_regions(
    sets: DataFrame,
    members: DataFrame,
    threshold: float,
    region_sets: int = REGION_SETS,
    every_link: bool = False,
) -> DataFrame:
    """Return edges (`set_id`, `linked_to`) that span the connected components within each region.

    `sets` has `set_id` and `shingles`. `members` has `region`, `set_id`, `n_shingles`, and a
    `centrality` score used to select pivots. With `every_link`, pairs within a core are compared
    too, and each link is returned once, from the lower id to the higher, with its `similarity`.
    """
    sets = sets.select("set_id", "shingles").join(
        members.select("set_id"), "set_id", "left_semi"
    )
    weight = greatest(lit(1), col("n_shingles") / _ITEMS_PER_SET) / region_sets
    members = members.withColumns({"weight": weight, "is_core": lit(False)})
    fits_in_task = (col("load") <= 1) | (col("size") <= 2)
    links, tiles = [], []
    while True:
        members = members.select(*_MEMBER_COLUMNS)
        pending_regions = _compute_region_stats(members).filter(col("pairs") > 0)
        members = stored(
            salted_lookup_join(members, pending_regions, "region"), "regions"
        )
        tiles.append(
            members.filter(fits_in_task).withColumn("tile", array(lit(0), lit(0)))
        )
        oversized = members.filter(~fits_in_task)
        if oversized.isEmpty():
            break
        children = stored(_split_regions(oversized, sets, threshold), "regions")
        links.append(children.select("set_id", "linked_to").dropna())
        if every_link:
            children = children.withColumn("is_core", lit(False))
        reduced_regions = stored(
            _filter_reduced_regions(oversized, children), "regions"
        )
        tiles.append(
            _assign_member_tiles(
                salted_lookup_join(oversized, reduced_regions, "region", "left_anti")
            )
        )
        members = salted_lookup_join(
            children, reduced_regions.toDF("parent"), "parent", "left_semi"
        )

    tile_members = reduce(DataFrame.unionByName, tiles).select(
        "region", "tile", "set_id", "is_core"
    )
    map_tiles = partial(
        map_groups, tile_members.hint("merge").join(sets, "set_id"), ["region", "tile"]
    )
    if every_link:
        return map_tiles(
            partial(_find_all_links, threshold), f"{_LINK_SCHEMA}, similarity double"
        ).distinct()
    return reduce(
        DataFrame.union,
        links,
        map_tiles(partial(_find_spanning_links, threshold), _LINK_SCHEMA),
    )


def _compute_region_stats(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each region's `size`, `load` in tasks, and ordered `pairs` not entirely in its core."""
    size = count("*").cast("double")
    core_size = count_if("is_core").cast("double")
    return members.groupBy("region", *extra_keys).agg(
        size.alias("size"),
        F.sum("weight").alias("load"),
        total("weight", where=col("is_core")).alias("core_load"),
        total("weight", where=~col("is_core")).alias("other_load"),
        F.max("weight").alias("heaviest"),
        (size * (size - 1) - core_size * (core_size - 1)).alias("pairs"),
    )


def _filter_reduced_regions(oversized: DataFrame, children: DataFrame) -> DataFrame:
    """Return the regions whose split reduces the pair count enough, so the recursion terminates."""
    child_pairs = (
        _compute_region_stats(children, "parent")
        .groupBy("parent")
        .agg(F.sum("pairs").alias("left"))
    )
    split_stats = _compute_region_stats(oversized).join(
        child_pairs, col("region") == col("parent")
    )
    return split_stats.filter(
        col("left") <= MAX_SPLIT_COST_RATIO * col("pairs")
    ).select("region")


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("region", "set_id"), n_buckets)


def _split_regions(
    oversized: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign each region's members to child regions, replicating its pivots to every chunk."""
    n_chunks = ceil("load")
    n_pivots = least(lit(PIVOTS), ceil(4 / col("heaviest")))
    pivot_priority = struct("centrality", xxhash64("set_id", "region"), "set_id")
    pivots = (
        oversized.groupBy("region", n_chunks.alias("chunks"), _hash_bucket(n_pivots))
        .agg(F.max(pivot_priority)["set_id"].alias("set_id"))
        .select("region", "set_id", explode(sequence(lit(1), "chunks")).alias("chunk"))
    )
    rows = (
        oversized.withColumn("chunk", _hash_bucket(n_chunks) + 1)
        .select("region", "set_id", "weight", "centrality", "chunk")
        .unionByName(pivots, allowMissingColumns=True)
        .join(sets, "set_id")
    )
    split_chunk = partial(_split_chunk, threshold)
    children = map_groups(
        rows, ["region", "chunk"], split_chunk, f"{_CHILD_SCHEMA}, linked_to long"
    )
    return children.withColumn("region", xxhash64("parent", "child"))


def _split_chunk(threshold: float, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("set_id")
    ids = rows["set_id"].to_numpy()
    sets = SetCollection(rows["shingles"])
    is_member = rows["weight"].is_valid().to_numpy()
    pivots = np.flatnonzero(~is_member)
    similarities = np.array(
        [sets.similarities(pivot, np.arange(len(rows))) for pivot in pivots]
    )
    nearest_pivot = similarities.argmax(axis=0)
    is_linked = similarities.max(axis=0) >= threshold
    reachable = np.linalg.matrix_power(
        similarities[:, pivots] >= threshold, len(pivots)
    )

    children = []
    for centre, in_region in assign_voronoi_regions(
        similarities, similarities[:, pivots], threshold
    ).items():
        is_core = is_linked & (centre is not None and reachable[centre, nearest_pivot])
        child_columns = {
            "parent": rows["region"],
            "child": pa.repeat(pa.scalar(centre, pa.int32()), len(rows)),
            **{name: rows[name] for name in ("set_id", "weight", "centrality")},
            "is_core": is_core,
            "linked_to": pa.array(
                np.full(len(rows), ids[pivots[centre or 0]]), mask=~is_core
            ),
        }
        children.append(pa.table(child_columns).filter(in_region & is_member))
    return pa.concat_tables(children)


def _assign_member_tiles(members: DataFrame) -> DataFrame:
    block_counts = ceil("core_load"), ceil("other_load")
    return replicate_to_tiles(
        members, xxhash64("region", "set_id"), *block_counts
    ).drop("block")


def _find_all_links(threshold: float, rows: pa.Table) -> pa.Table:
    ids = rows["set_id"].to_numpy()
    links = [(ids[:0], ids[:0], np.empty(0))]
    for source, targets, similarities in iter_links_by_region(
        SetCollection(rows["shingles"]), ids, threshold
    ):
        endpoints = ids[source], ids[targets]
        links.append((np.minimum(*endpoints), np.maximum(*endpoints), similarities))
    low_ids, high_ids, similarity = map(np.concatenate, zip(*links))
    return pa.table(
        {"set_id": low_ids, "linked_to": high_ids, "similarity": similarity}
    ).filter(low_ids < high_ids)


def _find_spanning_links(threshold: float, rows: pa.Table) -> pa.Table:
    ids = rows["set_id"].to_numpy()
    is_core = rows["is_core"].to_numpy()
    initial_labels = np.where(is_core, ids[is_core.argmax()], ids)
    labels = merge_linked_components(
        SetCollection(rows["shingles"]), initial_labels, threshold
    )
    return pa.table({"set_id": initial_labels, "linked_to": labels}).filter(
        labels != initial_labels
    )
