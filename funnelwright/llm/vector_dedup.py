"""Cluster near-duplicate embeddings using the inverted lists of a pivot-permutation index.

Identical vectors are deduplicated and weighted by their count. Each list is split into blocks, and
candidates from each pair of blocks are filtered by shared pivots, then verified. A task returns one
row per linked vector, never the full edge list.

Lists larger than one block are searched for a dense cluster (the `crowd` column): vectors within
half the threshold angle of a centroid. By the triangle inequality, all of these are linked, so
their links are counted without pairwise comparison.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from funnelwright.llm.batches import Batches, map_batches, map_groups
from funnelwright.llm.pivot_index import (
    LEADING,
    MIN_SHARED_LEADING,
    PivotIndex,
    compute_candidate_mask,
    l2_normalise,
)
from funnelwright.llm.stages import stored, stored_briefly
from funnelwright.llm.tiles import replicate_to_tiles
from funnelwright.operators.components import connected_components
from funnelwright.operators.skew import salted_lookup_join

BLOCK_ROWS = 512

# Approximate sample size per centroid. The centroid only affects which comparisons can be skipped.
_CENTROID_SAMPLE_ROWS = 64

# Safety margin that tightens dense clusters so rounding errors never create a false link.
_EPSILON = 1e-9


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each `vec_id` with `n_links`, `component_id` and a `kept` flag for the representative.

    Two `embedding`s are linked if they are a candidate pair in the index and their double-precision
    cosine similarity is at least `threshold`. `recall` is the probability of finding a pair exactly
    at the threshold; it is higher for closer pairs, and identical vectors are always found. Each
    component is labelled with its minimum id.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and duplicate
    ids resolve to their minimum valid vector. Other columns are ignored. `block_rows` only controls
    task size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    digest_parts = (F.hex(xxhash64(lit(seed), "vector")) for seed in (0, 1))
    vectors_by_id = (
        vectors.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(_is_valid_vector(col("embedding"))).alias("vector"))
        .withColumn("digest", concat_ws("-", *digest_parts))
    )
    with (
        stored_briefly(vectors_by_id, "vectors") as rows,
        stored_briefly(_build_nodes(rows, threshold, recall), "index") as indexed_df,
    ):
        links = stored(_verify_candidates(indexed_df, threshold, block_rows), "links")
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = (
            indexed_df.select("digest", "node", "copies")
            .join(link_counts, "node", "left")
            .join(connected_components(links, "node", "linked_to"), "node", "left")
        )
        labelled_df = salted_lookup_join(
            rows.drop("vector"), components, "digest", "left"
        ).select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            coalesce("root", "node", "vec_id").alias("component_id"),
        )
        is_representative = col("vec_id") == col("component_id")
        return stored(labelled_df.withColumn("kept", is_representative), "classes")


def _is_valid_vector(vector: Column) -> Column:
    """Return the vector if it is finite and non-zero, otherwise null.

    Spark orders NaN above infinity, so one comparison rejects both.
    """
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _build_nodes(rows: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Build one `node` per distinct vector, with its number of `copies` and nearest `pivots`."""
    rows = rows.dropna()
    # Safe to collect: one row per distinct vector dimension.
    dim_counts = rows.groupBy(size("vector")).count().collect()
    indexes = {
        dim: PivotIndex.calibrated(dim, n, threshold, recall) for dim, n in dim_counts
    }

    def add_pivots(batches: Batches) -> Batches:
        for batch in batches:
            dims = batch["dimension"].to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                pivots = indexes[dim].describe(_rescale_vectors(dim_batch["vector"]))
                bounds = np.arange(len(pivots) + 1) * pivots.shape[1]
                pivot_lists = pa.ListArray.from_arrays(bounds, pivots.ravel())
                yield dim_batch.append_column("pivots", pivot_lists)

    distinct_df = rows.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
        size(first("vector")).alias("dimension"),
    )
    schema = distinct_df.withColumn("pivots", lit(None).cast("array<int>")).schema
    return map_batches(distinct_df, add_pivots, schema)


def _verify_candidates(
    indexed_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each node's link count and a connected node `linked_to`, per tile or dense cluster."""
    keys = _choose_index_keys(indexed_df, block_rows)
    dense_clusters = stored(
        _find_dense_clusters(
            indexed_df, _build_postings(indexed_df, keys), threshold, block_rows
        ),
        "crowds",
    )
    nodes = indexed_df.drop("digest").join(
        dense_clusters.drop("copies"), "node", "left"
    )
    tiles = _build_tiles(_build_postings(nodes, keys, "crowd"), block_rows)
    tile_links = map_groups(
        tiles.hint("merge").join(nodes, "node"),
        ["dimension", "listed_under", "tile"],
        partial(_verify_tile, threshold),
        "node long, links long, linked_to long",
    )
    cluster_stats = dense_clusters.groupBy("crowd").agg(
        F.sum("copies").alias("all"), F.min("node").alias("lowest")
    )
    cluster_members = salted_lookup_join(dense_clusters, cluster_stats, "crowd")
    return tile_links.union(
        cluster_members.select("node", col("all") - col("copies"), "lowest")
    )


def _find_dense_clusters(
    indexed_df: DataFrame, postings: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return nodes in the dense cluster (`crowd`) of their longest list, with their `copies`."""
    long_lists = postings.groupBy("list").count().filter(col("count") > block_rows)
    longest_lists = (
        salted_lookup_join(postings, stored(long_lists, "crowds"), "list")
        .groupBy("node")
        .agg(F.max(struct("count", "list")).alias("longest"))
        .select("node", "longest.*")
        .withColumn("block", _list_bucket(block_rows))
    )
    rows = stored(
        longest_lists.join(indexed_df.select("node", "copies", "vector"), "node"),
        "crowds",
    )
    compute_centroid = partial(_compute_centroid, threshold)
    schema = "list long, centre array<double>"
    centroids = map_groups(
        rows.filter(_list_bucket(_CENTROID_SAMPLE_ROWS) == 0),
        ["list"],
        compute_centroid,
        schema,
    )
    return map_groups(
        salted_lookup_join(rows, stored(centroids, "crowds"), "list"),
        ["list", "block"],
        partial(_filter_near_centroid, threshold),
        "node long, copies long, crowd long",
    )


def _list_bucket(rows: int) -> Column:
    """Hash each node in a list of `count` nodes into a bucket of about `rows` nodes."""
    return pmod(xxhash64("node"), ceil(col("count") / rows))


def _compute_centroid(threshold: float, rows: pa.Table) -> pa.Table:
    """Find the sampled vector with the most neighbours and return their normalised mean."""
    vectors = l2_normalise(_rescale_vectors(rows["vector"]))
    is_neighbour = vectors @ vectors.T >= threshold - _EPSILON
    centroid = l2_normalise(
        vectors[is_neighbour[is_neighbour.sum(axis=1).argmax()]].sum(
            axis=0, keepdims=True
        )
    )
    return pa.table({"list": rows["list"][:1], "centre": centroid.tolist()})


def _filter_near_centroid(threshold: float, rows: pa.Table) -> pa.Table:
    cosines = l2_normalise(_rescale_vectors(rows["vector"])) @ rows["centre"][0].as_py()
    members = rows.filter(cosines >= math.sqrt((1 + threshold) / 2) + _EPSILON)
    return members.select(["node", "copies", "list"]).rename_columns({"list": "crowd"})


def _build_tiles(postings: DataFrame, block_rows: int) -> DataFrame:
    """Assign each inverted list's nodes to tiles, using its largest dense cluster as the core."""
    cluster_sort_key = when(col("crowd").isNotNull(), struct("count", "crowd"))
    list_stats = (
        postings.groupBy("list", "crowd")
        .count()
        .groupBy("list")
        .agg(F.sum("count").alias("size"), F.max(cluster_sort_key).alias("core"))
    )
    is_core = coalesce(col("crowd") == col("core.crowd"), lit(False))
    core_size = zeroifnull("core.count")
    return replicate_to_tiles(
        salted_lookup_join(postings, list_stats, "list", "left").withColumn(
            "is_core", is_core
        ),
        xxhash64("list", "node"),
        ceil(core_size / block_rows),
        ceil((col("size") - core_size) / block_rows),
    ).select("listed_under", "tile", "block", "node")


def _choose_index_keys(indexed_df: DataFrame, block_rows: int) -> list[tuple[int, ...]]:
    """Choose whether to index vectors by single leading pivots or by pairs of them.

    Candidates share at least two leading pivots, so both options give the same candidates. Pair
    keys create more postings per vector but much shorter lists, and are used when they replicate
    fewer vectors than tiling the single-pivot lists would.
    """
    single_keys, pair_keys = (
        list(combinations(range(LEADING), n)) for n in (1, MIN_SHARED_LEADING)
    )
    list_sizes = _build_postings(indexed_df, single_keys).groupBy("list").count()
    (mean_size,) = list_sizes.agg(zeroifnull(avg("count"))).first()
    return (
        single_keys
        if len(single_keys) * mean_size / block_rows <= len(pair_keys)
        else pair_keys
    )


def _build_postings(
    nodes: DataFrame, keys: list[tuple[int, ...]], *extra_cols: str
) -> DataFrame:
    """Build the inverted lists: one row per node and key (`listed_under`), with its `list` id."""
    index_keys = array(*(array(*(col("leading")[i] for i in key)) for key in keys))
    return (
        nodes.withColumn("leading", sort_array(F.slice("pivots", 1, LEADING)))
        .select(
            "node", *extra_cols, "dimension", explode(index_keys).alias("listed_under")
        )
        .withColumn("list", xxhash64("dimension", "listed_under"))
    )


def _verify_tile(threshold: float, rows: pa.Table) -> pa.Table:
    nodes, copies, blocks = (
        rows[name].to_numpy() for name in ("node", "copies", "block")
    )
    left_block, right_block = rows["tile"][0].as_py()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    link_counts, labels = np.zeros_like(copies), nodes
    if len(left) and len(right):
        pivots = _to_matrix(rows["pivots"])
        vectors = _rescale_vectors(rows["vector"])
        is_link = compute_candidate_mask(
            pivots[left], pivots[right], rows["listed_under"][0].as_py()
        )
        if left_block == right_block:
            is_link = np.triu(is_link, 1)
        cluster_ids = pc.coalesce(rows["crowd"], rows["node"]).to_numpy()
        is_link &= cluster_ids[left, None] != cluster_ids[right]
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_link &= cosines >= threshold
        link_counts[left] += is_link @ copies[right]
        link_counts[right] += copies[left] @ is_link
        src, dst = np.nonzero(is_link)
        labels = _find_connected_components(nodes, left[src], right[dst])
    return pa.table({"node": nodes, "links": link_counts, "linked_to": labels}).filter(
        link_counts > 0
    )


def _find_connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    labels = nodes.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two.

    This preserves cosine similarity and prevents overflow when squaring.
    """
    matrix = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
