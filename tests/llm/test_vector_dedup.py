"""Check embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from funnelwright.llm.pivot_index import LEADING, PivotIndex, compute_candidate_mask
from funnelwright.llm.queries import embedding_dedup, read_table
from funnelwright.llm.vector_dedup import cluster_near_duplicate_vectors
from tests.llm.corpora import with_conflicting_columns
from tests.llm.graphs import reference_component_ids


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(3)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_randomly(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Return randomly rotated unit vectors with the given cosine similarities to the inputs."""
    vectors, noise, cosines = (
        l2_normalise(vectors),
        rng.normal(size=vectors.shape),
        np.c_[cosines],
    )
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def expected_rows(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    cluster_ids = reference_component_ids(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, row.sum() - 1, cluster_ids[i], cluster_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(1000, 64))
    vectors = np.vstack(
        [originals, rotate_randomly(rng, originals, rng.uniform(0.89, 0.91, 1000))]
    )
    rows = sorted(cluster_near_duplicate_vectors(embeddings(spark, vectors)).collect())
    actual = np.array([row.n_links for row in rows])
    expected = np.array([row[1] for row in expected_rows(vectors)])
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 800


@pytest.mark.parametrize("dimension", [2, 8, 64, 384])
def test_index_maintains_recall_across_dimensions_without_duplicate_candidates(
    dimension,
):
    rng = np.random.default_rng(1)
    index = PivotIndex.calibrated(dimension, 10**6, 0.9, 0.98)
    originals = rng.normal(size=(200, dimension))
    pairs = zip(
        index.describe(originals),
        index.describe(rotate_randomly(rng, originals, [0.9])),
    )
    candidate_counts = [
        sum(
            compute_candidate_mask(a[None], b[None], [key]).sum()
            for key in {*a[:LEADING]} & {*b[:LEADING]}
        )
        for a, b in pairs
    ]
    assert max(candidate_counts) == 1 and np.mean(candidate_counts) >= 0.95


def test_dense_clusters_exact_duplicates_and_chains_across_tiles(spark, as_if_large):
    rng = np.random.default_rng(2)
    chain = [rng.normal(size=(1, 32))]
    for _ in range(30):
        chain.append(rotate_randomly(rng, chain[-1], [0.94]))
    dense_cluster = rotate_randomly(
        rng, np.tile(rng.normal(size=32), (90, 1)), [0.99, 0.99, 0.96] * 30
    )
    duplicates = np.repeat(dense_cluster[:2], 30, axis=0)
    singletons = rng.normal(size=(50, 32))
    vectors = rng.permutation(
        np.vstack([*chain, dense_cluster, duplicates, singletons])
    )
    actual_df = cluster_near_duplicate_vectors(
        embeddings(spark, vectors), block_rows=25
    )
    assert sorted(actual_df.collect()) == expected_rows(vectors)


def test_pivot_pair_posting_lists_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 2))
    actual_df = cluster_near_duplicate_vectors(
        embeddings(spark, vectors), recall=1, block_rows=2
    )
    assert sorted(actual_df.collect()) == expected_rows(vectors)


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_cluster_normally(spark):
    invalid = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1]] * 2
    valid = [[1e300, 1e300], [1e-300, 1e-300], [1, 1, 0], [-1, -1], [2], [5]]
    df = with_conflicting_columns(
        embeddings(spark, invalid + valid), "vector", "kept", "node", "label"
    )
    assert [
        row[1:3] for row in sorted(cluster_near_duplicate_vectors(df).collect())
    ] == [
        *((0, i) for i in range(12)),
        *[(1, 12), (1, 12), (0, 14), (0, 15), (1, 16), (1, 16)],
    ]


def test_null_and_duplicate_ids(spark):
    df = embeddings(
        spark, [[1, 0], [1, 0], [0, 1], None, [0, 1], [0, 1]], [None, 1, 2, 2, 2, 3]
    )
    assert sorted(cluster_near_duplicate_vectors(df).collect()) == [
        (1, 0, 1, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]


def test_empty_input(spark):
    assert cluster_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_dedup_matches_brute_force_on_sample_embeddings(spark, sample_exports):
    rows = sorted(read_table(spark, sample_exports, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert sorted(embedding_dedup(spark, sample_exports).collect()) == expected_rows(
        vectors
    )
