"""Test that the metric join finds the same clusters as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, xxhash64

from funnelwright.llm import jaccard
from funnelwright.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from funnelwright.llm.metric_join import join_regions
from funnelwright.llm.set_geometry import (
    SetCollection,
    merge_linked_components,
    assign_voronoi_regions,
)
from tests.llm.corpora import documents, with_conflicting_columns, words
from tests.llm.graphs import reference_component_ids


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def brute_force_similar_pairs(
    sets: list[set], percent: int = 80
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


def expected_rows(texts: list, percent: int = 80) -> list[tuple]:
    sets = list(map(shingles, texts))
    component_ids = reference_component_ids(
        len(sets), brute_force_similar_pairs(sets, percent)
    )
    return list(zip(range(len(sets)), map(len, sets), component_ids))


def generate_near_duplicate_sets(rng: random.Random, count: int) -> list[set]:
    """Generate clusters of sets by copying earlier sets and changing a few elements."""
    sets = [set(rng.sample(range(200), 20)) for _ in range(4)]
    while len(sets) < count:
        parent = sorted(rng.choice(sets))
        subset = rng.sample(parent, max(1, len(parent) - rng.randrange(4)))
        sets.append({*subset, *rng.sample(range(200), rng.randrange(4))})
    return sets


def make_sets(sets: list[set]) -> SetCollection:
    return SetCollection(pa.chunked_array([list(map(sorted, sets))]))


@pytest.fixture(scope="module")
def edited_texts() -> list[str]:
    """Return edit chains, a large near-duplicate cluster and short texts sharing boilerplate."""
    rng = random.Random(1)
    texts = [words(rng, rng.randint(5, 120)) for _ in range(40)]
    for _ in range(250):
        text = list(rng.choice(texts[-60:]))
        i = rng.randrange(len(text))
        text[i : i + rng.randrange(3)] = words(rng, rng.randint(1, 3))
        texts.append(text)
    base_text = words(rng, 100)
    boilerplate = words(rng, 40)
    texts += [base_text[:i] + words(rng, 1) + base_text[i:] for i in range(100)] + [
        base_text
    ] * 100
    texts += [boilerplate + words(rng, rng.randint(3, 12)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.integers(), st.sampled_from([50, 80, 90]))
def test_similar_sets_share_a_region_and_component(seed, percent):
    sets = generate_near_duplicate_sets(random.Random(seed), 150)
    points = make_sets(sets)
    set_ids = np.arange(len(sets))
    edges = brute_force_similar_pairs(sets, percent)
    pivot_similarities = np.array(
        [points.similarities(pivot, set_ids) for pivot in set_ids[::15]]
    )
    regions = assign_voronoi_regions(
        pivot_similarities, pivot_similarities[:, ::15], percent / 100
    ).values()
    assert all(
        any(in_region[a] and in_region[b] for in_region in regions) for a, b in edges
    )
    actual = merge_linked_components(points, set_ids, percent / 100)
    assert actual.tolist() == reference_component_ids(len(sets), edges)


def test_splitting_and_tiling_oversized_region_preserves_components(spark):
    sets = generate_near_duplicate_sets(random.Random(2), 400)
    df = spark.createDataFrame(
        pa.table({"set_id": range(400), "shingles": [*map(list, sets)]})
    )
    constant_columns = {"region": lit(0).cast("long"), "centrality": lit(0.0)}
    members = df.withColumns(constant_columns | {"n_shingles": size("shingles")})
    edges = join_regions(df, members, 0.8, region_sets=20).collect()
    assert reference_component_ids(400, edges) == reference_component_ids(
        400, brute_force_similar_pairs(sets)
    )


@pytest.mark.parametrize(("percent", "region_sets"), [(80, 12), (60, 256)])
def test_clusters_match_brute_force(
    spark, edited_texts, as_if_large, percent, region_sets
):
    actual = cluster_near_duplicates(
        documents(spark, edited_texts), percent / 100, 5, region_sets
    )
    assert sorted(actual.collect()) == expected_rows(edited_texts, percent)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, edited_texts):
    sets = list(map(shingles, edited_texts))
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    members, pairs = find_similar_pairs(documents(spark, edited_texts), region_sets=30)
    assert sorted(members.collect()) == list(enumerate(canonical_ids))
    assert sorted(pairs.collect()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets)
        if (a, b) == (canonical_ids[a], canonical_ids[b])
    ]


def test_templated_pages_below_threshold_are_pruned_before_join(spark, monkeypatch):
    def join_expecting_no_members(sets, members, *options):
        assert members.isEmpty()
        return join_regions(sets, members, *options)

    monkeypatch.setattr(jaccard, "join_regions", join_expecting_no_members)
    rng = random.Random(3)
    template = words(rng, 90)
    texts = [" ".join(template + words(rng, rng.randint(12, 20))) for _ in range(100)]
    assert sorted(
        cluster_near_duplicates(documents(spark, texts)).collect()
    ) == expected_rows(texts)


def test_edge_case_texts_and_similarity_equal_to_threshold(spark, odd_texts):
    texts = [*odd_texts, None, "", "A", "É", "é", odd_texts[-1][5000:]]
    texts += ["a b c d e f g h i", "A\tB\nC\x0bD\x0cE\rF  G H"]
    texts += ["a b c d e f g", "a b c d e f g\xa0h"]
    docs = with_conflicting_columns(
        documents(spark, texts), "version", "digest", "component_id"
    )
    actual = sorted(cluster_near_duplicates(docs).collect())
    assert actual == expected_rows(texts)
    assert [row.doc_id - row.component_id for row in actual[-4:]] == [0, 1, 0, 0]


def test_keeps_one_row_per_cluster_with_duplicate_ids_and_conflicting_columns(spark):
    texts = ["a", "a", "A", "b", None, "c", "d"]
    ids = [2, 2, 3, None, 4, 5, 5]
    docs = with_conflicting_columns(documents(spark, texts, ids), "row", "place")
    lowest_hash_text = docs.filter("doc_id = 5").orderBy(xxhash64("text")).first().text
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[:3] for row in sorted(deduplicated.collect())] == [
        (2, "a", "row"),
        (4, None, "row"),
        (5, lowest_hash_text, "row"),
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
