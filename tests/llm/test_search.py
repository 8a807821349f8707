"""Test sharded search with WAND pruning against exhaustive BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pytest import approx, mark

from funnelwright.llm import wand
from funnelwright.llm.batches import sizes_to_bounds
from funnelwright.llm.search import build_index, search
from funnelwright.llm.wand import SCORE_UNIT, Bm25, Shard, TermCounts, build_shard
from tests.llm.corpora import documents, with_conflicting_columns


def term_counts(text: str | None) -> Counter:
    words = re.findall(r"[^\W_]+", text or "")
    return Counter("".join(letter.lower()[0] for letter in word) for word in words)


def expected_hits(texts: list, queries: list, k: int) -> list[tuple]:
    docs = list(map(term_counts, texts))
    doc_freqs = Counter(term for doc in docs for term in doc)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(doc.total() for doc in docs) / len(docs)

    def score(query: Counter, doc: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / mean_length)
        matched = query.keys() & doc.keys()
        return math.fsum(
            idf[term] * doc[term] * 2.2 / (doc[term] + length_norm) for term in matched
        )

    hits = []
    for query_id, query in enumerate(map(term_counts, queries)):
        top_k = sorted((-score(query, doc), doc_id) for doc_id, doc in enumerate(docs))[
            :k
        ]
        hits += [
            (query_id, rank, n, approx(-s)) for rank, (s, n) in enumerate(top_k, 1) if s
        ]
    return hits


def generate_skewed_texts(rng: random.Random, count: int) -> list[str]:
    terms = [f"w{rank}" for rank in range(1, 500)]
    weights = [1 / rank for rank in range(1, 500)]
    return [
        " ".join(rng.choices(terms, weights, k=rng.randint(1, 60)))
        for _ in range(count)
    ]


def make_queries_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "query_id")


def make_shard_and_queries(
    texts: list, queries: list
) -> tuple[Shard, np.ndarray, np.ndarray]:
    arrays = build_shard(np.arange(len(texts)), [TermCounts(pa.array(texts))])
    query_counts = TermCounts(pa.array(queries))
    query_terms, term_indices = np.unique(query_counts.term, return_inverse=True)
    posting_counts = dict(zip(arrays["terms"], arrays["list_sizes"]))
    doc_freqs = np.array([posting_counts.get(term, 0) for term in query_terms])
    idf = np.log1p((len(texts) + 0.5 - doc_freqs) / (doc_freqs + 0.5))
    shard = Shard(arrays, query_terms, idf, Bm25(arrays["lengths"].mean(), 1.2, 0.75))
    return (
        shard,
        term_indices,
        sizes_to_bounds(np.bincount(query_counts.text, minlength=len(queries))),
    )


def to_ranked_hits(
    query_ids: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
) -> list[tuple]:
    ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) + 1
    return list(
        zip(query_ids.tolist(), ranks.tolist(), doc_ids.tolist(), scores.tolist())
    )


def test_top_k_with_ties_is_exact_across_shards_waves_and_blocks(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    texts = generate_skewed_texts(rng, 800)
    texts, queries = texts + texts[:1] * 400, texts[:30] + [
        "w1",
        "w400 unheard",
        "unheard",
    ]
    rng.shuffle(texts)
    build_index(documents(spark, texts).repartition(12), tmp_path)
    actual = search(make_queries_df(spark, queries), tmp_path, k=5, block_terms=400)
    assert sorted(actual.collect()) == expected_hits(texts, queries, 5)


def test_pruning_skips_most_documents():
    texts = generate_skewed_texts(random.Random(1), 4000)
    arrays = build_shard(np.arange(4000), [TermCounts(pa.array(texts))])
    idf = np.log1p((4000.5 - arrays["list_sizes"]) / (arrays["list_sizes"] + 0.5))
    shard = Shard(
        arrays, arrays["terms"], idf, Bm25(arrays["lengths"].mean(), 1.2, 0.75)
    )
    query = np.flatnonzero(
        np.isin(arrays["terms"], TermCounts(pa.array(["w1 w2 w9 w90"])).term)
    )
    assert len(shard.search(query, 10, SCORE_UNIT)[0]) == 10
    assert shard.scored_docs < 200


def test_grouped_queries_share_posting_list_scans():
    texts = generate_skewed_texts(random.Random(2), 600)
    shard, term_indices, bounds = make_shard_and_queries(texts, texts[:200])
    hits = shard.search_group(term_indices, bounds, 5, np.full(200, SCORE_UNIT))
    assert to_ranked_hits(*hits) == expected_hits(texts, texts[:200], 5)
    grouped_postings, shard.walked_postings = shard.walked_postings, 0
    for query in np.split(term_indices, bounds[1:-1]):
        shard.search(query, 5, SCORE_UNIT)
    assert grouped_postings < shard.walked_postings / 2


@mark.parametrize("long_cells", [0, 3000, 10**6])
def test_score_threshold_is_inclusive_under_any_memory_limit(monkeypatch, long_cells):
    monkeypatch.setattr(wand, "LONG_CELLS", long_cells)
    monkeypatch.setattr(wand, "BATCH_CELLS", 5000)
    texts = generate_skewed_texts(random.Random(3), 400)
    texts, queries = texts + texts[:2] * 50, [
        *texts[:60],
        " ".join(texts),
        "unheard",
        None,
    ]
    shard, term_indices, bounds = make_shard_and_queries(texts, queries)
    thresholds = np.full(len(queries), SCORE_UNIT)
    hits = to_ranked_hits(*shard.search_group(term_indices, bounds, 5, thresholds))
    assert hits == expected_hits(texts, queries, 5)
    for query_id, _, _, score in hits:
        thresholds[query_id] = score
    assert (
        to_ranked_hits(*shard.search_group(term_indices, bounds, 5, thresholds)) == hits
    )
    above_threshold = [hit for hit in hits if hit[3] > thresholds[hit[0]]]
    assert (
        to_ranked_hits(
            *shard.search_group(term_indices, bounds, 5, thresholds + SCORE_UNIT)
        )
        == above_threshold
    )


def test_preserves_order_of_scores_too_close_for_float32():
    arrays = build_shard(
        np.arange(40), [TermCounts(pa.array([f"w{n}" for n in range(40)]))]
    )
    shard = Shard(
        arrays, arrays["terms"], 9 + np.arange(40) * SCORE_UNIT, Bm25(1, 1.2, 0.75)
    )
    assert shard.search(np.arange(40), 3, SCORE_UNIT)[0].tolist() == [39, 38, 37]


def test_shard_with_document_count_above_uint16_max():
    texts = ["a"] * (2**16 - 1) + ["b"]
    shard, term_indices, _ = make_shard_and_queries(texts, ["a b"])
    assert shard.search(term_indices, 3, SCORE_UNIT)[0].tolist() == [2**16 - 1, 0, 1]


def test_queries_are_partitioned_into_bounded_groups_by_shared_terms():
    count = 3 * wand.GROUP_QUERIES
    term_indices = (np.arange(count)[:, None] % 2 * 5 + np.arange(5)).ravel()
    groups = list(wand.group_similar_queries(term_indices, np.arange(count + 1) * 5))
    assert sorted(np.concatenate(groups)) == list(range(count))
    assert all(
        len(group) <= wand.GROUP_QUERIES and len(set(group % 2)) == 1
        for group in groups
    )


def test_queries_requiring_multiple_index_passes(spark, tmp_path):
    texts = generate_skewed_texts(random.Random(4), 300)
    build_index(documents(spark, texts).repartition(10), tmp_path)
    actual = search(make_queries_df(spark, texts[:40]), tmp_path, k=3, block_terms=150)
    assert sorted(actual.collect()) == expected_hits(texts, texts[:40], 3)


def test_partial_last_block():
    arrays = build_shard(np.arange(3), [TermCounts(pa.array(["a", "a b", "a b c"]))])
    shard = Shard(arrays, arrays["terms"], np.ones(3), Bm25(2, 1.2, 0.75))
    assert shard.search(np.arange(3), 10, SCORE_UNIT)[0].tolist() == [2, 1, 0]


def test_edge_case_texts_as_documents_and_queries(spark, odd_texts, tmp_path):
    texts = [*odd_texts, *odd_texts[:5]]
    docs = with_conflicting_columns(documents(spark, texts), "term", "score", "part")
    build_index(docs.orderBy("doc_id").coalesce(1), tmp_path, shard_postings=10)
    actual = search(docs.withColumnRenamed("doc_id", "query_id"), tmp_path, k=3)
    assert sorted(actual.collect()) == expected_hits(texts, texts, 3)


def test_null_and_duplicate_ids(spark, tmp_path):
    build_index(documents(spark, ["a", "a", "a", "b"], [None, 1, 1, 2]), tmp_path)
    actual = search(make_queries_df(spark, ["a", "b", "a"], [7, 7, None]), tmp_path)
    assert [row[:3] for row in sorted(actual.collect())] == [
        (7, 1, 2),
        (7, 2, 1),
        (7, 3, 1),
    ]


def test_returns_no_hits_without_documents_terms_or_queries(spark, tmp_path):
    for name, texts, queries in [
        ("a", [], ["x"]),
        ("b", [None], ["x"]),
        ("c", ["x"], []),
    ]:
        build_index(documents(spark, texts), tmp_path / name)
        assert search(make_queries_df(spark, queries), tmp_path / name).collect() == []
