"""A single inverted index shard with exact top-k BM25 search using block-max WAND.

Block-max WAND scores a document only if the sum of its block-max scores reaches the current k-th
best score (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Here,
blocks are document index ranges shared by all posting lists, so one vectorised operation performs
every cursor's shallow move and finds all pivots. Long posting lists are read only at the pivots.

Queries with many terms in common are batched. A shared posting list is read once per batch with a
matrix multiplication, which is much cheaper than scanning it once per query. Approximate float32
scores, with a margin for rounding error, select the candidates, which are then rescored exactly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelwright.llm.batches import sizes_to_bounds, get_segment_ids, sum_segments
from funnelwright.llm.words import terms

BLOCK_DOCS = 8

# A posting list is long if it covers at least this fraction of the shard's documents. In shorter
# lists few postings share a block, so each posting's score serves as its own block maximum.
LONG_LIST_SHARE = 1 / 8

# In a query group, a posting list is counted once per query containing its term, and each extra
# query raises the long-list threshold by this much: roughly the cost of one cell of the matrix
# product relative to scanning one posting.
SHARE_PER_QUERY = 1 / 400

# Per-task memory limits: queries in a group that shares long lists, array cells for those lists,
# and array cells per query batch. Long lists that do not fit are scanned like short lists.
GROUP_QUERIES = 4096
LONG_CELLS = 6_000_000
BATCH_CELLS = 2_000_000

_CHUNK_POSTINGS = 8
_SCORING_CHUNKS = 2048

# Size limits for the query-by-frequent-term matrix used to group queries.
_GROUPING_CELLS, _GROUPING_TERMS = 4_000_000, 256

# Term scores are quantised to multiples of this so that their sums are exact in any order. Upper
# bounds then need no tolerance, and identical texts get the same score in every shard.
SCORE_UNIT = 2.0**-30


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, including the corpus-wide mean document length in terms."""

    mean_length: float
    k1: float
    b: float

    def scores(
        self, idf: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's quantised contribution to a document's BM25 score."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        raw_scores = idf * frequencies * (self.k1 + 1) / (frequencies + length_norm)
        return np.maximum(np.rint(raw_scores / SCORE_UNIT), 1) * SCORE_UNIT


class TermCounts:
    """Term frequencies for a batch of texts, with one row per (text, term) pair."""

    def __init__(self, texts: pa.Array):
        tokens = terms(texts)
        hashes, term_ids = tokens.vocabulary()
        keys, counts = np.unique(
            get_segment_ids(tokens.bounds) << 32 | term_ids, return_counts=True
        )
        self.lengths = np.diff(tokens.bounds)
        self.text = (keys >> 32).astype(np.int32)
        self.term = hashes.view(np.int64)[keys & 2**32 - 1]
        self.frequency = counts.astype(np.int32)


def build_shard(
    doc_ids: np.ndarray, batches: Sequence[TermCounts]
) -> dict[str, np.ndarray]:
    """Build a shard's arrays: its documents, terms and concatenated posting lists.

    Documents are ordered by their most frequent term, then by length. This puts texts of the same
    language and similar length in the same block, which keeps the block-max bounds tight.
    """
    offsets = sizes_to_bounds([len(batch.lengths) for batch in batches]).astype(
        np.int32
    )
    doc = np.concatenate(
        [batch.text + offset for batch, offset in zip(batches, offsets)]
    )
    term, frequency, lengths = (
        np.concatenate([getattr(batch, name) for batch in batches])
        for name in ("term", "frequency", "lengths")
    )
    top_term = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(top_term, doc, frequency.astype(np.int64) << 32 | term & 2**32 - 1)
    doc_order = np.lexsort((lengths, top_term & 2**32 - 1))

    encoded = pa.array(term).dictionary_encode()
    list_ids = encoded.indices.to_numpy()
    doc = np.argsort(doc_order).astype(np.int32)[doc]
    posting_order = np.argsort(list_ids.astype(np.int64) << 32 | doc)
    return {
        "doc_ids": doc_ids[doc_order],
        "lengths": lengths[doc_order],
        "terms": encoded.dictionary.to_numpy(),
        "list_sizes": np.bincount(list_ids),
        "postings": doc[posting_order],
        "frequencies": frequency[posting_order],
    }


def group_similar_queries(
    term_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield query indices in groups with similar terms, such as queries in the same language.

    Query i has the terms term_ids[bounds[i]:bounds[i + 1]]. Each group is split along the first
    principal component of its query-by-frequent-term matrix until it is small enough. Grouping
    affects only performance, never results.
    """
    sizes = np.diff(bounds)
    term_counts = np.zeros(term_ids.max() + 1, np.int64)
    np.add.at(term_counts, term_ids, 1)
    top_terms = np.argsort(-term_counts)[
        : np.clip(_GROUPING_CELLS // len(sizes), 1, _GROUPING_TERMS)
    ]
    columns = _build_index_map(top_terms, len(term_counts))
    positions = np.flatnonzero((columns >= 0)[term_ids])
    has_term = np.zeros((len(sizes), len(top_terms)), bool)
    has_term[
        np.searchsorted(bounds, positions, "right") - 1, columns[term_ids[positions]]
    ] = True

    max_group_size = np.clip(len(sizes) // 6, GROUP_QUERIES // 8, GROUP_QUERIES)
    groups = [np.argsort(sizes, kind="stable")]
    while groups:
        group = groups.pop()
        if len(group) <= max_group_size:
            yield group
            continue
        # L2-normalise the rows so the split depends on the terms rather than on query length.
        rows = has_term[group].astype(np.float32)
        rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
        rows -= rows.mean(axis=0)
        split_mask = rows @ np.linalg.eigh(rows.T @ rows)[1][:, -1] > 0
        if min(split_mask.sum(), (~split_mask).sum()) <= max_group_size // 16:
            split_mask = np.arange(len(group)) < len(group) // 2
        groups += [group[split_mask], group[~split_mask]]


def _build_index_map(selected: np.ndarray, size: int) -> np.ndarray:
    """Map each integer below `size` to its index in `selected`, or -1 if it is absent."""
    index_map = np.full(size, -1, np.int32)
    index_map[selected] = np.arange(len(selected))
    return index_map


class _PostingLists:
    """Scored posting lists in fixed-size chunks, far faster to gather than variable-length slices.

    Each list's last chunk is padded with the sentinel document index `n_docs` and a score of 0.
    """

    def __init__(
        self,
        arrays: dict[str, np.ndarray],
        query_terms: np.ndarray,
        idf: np.ndarray,
        bm25: Bm25,
    ):
        n_docs = len(arrays["doc_ids"])
        n_terms = len(arrays["terms"])
        # Terms missing from the shard map to an empty posting list appended at the end.
        list_ids = (
            pc.index_in(query_terms, pa.array(arrays["terms"]))
            .fill_null(n_terms)
            .to_numpy()
        )
        self.sizes = np.append(arrays["list_sizes"], 0).astype(np.int32)[list_ids]
        self._firsts = sizes_to_bounds(-(-self.sizes // _CHUNK_POSTINGS))
        shape = (self._firsts[-1], _CHUNK_POSTINGS)
        self.docs = np.empty(shape, np.min_scalar_type(n_docs))
        self.exact = np.empty(shape)

        starts = sizes_to_bounds(arrays["list_sizes"])[list_ids]
        chunk_terms = get_segment_ids(self._firsts)
        for first_chunk in range(0, len(chunk_terms), _SCORING_CHUNKS):
            batch = slice(first_chunk, first_chunk + _SCORING_CHUNKS)
            term = chunk_terms[batch, None]
            chunk = (
                np.arange(first_chunk, first_chunk + len(term))[:, None]
                - self._firsts[term]
            )
            offsets = chunk * _CHUNK_POSTINGS + np.arange(_CHUNK_POSTINGS)
            is_valid = offsets < self.sizes[term]
            positions = offsets + starts[term]
            docs = arrays["postings"].take(positions, mode="clip")
            frequencies = arrays["frequencies"].take(positions, mode="clip")
            scores = bm25.scores(idf[term], frequencies, arrays["lengths"].take(docs))
            self.docs[batch], self.exact[batch] = (
                np.where(is_valid, docs, n_docs),
                scores * is_valid,
            )
        self._rough = self.exact.astype(np.float32)
        self.width = n_docs + 1

    def chunks(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated chunk indices for these terms, and each term's bounds in them."""
        starts = self._firsts.take(term_ids)
        sizes = self._firsts[1:].take(term_ids) - starts
        bounds = sizes_to_bounds(sizes)
        return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds

    def rough_leads(
        self, query_chunks: Sequence[np.ndarray], cutoffs: np.ndarray
    ) -> np.ndarray:
        """Return each document's approximate score over each query's chunks, minus its cutoff."""
        margins = np.empty((len(query_chunks), self.width), np.float32)
        for row, cutoff, chunks in zip(margins, cutoffs.tolist(), query_chunks):
            row.fill(-cutoff)
            np.add.at(
                row,
                self.docs.take(chunks, 0).ravel(),
                self._rough.take(chunks, 0).ravel(),
            )
        return margins

    def exact_sums(self, chunks: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Sum the exact scores in `chunks` for each of `docs`, which must be sorted ascending."""
        is_requested = np.zeros(self.width, bool)
        is_requested[docs] = True
        chunk_docs = self.docs.take(chunks, 0).ravel()
        positions = is_requested.take(chunk_docs).nonzero()[0]
        scores = self.exact[
            chunks[positions // _CHUNK_POSTINGS], positions % _CHUNK_POSTINGS
        ]
        return np.bincount(docs.searchsorted(chunk_docs[positions]), scores, len(docs))


class _DensePostingLists:
    """Selected posting lists as a dense document-by-term score matrix, with block maxima."""

    def __init__(self, postings: _PostingLists, term_ids: np.ndarray):
        chunks, bounds = postings.chunks(term_ids)
        n_blocks = -(-postings.width // BLOCK_DOCS)
        n_lists = len(term_ids)
        indices = (
            postings.docs.take(chunks, 0).astype(np.int64) * n_lists
            + get_segment_ids(bounds)[:, None]
        )
        self.exact = np.zeros((n_blocks * BLOCK_DOCS, n_lists))
        self.rough = np.zeros(self.exact.shape, np.float32)
        self.exact.ravel()[indices] = self.rough.ravel()[indices] = postings.exact.take(
            chunks, 0
        )
        self._block_maxima = self.rough.reshape(n_blocks, BLOCK_DOCS, n_lists).max(
            axis=1
        )
        self._totals = self.rough[: postings.width] @ np.ones(n_lists, np.float32)

    def bounds(self, term_mask: np.ndarray) -> np.ndarray:
        """Bound each document's score by its block-max sum over `term_mask` and its row total."""
        block_bounds = np.repeat(self._block_maxima @ term_mask, BLOCK_DOCS)
        return np.minimum(block_bounds[: len(self._totals)], self._totals)


class Shard:
    """A shard's posting lists for a set of query terms, scored with corpus-wide statistics."""

    def __init__(
        self,
        arrays: dict[str, np.ndarray],
        query_terms: np.ndarray,
        idf: np.ndarray,
        bm25: Bm25,
    ):
        self._doc_ids = arrays["doc_ids"]
        self._lists = _PostingLists(arrays, query_terms, idf, bm25)
        self.scored_docs = self.walked_postings = 0

    def search(
        self, query: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k documents scoring at least `threshold`.

        `query` holds distinct indices into `query_terms`. Results are sorted by descending score,
        with ties broken by ascending id.
        """
        return self.search_group(
            query, sizes_to_bounds([len(query)]), k, np.array([threshold])
        )[1:]

    def search_group(
        self, term_ids: np.ndarray, bounds: np.ndarray, k: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run `search` for many queries and return each hit's query index, document id and score.

        Query i has the terms term_ids[bounds[i]:bounds[i + 1]].
        """
        long_terms = self._long_lists(term_ids, len(thresholds))
        long = _DensePostingLists(self._lists, long_terms)
        # A single lookup gives either a short list's size or a long list's negative column index.
        list_codes = self._lists.sizes.copy()
        list_codes[long_terms] = np.arange(-len(long_terms), 0)
        list_codes = list_codes.take(term_ids)
        n_postings = sum_segments(np.maximum(list_codes, 0), bounds)
        n_short = sum_segments(list_codes > 0, bounds)
        self.walked_postings += int(n_postings.sum())
        n_cells = (
            self._lists.width
            + len(long_terms)
            + n_short
            + n_postings // _CHUNK_POSTINGS
        )
        batch_starts = np.unique(
            sizes_to_bounds(n_cells)[:-1] // BATCH_CELLS, return_index=True
        )[1]

        hits = []
        for first, end in pairwise([*batch_starts, len(n_cells)]):
            batch = slice(bounds[first], bounds[end])
            positions = np.flatnonzero(list_codes[batch] < 0)
            term_mask = np.zeros((end - first, len(long_terms)), np.float32)
            term_mask[
                get_segment_ids(bounds[first : end + 1])[positions],
                list_codes[batch][positions],
            ] = 1
            chunks, list_bounds = self._lists.chunks(
                term_ids[batch].compress(list_codes[batch] > 0)
            )
            spans = pairwise(list_bounds[sizes_to_bounds(n_short[first:end])].tolist())
            query_chunks = [chunks[start:stop] for start, stop in spans]
            queries, ids, scores = self._search_batch(
                query_chunks, term_mask, long, k, thresholds[first:end]
            )
            hits.append((first + queries, ids, scores))
        return tuple(map(np.concatenate, zip(*hits)))

    def _long_lists(self, term_ids: np.ndarray, n_queries: int) -> np.ndarray:
        n_docs = len(self._doc_ids)
        sizes = self._lists.sizes
        scan_costs = np.bincount(term_ids, minlength=len(sizes)) * sizes
        min_share = LONG_LIST_SHARE + SHARE_PER_QUERY * (n_queries - 1)
        long_terms = np.flatnonzero(scan_costs >= min_share * n_docs)
        return long_terms[
            np.argsort(-scan_costs[long_terms])[: LONG_CELLS // (n_docs + BLOCK_DOCS)]
        ]

    def _search_batch(
        self,
        query_chunks: Sequence[np.ndarray],
        term_mask: np.ndarray,
        long: _DensePostingLists,
        k: int,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top k hits for each query in a batch.

        Query i uses the short-list chunks in query_chunks[i] and the long lists in term_mask[i].
        """
        # The relative rounding error of a float32 sum is less than half this tolerance, so no hit
        # is pruned by mistake, even when two approximate scores are compared.
        max_additions = max(map(len, query_chunks)) + term_mask.shape[1] + 4
        safety_factor = max(0, 1 - 2 * max_additions * float(np.finfo(np.float32).eps))
        cutoffs = thresholds * safety_factor
        min_margins = np.zeros(len(query_chunks))
        short_margins = self._lists.rough_leads(query_chunks, cutoffs)
        upper_bounds = short_margins.max(axis=0) + long.bounds(term_mask.max(axis=0))
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

        # Score the pivots with the highest upper bounds first to raise pruning thresholds early.
        pivots = np.flatnonzero(upper_bounds[: len(self._doc_ids)] >= 0)
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        step = 4 * k * len(query_chunks)
        while len(pivots):
            pivot_batch = np.sort(pivots[:step])
            pivots = pivots[step:]
            step = 4 * step
            self.scored_docs += len(pivot_batch) * len(query_chunks)
            margins = term_mask @ long.rough.take(pivot_batch, 0).T
            margins += short_margins.take(pivot_batch, 1)
            rows = np.flatnonzero(margins.max(axis=1) >= min_margins)
            over_k = rows[
                np.count_nonzero(margins[rows] >= min_margins[rows, None], axis=1) > k
            ]
            if len(over_k):
                kth_score = (
                    np.partition(margins[over_k], -k, axis=1)[:, -k] + cutoffs[over_k]
                )
                min_margins[over_k] = np.maximum(
                    min_margins[over_k], kth_score * safety_factor - cutoffs[over_k]
                )
            pivots = pivots[upper_bounds[pivots] >= min_margins.min()]

            is_candidate = margins[rows] >= min_margins[rows, None]
            doc_mask = is_candidate.any(axis=0)
            docs = pivot_batch[doc_mask]
            is_candidate = is_candidate.compress(doc_mask, axis=1)
            exact_scores = term_mask[rows].astype(float) @ long.exact.take(docs, 0).T
            for row, scores, candidates in zip(
                rows.tolist(), exact_scores, map(np.flatnonzero, is_candidate)
            ):
                scores[candidates] += self._lists.exact_sums(
                    query_chunks[row], docs[candidates]
                )
            row, doc = np.nonzero(
                is_candidate & (exact_scores >= thresholds[rows, None])
            )
            hits.append((rows[row], self._doc_ids[docs[doc]], exact_scores[row, doc]))

        queries, ids, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((ids, -scores, queries))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
        ]
        return queries[top_k], ids[top_k], scores[top_k]
