"""Exact top-k BM25 search over a sharded inverted index.

Each shard holds consecutive documents from one input partition, so indexing shuffles no text.
Document frequencies and mean document length are computed over the whole corpus, so scores are
comparable across shards and merging their top-k lists is exact.

Queries are broadcast in blocks of bounded size, a few blocks per index scan, and queries with
similar terms are searched together. Shards are searched in waves of increasing size, each using the
k-th best scores so far as pruning thresholds. This skips more work in later shards, and the number
of hits to merge grows only logarithmically with the number of shards.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    xxhash64,
)

from funnelwright.llm.batches import (
    Batches,
    sizes_to_bounds,
    flatten_binary,
    map_batches,
    pack_binary,
    slices,
)
from funnelwright.llm.stages import stored, write_table
from funnelwright.llm.wand import (
    SCORE_UNIT,
    Bm25,
    Shard,
    TermCounts,
    group_similar_queries,
    build_shard,
)
from funnelwright.operators.skew import salted_lookup_join

# Flush threshold for a shard (postings plus documents) and approximate term limit for a query
# block. Both bound task memory, and BLOCK_TERMS also bounds the broadcast size.
SHARD_POSTINGS = 2_000_000
BLOCK_TERMS = 2_000_000

# Loading and scoring a shard costs about as much as searching one block, so amortise it over several.
_BLOCKS_PER_PASS = 4
_WAVE_GROWTH = 8
_HITS_SCHEMA = "query_id long, doc_id long, score double"
_TERMS_SCHEMA = "term long, documents long"
_SHARDS_SCHEMA = (
    "part int, doc_ids array<long>, lengths array<long>, terms array<long>, "
    "list_sizes array<long>, postings binary, frequencies binary"
)
_PACKED_COLUMNS = ("postings", "frequencies")


class _QueryBlock(NamedTuple):
    """A block of queries encoded against a shared vocabulary.

    Query i has id ids[i], and places[bounds[i]:bounds[i + 1]] holds its indices into `terms`.
    Each entry in `groups` holds the indices of queries that are searched together.
    """

    ids: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    groups: tuple[np.ndarray, ...] = ()


def build_index(
    docs: DataFrame, path: str, shard_postings: int = SHARD_POSTINGS
) -> None:
    """Index each document's full `text` at a new `path`. Terms are lowercased alphanumeric tokens.

    Rows with a null `doc_id` are dropped, and rows with duplicate ids are indexed separately. Null
    or empty text adds to the document count but never matches. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset=["doc_id"])
    shard_rows = map_batches(
        texts, partial(_build_shards, shard_postings), _SHARDS_SCHEMA
    )
    # Write one file per shard so that Spark's reader holds only one shard in memory at a time.
    shards = write_table(shard_rows, f"{path}/shards", maxRecordsPerFile=1)
    posting_counts = shards.select(inline(arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    write_table(
        posting_counts.groupBy("term").agg(F.sum("size").alias("documents")),
        f"{path}/terms",
    )


def search(
    queries: DataFrame,
    path: str,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the 1-based `rank`, `doc_id` and `score` of the top k documents for each `query_id`.

    Each distinct term in the query's full `text` counts once, with IDF
    ln(1 + (N - n + 0.5) / (n + 0.5)). Ties are broken by lowest id. A hit must share a term with
    the query, so null or empty queries return no rows. Queries with a null id are dropped. Rows
    with the same id form one query with the union of their terms. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    doc_lengths = shards.select("part", explode("lengths").alias("length"))
    corpus_stats = doc_lengths.agg(count("*"), avg("length"), F.max("part"))
    n_docs, mean_length, max_partition_id = corpus_stats.first()
    idf = log1p((n_docs - col("documents") + 0.5) / (col("documents") + 0.5))
    idf_lookup = (
        spark.read.schema(_TERMS_SCHEMA)
        .parquet(f"{path}/terms")
        .select("term", idf.alias("idf"))
    )
    query_terms = stored(
        salted_lookup_join(
            stored(_extract_query_terms(queries), "queries"), idf_lookup, "term"
        ),
        "queries",
    )

    results = [_create_empty_hits(spark)]
    blocks = _iter_query_blocks(query_terms, block_terms)
    for block in blocks:
        broadcast_block = spark.sparkContext.broadcast(
            _merge_query_blocks(block, *islice(blocks, _BLOCKS_PER_PASS - 1))
        )
        results.append(
            _search_in_waves(
                shards, max_partition_id, broadcast_block, Bm25(mean_length, k1, b), k
            )
        )
        broadcast_block.destroy()
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "rank", "doc_id", "score"
    )


def _build_shards(shard_postings: int, batches: Batches) -> Batches:
    ids, term_counts = [], []

    def flush_shard() -> pa.RecordBatch:
        row = {"part": pa.array([TaskContext.get().partitionId()], pa.int32())}
        for name, values in build_shard(np.concatenate(ids), term_counts).items():
            as_list = partial(pa.ListArray.from_arrays, [0, len(values)])
            row[name] = (
                pa.array([values.tobytes()])
                if name in _PACKED_COLUMNS
                else as_list(values)
            )
        ids.clear()
        term_counts.clear()
        return pa.record_batch(row)

    for batch in slices(batches, "text"):
        ids.append(batch["doc_id"].to_numpy().copy())
        term_counts.append(TermCounts(batch["text"]))
        if (
            sum(len(counts.term) + len(counts.lengths) for counts in term_counts)
            >= shard_postings
        ):
            yield flush_shard()
    if term_counts:
        yield flush_shard()


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            counts = TermCounts(batch["text"])
            ids = batch["query_id"].take(counts.text)
            yield pa.record_batch({"query_id": ids, "term": counts.term})

    texts = queries.select(col("query_id").cast("long"), "text").dropna(
        subset=["query_id"]
    )
    return map_batches(texts, tokenize, "query_id long, term long").distinct()


def _iter_query_blocks(
    query_terms: DataFrame, block_terms: int
) -> Iterator[_QueryBlock]:
    """Yield query blocks of at most `block_terms` terms, not counting each block's longest query."""
    query_sizes = query_terms.groupBy("query_id").count()
    n_blocks = math.ceil(query_terms.count() / block_terms)
    while n_blocks:
        block_expr = pmod(xxhash64("query_id"), lit(n_blocks))
        block_sizes = query_sizes.groupBy(block_expr).agg(
            (F.sum("count") - F.max("count")).alias("load")
        )
        if block_sizes.filter(col("load") > block_terms).isEmpty():
            break
        n_blocks += 1 + n_blocks // 4
    for block_id in range(n_blocks):
        rows = query_terms.filter(block_expr == block_id).toArrow().sort_by("query_id")
        ids, lengths = np.unique(rows["query_id"].to_numpy(), return_counts=True)
        terms, first_indices, term_indices = np.unique(
            rows["term"].to_numpy(), True, True
        )
        if len(rows):
            idf = rows["idf"].to_numpy()[first_indices]
            yield _QueryBlock(
                ids, sizes_to_bounds(lengths), term_indices.astype(np.int32), terms, idf
            )


def _merge_query_blocks(*blocks: _QueryBlock) -> _QueryBlock:
    """Merge the blocks into one with a shared vocabulary, and group similar queries."""
    terms, first_indices = np.unique(
        np.concatenate([block.terms for block in blocks]), True
    )
    idf = np.concatenate([block.idf for block in blocks])[first_indices]
    ids = np.concatenate([block.ids for block in blocks])
    bounds = sizes_to_bounds(
        np.concatenate([np.diff(block.bounds) for block in blocks])
    )
    term_indices = np.concatenate(
        [
            np.searchsorted(terms, block.terms).astype(np.int32)[block.places]
            for block in blocks
        ]
    )
    return _QueryBlock(
        ids,
        bounds,
        term_indices,
        terms,
        idf,
        tuple(group_similar_queries(term_indices, bounds)),
    )


def _create_empty_hits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(0)


def _search_in_waves(
    shards: DataFrame, max_partition_id: int, block: Broadcast, bm25: Bm25, k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    ids = block.value.ids
    sort_order = np.argsort(block.value.ids)
    top_hits = _create_empty_hits(shards.sparkSession)
    thresholds = np.full(len(ids), SCORE_UNIT)
    start, end = 0, _WAVE_GROWTH
    while start <= max_partition_id:
        # This collects at most one row per query in the block.
        kth_hits = (
            top_hits.filter(col("rank") == k).select("query_id", "score").toArrow()
        )
        thresholds[
            sort_order[np.searchsorted(ids[sort_order], kth_hits["query_id"])]
        ] = kth_hits["score"]
        wave_shards = shards.filter(col("part").between(start, end - 1)).drop("part")
        hits = map_batches(
            wave_shards,
            partial(_search_shards, block, thresholds, bm25, k),
            _HITS_SCHEMA,
        )
        ranked = hits.union(top_hits.drop("rank")).withColumn("rank", rank)
        top_hits = stored(ranked.filter(col("rank") <= k), "hits")
        start, end = end, end * _WAVE_GROWTH
    return top_hits


def _search_shards(
    block: Broadcast, thresholds: np.ndarray, bm25: Bm25, k: int, batches: Batches
) -> Batches:
    queries: _QueryBlock = block.value
    packed_term_indices = pack_binary(queries.places, queries.bounds)
    for batch in batches:
        for row_idx in range(len(batch)):
            shard = Shard(
                _read_shard_arrays(batch, row_idx), queries.terms, queries.idf, bm25
            )
            for group in queries.groups:
                term_indices, bounds = flatten_binary(
                    packed_term_indices.take(group), np.int32
                )
                query_indices, doc_ids, scores = shard.search_group(
                    term_indices, bounds, k, thresholds[group]
                )
                yield pa.record_batch(
                    {
                        "query_id": queries.ids[group[query_indices]],
                        "doc_id": doc_ids,
                        "score": scores,
                    }
                )


def _read_shard_arrays(batch: pa.RecordBatch, row_idx: int) -> dict[str, np.ndarray]:
    list_columns = [name for name in batch.column_names if name not in _PACKED_COLUMNS]
    return {name: batch[name][row_idx].values.to_numpy() for name in list_columns} | {
        name: np.frombuffer(batch[name][row_idx].as_buffer(), np.int32)
        for name in _PACKED_COLUMNS
    }
