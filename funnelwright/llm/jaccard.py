"""Near-duplicate document clustering by exact Jaccard similarity of word shingles.

All links (pairs that meet the threshold) come from the Voronoi join in `metric_join`. That join
cannot start from the whole corpus: unrelated texts are all at distance 1 from each other, so no
pivot separates them. Two lossless filters therefore select its initial regions (based on Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). An overlap filter drops texts
that share too few shingles with the rest, and a prefix filter assigns each remaining text to the
pivots of its rarest shingles. Identical sets are deduplicated before the join. Shingles are compared
by 64-bit hashes, and sets by 128-bit hashes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from funnelwright.llm.batches import sizes_to_bounds, with_computed_columns
from funnelwright.llm.columns import pack_columns, unpack_columns
from funnelwright.llm.metric_join import REGION_SETS, join_regions
from funnelwright.llm.stages import stored, stored_briefly
from funnelwright.llm.words import split_on_whitespace
from funnelwright.operators.components import connected_components
from funnelwright.operators.skew import salted_lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Extra fraction of a set included in its sketch, beyond the fraction a matching set may be missing.
_SKETCH_MARGIN = 0.125

# Maximum size, in 64-bit words, of the broadcast Bloom filter of candidate ids.
_MAX_FILTER_WORDS = 1 << 22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EPSILON = 1e-6


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    region_sets: int = REGION_SETS,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the lowest id in its cluster.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    yields a single shingle of all its words. A null or blank text has no shingles and matches
    nothing. Two documents are linked if their similarity is greater than or equal to `threshold`,
    and clusters are the connected components of those links.

    Rows with a null id are dropped. For duplicate ids, the row whose text has the lowest xxhash64
    is used. Other columns are ignored. `region_sets` controls task size and never affects the result.
    """
    catalogue, distinct_sets, links = _similarity_join(
        docs, threshold, shingle_words, region_sets
    )
    roots = connected_components(links, "set_id", "linked_to").withColumnRenamed(
        "node", "set_id"
    )
    clusters = distinct_sets.join(roots, "set_id", "left").select(
        "digest", "root", "set_id"
    )
    return salted_lookup_join(catalogue, clusters, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "set_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    region_sets: int = REGION_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return the `doc_id` to `set_id` mapping and all links (`set_id`, `linked_to`, `similarity`).

    Documents with identical sets share their lowest id as `set_id`, so exact duplicates add no
    pairs. A large group of near duplicates adds quadratically many, whereas
    `cluster_near_duplicates` stays linear. The same input and matching rules apply to both.
    """
    catalogue, distinct_sets, links = _similarity_join(
        docs, threshold, shingle_words, region_sets, every_link=True
    )
    members = salted_lookup_join(
        catalogue, distinct_sets.select("digest", "set_id"), "digest", "left"
    )
    return members.select("doc_id", coalesce("set_id", "doc_id").alias("set_id")), links


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the lowest-id row, unchanged, from each cluster found by `cluster_near_duplicates`."""
    clusters = cluster_near_duplicates(docs, threshold, shingle_words)
    canonical_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), pack_columns(docs).alias("row")
    )
    deduplicated = rows.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated.join(canonical_ids, "doc_id", "left_semi").select(
        *unpack_columns("row", docs)
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_hashes)
    )
    hashes = np.zeros_like(word_hashes)
    for offset in range(shingle_words):
        hashes = (
            (hashes ^ hashes >> 32)
            + np.roll(word_hashes, -offset) * (offset < words_remaining)
        ) * _HASH_MULTIPLIER
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            hashes[start:end][: max(1, end - start - shingle_words + 1)].view(np.int64)
        )
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


def _similarity_join(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    region_sets: int,
    every_link: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document catalogue, the distinct shingle sets, and the links between those sets."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    catalogue = stored(_build_catalogue(texts, shingle_words), "catalogue")
    distinct_sets = (
        catalogue.filter(col("n_shingles") > 0)
        .groupBy("digest", "owner", "n_shingles")
        .agg(
            F.min("doc_id").alias("set_id"),
            min_by("version", "doc_id").alias("version"),
        )
    )
    candidates = stored(
        _filter_candidate_sets(texts, distinct_sets, threshold, shingle_words), "wanted"
    )

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        return [_to_list_array(compute_shingle_sets(batch, shingle_words))]

    candidate_texts = _lookup_texts(
        candidates, texts.withColumnRenamed("doc_id", "set_id")
    )
    shingled = with_computed_columns(
        candidate_texts, ["text"], shingle_batch, "shingles array<long>", drop=["text"]
    )
    with stored_briefly(shingled, "shingles") as sets:
        members = stored(_assign_initial_regions(sets, threshold), "regions")
        members = stored(_prune_region_members(members, threshold), "regions")
        links = join_regions(sets, members, threshold, region_sets, every_link)
        return catalogue, distinct_sets, stored(links, "links")


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_bounds(list(map(len, sets))), np.concatenate(sets)
    )


def _hash_sets(sets: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """Return each set's 128-bit digest and its first 64 bits, used as the `owner` key of a shingle."""
    digests = list(map(xxh3_128_digest, sets))
    return digests, np.frombuffer(b"".join(digests), np.int64)[::2].copy()


def _build_catalogue(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_set_metadata(batch: pa.Array) -> list:
        sets = compute_shingle_sets(batch, shingle_words)
        return [list(map(len, sets)), *_hash_sets(sets)]

    schema = "n_shingles long, digest binary, owner long"
    return (
        with_computed_columns(
            texts, ["text"], compute_set_metadata, schema, drop=["text"]
        )
        .groupBy("doc_id")
        .agg(F.min(struct("version", "n_shingles", "digest", "owner")).alias("first"))
        .select("doc_id", "first.*")
    )


def _prefix_size(n_shingles: Column, threshold: float) -> Column:
    """Return the maximum number of a set's shingles that a matching set may be missing, plus one."""
    return floor((1 - threshold) * n_shingles + _EPSILON) + 1


def _compute_sketches(threshold: float, shingle_words: int, texts: pa.Array) -> list:
    sets = compute_shingle_sets(texts, shingle_words)
    fraction = 1 - (threshold - _SKETCH_MARGIN)
    return [
        _hash_sets(sets)[1],
        _to_list_array([s[: int(fraction * len(s) + _EPSILON) + 1] for s in sets]),
    ]


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Keep the distinct sets whose sketch (lowest shingle hashes) overlaps other sketches enough.

    If two sets are linked, each sketch contains at least the margin's share of their lowest common
    shingles, and the smaller set is at least `threshold` times the size of the larger.
    """
    sketch_batch = partial(_compute_sketches, threshold, shingle_words)
    sketches = with_computed_columns(
        texts.select("text"),
        ["text"],
        sketch_batch,
        "owner long, sketch array<long>",
        drop=["text"],
    )
    unshared_counts = (
        sketches.select("owner", explode("sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter(col("owner") == col("other"))
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    set_size = col("n_shingles")
    sketch_size = least(set_size, _prefix_size(set_size, threshold - _SKETCH_MARGIN))
    min_overlap = greatest(lit(1), floor(_SKETCH_MARGIN * threshold * set_size))
    return (
        distinct_sets.join(unshared_counts, "owner", "left")
        .filter(sketch_size - zeroifnull("private") >= min_overlap)
        .select("set_id", "version")
    )


def _lookup_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per candidate set.

    A Bloom filter drops most other texts before the shuffle, and a shuffle hash join avoids
    sorting the rest.
    """
    id_hash = xxhash64("set_id")
    join_keys = ["set_id", "version"]
    word_index = pmod(
        shiftright(id_hash, 12),
        lit(min(_MAX_FILTER_WORDS, candidates.count() // 4 + 1)),
    )
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), bit_hash.bitwiseAND(63).cast("int")
        )
        for bit_hash in (id_hash, shiftright(id_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = candidates.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    return (
        texts.withColumn("word", word_index)
        .join(broadcast(bloom_filter), "word")
        .filter(col("bits").bitwiseAND(bitmask) == bitmask)
        .join(candidates.hint("shuffle_hash"), join_keys)
        .groupBy(*join_keys)
        .agg(first("text").alias("text"))
        .drop("version")
    )


def _assign_initial_regions(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to the regions of its rarest shingles (prefix filtering).

    A shingle's pivot is the lowest-id set containing it. Two linked sets always share a prefix
    shingle, and therefore a region. Boilerplate shingles are too frequent to be in the prefix, so
    they do not group unrelated texts together.
    """
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("region"))
        .filter(col("holders") > 1)
    )
    # Materialise this side so Spark can also split the join on skewed shingles that are not salted.
    shared_shingles = stored(shared_shingles, "shingles")
    set_window = Window.partitionBy("set_id")
    rarest_first = set_window.orderBy(asc_nulls_first("holders"), "region")
    count = col("count")
    set_size = F.sum("count").over(set_window)
    shared_count = F.sum(when(col("region").isNotNull(), count)).over(set_window)
    return (
        salted_lookup_join(postings, shared_shingles, "shingle", "left")
        .groupBy("set_id", "holders", "region")
        .count()
        .withColumns({"n_shingles": set_size, "centrality": shared_count / set_size})
        .withColumn("rarer", F.sum("count").over(rarest_first) - count)
        .filter(col("rarer") < _prefix_size(col("n_shingles"), threshold))
        .dropna(subset=["region"])
        .groupBy("region", "set_id", "n_shingles", "centrality")
        .agg(F.min("rarer").alias("rarer"))
    )


def _prune_region_members(members: DataFrame, threshold: float) -> DataFrame:
    """Keep the members whose similarity upper bound meets the threshold (positional filtering).

    The bound uses the region's smallest set, which is the best case. A pair only needs comparing in
    the region of its rarest common shingle, where none of the `rarer` shingles are shared. This
    empties regions of pages that share a template but differ too much in content.
    """
    min_sizes = members.groupBy("region").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = col("n_shingles") - col("rarer")
    min_union = col("rarer") + greatest("smallest", max_overlap)
    return salted_lookup_join(members, min_sizes, "region").filter(
        max_overlap / min_union >= threshold
    )
