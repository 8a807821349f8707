"""Read and write a corpus as compact token id files, ordered by document id.

Token ids are replaced by their frequency rank in the corpus, so the most frequent take one byte.
Each rank uses one to four bytes. The lengths are stored separately, four per control byte, allowing
branchless decoding with a lookup table (Lemire, Kurz and Rupp, "Stream VByte", 2018).

    <path>/vocabulary/                    rank, token_id, occurrences
    <path>/tokens/first_token=<start>/    doc_id, start, n_tokens, control, data

Parquet is only a container, so that Spark can commit the files on any storage system. A training
data loader does not need Spark: it locates a token position by partition directory name and calls
`decode_ranks` on the two binary columns.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, xxhash64

from funnelwright.llm.batches import (
    Batches,
    sizes_to_bounds,
    flatten_binary,
    map_batches,
    pack_binary,
    slices,
    sum_segments,
    with_computed_columns,
)
from funnelwright.llm.stages import stored_briefly
from funnelwright.llm.tokens import ID_TYPE, library_encoder, broadcast_tokenizer

_GROUP_SIZE = 4
_TOKEN_FILE_SCHEMA = (
    "doc_id long, start long, n_tokens long, control binary, data binary"
)
_VOCABULARY_SCHEMA = "rank long, token_id long, occurrences long"

# Indexed by control byte: the byte lengths of its four values, and which of the 16 bytes to store.
_BYTE_LENGTH_TABLE = (np.arange(256)[:, None] >> 2 * np.arange(_GROUP_SIZE) & 3) + 1
_BYTE_MASK_TABLE = (
    np.arange(ID_TYPE.itemsize) < _BYTE_LENGTH_TABLE[:, :, None]
).reshape(256, -1)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token files to a new `path`.

    Each row is one document, and a null text produces only the end id. Null `doc_id`s sort first,
    and ties on `doc_id` are broken by a hash of the text. Other columns are ignored. Empty input
    produces files that read back as an empty DataFrame.
    """
    spark = docs.sparkSession
    with stored_briefly(
        _tokenize_with_offsets(docs, tokenizer_path, end_id), "ids"
    ) as tokens_df:
        # Safe to collect: one row per vocabulary id and one row per partition, respectively.
        counts = (
            _count_token_occurrences(tokens_df)
            .orderBy(desc("occurrences"), "token_id")
            .toArrow()
        )
        sizes = dict(tokens_df.groupBy("part").sum("n_tokens").collect())
        part_starts = sizes_to_bounds(
            [sizes.get(part, 0) for part in range(max(sizes, default=0))]
        )
        rank_to_id = counts["token_id"].to_numpy()
        id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, ID_TYPE)
        id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

        encoded_df = _encode_file_rows(
            tokens_df, id_to_rank, part_starts
        ).sortWithinPartitions("first_token", "start")
        encoded_df.write.parquet(
            f"{path}/tokens", partitionBy="first_token", compression="none"
        )
    vocabulary = counts.add_column(0, "rank", [np.arange(len(counts))])
    spark.createDataFrame(vocabulary, _VOCABULARY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/vocabulary"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and packed `ids`."""
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary").toArrow()
    )
    rank_to_id = vocabulary.sort_by("rank")["token_id"].to_numpy().astype(ID_TYPE)

    def decode_ids(
        data: pa.Array, control: pa.Array, n_tokens: pa.Array
    ) -> list[pa.Array]:
        ranks = decode_ranks(control, data, n_tokens.to_numpy())
        return [
            pack_binary(rank_to_id.take(ranks), sizes_to_bounds(n_tokens.to_numpy()))
        ]

    encoded_df = (
        spark.read.schema(_TOKEN_FILE_SCHEMA)
        .parquet(f"{path}/tokens")
        .drop("first_token")
    )
    input_cols = ["data", "control", "n_tokens"]
    return with_computed_columns(
        encoded_df, input_cols, decode_ids, "ids binary", drop=["control", "data"]
    )


def encode_ranks(ranks: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each segment as control bytes and data bytes, zero-padding it to whole groups."""
    sizes = np.diff(bounds)
    padding = -sizes % _GROUP_SIZE
    groups = np.insert(ranks, np.repeat(bounds[1:], padding), 0).reshape(
        -1, _GROUP_SIZE
    )
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, i] << 2 * i for i in range(_GROUP_SIZE))
    data = np.compress(
        _BYTE_MASK_TABLE.take(control, axis=0).ravel(), groups.view(np.uint8).ravel()
    )
    group_bounds = sizes_to_bounds((sizes + padding) // _GROUP_SIZE)
    data_bounds = sizes_to_bounds(
        sum_segments(_BYTE_LENGTH_TABLE.sum(axis=1).take(control), group_bounds)
    )
    return pack_binary(control, group_bounds), pack_binary(data, data_bounds)


def decode_ranks(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode all segments into a flat array of ranks, given each segment's unpadded length."""
    byte_mask = _BYTE_MASK_TABLE.take(flatten_binary(control)[0], axis=0)
    decoded = np.zeros(byte_mask.size, np.uint8)
    decoded[np.flatnonzero(byte_mask)] = flatten_binary(data)[0]
    run_lengths = np.column_stack([sizes, -sizes % _GROUP_SIZE]).ravel()
    return decoded.view(ID_TYPE)[
        np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    ]


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each document and add its range partition `part` and token `offset` within it."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Batches) -> Batches:
        offset = 0
        for batch in slices(batches, "text"):
            ids = library_encoder(definition.value).encode(batch["text"], end_id)
            bounds = flatten_binary(ids, ID_TYPE)[1] + offset
            offset = bounds[-1]
            positions = {
                "part": batch["part"],
                "offset": bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **positions, "ids": ids})

    sorted_df = (
        docs.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("tie_break")
        )
        .orderBy("doc_id", "tie_break")
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    return map_batches(
        sorted_df,
        tokenize_partition,
        "doc_id long, part int, offset long, n_tokens long, ids binary",
    )


def _count_token_occurrences(tokens_df: DataFrame) -> DataFrame:
    def count_tokens(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            counts = np.bincount(
                flatten_binary(batch["ids"], ID_TYPE)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        token_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": token_ids, "occurrences": totals[token_ids]})

    partial_counts = map_batches(
        tokens_df.select("ids"), count_tokens, "token_id long, occurrences long"
    )
    return partial_counts.groupBy("token_id").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _encode_file_rows(
    tokens_df: DataFrame, id_to_rank: np.ndarray, part_starts: np.ndarray
) -> DataFrame:
    """Encode the output rows. Each contiguous token range in a task gets its own `first_token`."""

    def encode_partition(batches: Batches) -> Batches:
        first_token, next_start = 0, -1
        for batch in slices(batches, "ids"):
            starts = part_starts[batch["part"].to_numpy()] + batch["offset"].to_numpy()
            partition_values = []
            for start, size in zip(
                starts.tolist(), batch["n_tokens"].to_numpy().tolist()
            ):
                first_token = first_token if start == next_start else start
                next_start = start + size
                partition_values.append(f"{first_token:015d}")
            ids, bounds = flatten_binary(batch["ids"], ID_TYPE)
            control, data = encode_ranks(id_to_rank.take(ids), bounds)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    starts,
                    batch["n_tokens"],
                    control,
                    data,
                    partition_values,
                ],
                ["doc_id", "start", "n_tokens", "control", "data", "first_token"],
            )

    return map_batches(
        tokens_df, encode_partition, f"{_TOKEN_FILE_SCHEMA}, first_token string"
    )
