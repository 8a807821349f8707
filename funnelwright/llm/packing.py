"""Pack encoded documents into training sequences with little padding.

Documents are split into full-window pieces and a remainder. Pieces of each length are ranked using
per-partition counts instead of a global sort, and a packing plan built from the length histogram
maps each rank to a position. This avoids a hot key even if a third of all pieces share one length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from funnelwright.llm.packing_plan import PlacementRun, plan_packing
from funnelwright.llm.stages import stored
from funnelwright.llm.tokens import ID_TYPE, token_count

WINDOW = 1024

# The solver's memory use is quadratic in the window size.
MAX_WINDOW = 4096

# Maximum number of input partitions for which the rank offsets (three numbers each) are broadcast.
MAX_BROADCAST_PARTS = 1 << 20


def pack_documents(
    encoded: DataFrame, window: int = WINDOW, max_padding: float = 0.01
) -> DataFrame:
    """Split each row's packed `ids` into pieces and assign each a `sequence_id` and `offset`.

    Each piece also has its document's `doc_id` and `doc_tokens`, its `start` within the document,
    its `length` and its own `ids`. Sequences are numbered from 0 and filled contiguously. A document
    that fits in a window is only split if needed to keep the padding ratio under `max_padding`.

    Each row is treated as one document, even if its id is null or duplicated. Null or empty `ids`
    produce no pieces, and other columns are ignored. Pieces of equal length are placed in order of
    input partition, then document id.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"the window must be from 1 to {MAX_WINDOW} tokens")
    pieces = stored(_split_and_number_pieces(encoded, window), "pieces")
    partition_counts = pieces.groupBy("length", "part").agg(
        F.count("*").alias("count"), F.min("serial").alias("first_serial")
    )
    histogram = np.zeros(window + 1, np.int64)
    n_partitions = 0
    for length, count, max_partition_id in (
        pieces.groupBy("length").agg(F.count("*"), F.max("part")).collect()
    ):
        histogram[length], n_partitions = count, max(n_partitions, max_partition_id + 1)
    plan = np.array(plan_packing(histogram, max_padding), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    runs = encoded.sparkSession.createDataFrame(
        pa.table(list(plan.T), PlacementRun._fields)
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offset = running_count - col("count") - col("first_serial")
    rank_offsets = partition_counts.select("length", "part", rank_offset.alias("shift"))
    # Full windows hold most tokens but need no shuffle: they have one rank offset per input partition.
    is_full = col("length") == window
    join_keys = ["length", "part"]
    join_strategy = (
        "broadcast" if n_partitions <= MAX_BROADCAST_PARTS else "shuffle_hash"
    )
    full_windows = pieces.filter(is_full).join(
        rank_offsets.filter(is_full).hint(join_strategy), join_keys
    )
    ranked = full_windows.unionByName(
        pieces.filter(~is_full).join(rank_offsets.filter(~is_full), join_keys)
    )

    rank_in_run = col("serial") + col("shift") - col("first_rank")
    sequence_index, slot_index = _divmod(rank_in_run, col("per_sequence"))
    placements = (
        ranked.join(broadcast(runs), "length")
        .filter(rank_in_run.between(0, col("pieces") - 1))
        .withColumn("position", col("position") + sequence_index * window)
        .withColumn("position", col("position") + slot_index * col("length"))
    )
    return _split_at_sequence_boundaries(placements, window)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return each `sequence_id` with its `ids` padded to the window and the `lengths` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    return call_function("div", dividend, divisor), dividend % divisor


def _slice_ids(start: Column, length: Column) -> Column:
    start_byte = start * ID_TYPE.itemsize + 1
    n_bytes = length * ID_TYPE.itemsize
    return substring("ids", start_byte.cast("int"), n_bytes.cast("int"))


def _split_and_number_pieces(encoded: DataFrame, window: int) -> DataFrame:
    """Split documents into pieces, with consecutive `serial`s per input partition `part` and length."""
    start = col("start")
    doc_tokens = col("doc_tokens")
    return (
        encoded.select("doc_id", token_count("ids").alias("doc_tokens"), "ids")
        .filter(doc_tokens > 0)
        .withColumn("start", explode(sequence(lit(0), doc_tokens - 1, lit(window))))
        .withColumn("length", least(doc_tokens - start, lit(window)))
        .withColumn("ids", _slice_ids(start, col("length")))
        .sortWithinPartitions("length", "doc_id", "start")
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )


def _split_at_sequence_boundaries(placements: DataFrame, window: int) -> DataFrame:
    """Split each piece that crosses a sequence boundary in two."""
    position = col("position")
    length = col("length")
    split_offset = col("skipped")
    space_left = window - position % window
    split_offsets = when(length > space_left, array(lit(0), space_left)).otherwise(
        array(lit(0))
    )
    split_length = when(split_offset == 0, least(length, space_left)).otherwise(
        length - space_left
    )
    sequence_id, offset = _divmod(position + split_offset, lit(window))
    return placements.withColumn("skipped", explode(split_offsets)).select(
        "doc_id",
        (col("start") + split_offset).alias("start"),
        split_length.alias("length"),
        _slice_ids(split_offset, split_length).alias("ids"),
        "doc_tokens",
        sequence_id.alias("sequence_id"),
        offset.alias("offset"),
    )
