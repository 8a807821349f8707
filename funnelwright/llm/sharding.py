"""Size-balanced sharding using a fixed number of virtual slots.

Each record hashes to a slot independently of other records, and a small versioned map assigns slots
to shards. Rebalancing updates that map, so only records in reassigned slots change shards. Records
are hashed by text to co-locate duplicates, unless their slot would overload a shard. All
record-level processing uses DataFrame operations.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from funnelwright.llm.columns import pack_columns, unpack_columns
from funnelwright.llm.stages import stored
from funnelwright.operators.ordered import assign_range_blocks, with_running_aggregate
from funnelwright.sources.files import Folder

VIRTUAL_SLOTS = 4096

# Fraction by which a shard may exceed its target size before its large slots are scattered, meaning
# their records are rehashed by id instead of by text.
_TOLERANCE = 0.01


@dataclass(frozen=True)
class ShardMap:
    """A versioned mapping from each virtual slot to its shard and measured size in bytes."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    bytes_of_slot: list[int]
    scattered_slots: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "ShardMap | None":
        """Load the given version (the latest by default), or return None if it does not exist."""
        folder = Folder(spark, path)
        name = folder.last_name(
            "map-*.json" if version is None else _shard_map_file_name(version)
        )
        return name and cls(**json.loads(folder.read_text(name)))


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one for a terminator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def balance_shards(
    docs: DataFrame, path: str, n_shards: int, n_slots: int = VIRTUAL_SLOTS
) -> ShardMap:
    """Balance slots by size across `n_shards` shards and write the next map version to `path`.

    The first version fixes the slot count, which should be a few hundred per shard. Later versions
    only move slots from overloaded or removed shards. Empty input also produces a valid map.
    """
    spark = docs.sparkSession
    previous = ShardMap.load(spark, path) or ShardMap(
        0, 0, [n_shards] * n_slots, [], []
    )
    n_slots = len(previous.shard_of_slot)
    scattered_slots = previous.scattered_slots
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots cannot fill {n_shards} shards")
    while True:
        sizes = _compute_slot_bytes(docs, n_slots, scattered_slots)
        shards = _rebalance_slots(previous.shard_of_slot, sizes, n_shards)
        oversized_slots = _find_oversized_slots(shards, sizes, n_shards) - set(
            scattered_slots
        )
        if not oversized_slots:
            break
        scattered_slots = sorted({*scattered_slots, *oversized_slots})
    shard_map = ShardMap(previous.version + 1, n_shards, shards, sizes, scattered_slots)
    Folder(spark, path).publish_text(
        _shard_map_file_name(shard_map.version), json.dumps(asdict(shard_map))
    )
    return shard_map


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add or replace the `virtual_slot` and `shard` columns without a shuffle.

    Every row gets a shard, including rows added after the map was built. Null texts compare equal,
    as do null ids, and rows with the same text and id are always co-located.
    """
    slot = _virtual_slot(len(shard_map.shard_of_slot), shard_map.scattered_slots)
    shards = from_json(lit(json.dumps(shard_map.shard_of_slot)), "array<int>")
    new_columns = {"virtual_slot": slot, "shard": shards[slot]}
    return docs.drop(*new_columns).withColumns(new_columns)


def number_records(sharded_df: DataFrame) -> DataFrame:
    """Add each row's zero-based `position` within its shard, ordered by `doc_id` with nulls first.

    No single task sorts a whole shard. Rows with the same id get consecutive positions in an
    arbitrary order.
    """
    sharded_df = sharded_df.drop("position")
    packed_df = sharded_df.select(
        "shard", "doc_id", pack_columns(sharded_df).alias("row")
    )
    blocks_df = stored(assign_range_blocks(packed_df, "shard", ["doc_id"]), "blocks")
    numbered_df = with_running_aggregate(
        blocks_df, "shard", ["doc_id"], F.sum, {"so_far": lit(1).cast("long")}
    )
    return numbered_df.select(
        *unpack_columns("row", sharded_df), (col("so_far") - 1).alias("position")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new `path`, partitioned by shard and clustered by virtual slot."""
    rebalanced_df = sharded_df.hint("rebalance", "virtual_slot")
    rebalanced_df.sortWithinPartitions("shard", "virtual_slot").write.parquet(
        path, partitionBy="shard"
    )


def _shard_map_file_name(version: int) -> str:
    return f"map-{version:09d}.json"


def _virtual_slot(n_slots: int, scattered_slots: list[int]) -> Column:
    text_slot, id_slot = (
        pmod(xxhash64(name), lit(n_slots)) for name in ("text", "doc_id")
    )
    return (
        when(text_slot.isin(scattered_slots), id_slot).otherwise(text_slot).cast("int")
    )


def _compute_slot_bytes(
    docs: DataFrame, n_slots: int, scattered_slots: list[int]
) -> list[int]:
    sizes_df = docs.groupBy(_virtual_slot(n_slots, scattered_slots)).agg(
        F.sum(record_size())
    )
    sizes = dict(sizes_df.collect())
    return [sizes.get(slot, 0) for slot in range(n_slots)]


def _rebalance_slots(shards: list[int], sizes: list[int], n_shards: int) -> list[int]:
    """Keep slots that fit their shard; assign the rest, largest first, to the least loaded one."""
    shards = list(shards)
    loads = [0] * n_shards
    target_size = sum(sizes) / n_shards
    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if shards[slot] < n_shards and loads[shards[slot]] + sizes[slot] <= target_size:
            loads[shards[slot]] += sizes[slot]
        else:
            unassigned_slots.append(slot)
    for slot in unassigned_slots:
        # Assign empty slots round-robin so that future records are spread evenly.
        shards[slot] = loads.index(min(loads)) if sizes[slot] else slot % n_shards
        loads[shards[slot]] += sizes[slot]
    return shards


def _find_oversized_slots(
    shards: list[int], sizes: list[int], n_shards: int
) -> set[int]:
    """Return the large slots that belong to overloaded shards."""
    loads = [0] * n_shards
    target_size = sum(sizes) / n_shards
    for shard, size in zip(shards, sizes):
        loads[shard] += size
    excess = [
        min(size, loads[shard] - target_size) for shard, size in zip(shards, sizes)
    ]
    return {
        slot
        for slot, n_bytes in enumerate(excess)
        if n_bytes > _TOLERANCE * target_size
    }
