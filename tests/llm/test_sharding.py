"""Test that shards are balanced by byte size and that rebalancing moves little data."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from funnelwright.llm.queries import balanced_shards
from funnelwright.llm.sharding import (
    ShardMap,
    assign_shards,
    balance_shards,
    number_records,
    write_shards,
)
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def imbalance(rows: list) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 1
    return max(shard_sizes.values()) / min(shard_sizes.values()) - 1


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    return [generate_text(rng, rng.randint(1, 5)) for _ in range(3000)]


def test_rebalancing_limits_data_movement_and_keeps_old_map_versions(
    spark, texts, tmp_path
):
    docs = documents(spark, texts)
    maps = [balance_shards(docs, tmp_path, n_shards) for n_shards in (4, 5, 3)]
    initial, scaled_up, scaled_down = (
        sorted(assign_shards(docs, shard_map).collect()) for shard_map in maps
    )
    assert all(imbalance(rows) < 0.005 for rows in (initial, scaled_up, scaled_down))
    moved = [new for old, new in zip(initial, scaled_up) if old.shard != new.shard]
    assert sum(len(row.text) for row in moved) < 0.21 * sum(map(len, texts))
    assert {row.shard for row in scaled_down} == {0, 1, 2}
    assert [ShardMap.load(spark, tmp_path, version) for version in (1, 2, None, 4)] == [
        *maps,
        None,
    ]


@pytest.mark.parametrize(("crowds", "copies"), [(1, 1500), (9, 20_000), (17, 9000)])
def test_duplicates_are_colocated_unless_shard_overflows(
    spark, texts, tmp_path, crowds, copies
):
    hot_key_texts = [f"one of the crowd {i} " * 7 for i in range(crowds)] * copies
    docs = documents(spark, texts + texts[:1] * 5 + hot_key_texts)
    rows = assign_shards(docs, balance_shards(docs, tmp_path, 8)).collect()
    assert len({row.shard for row in rows if row.text == texts[0]}) == 1
    assert imbalance(rows) < 0.005


def test_edge_case_rows_get_unique_positions_per_shard(
    spark, odd_texts, tmp_path, as_if_large
):
    ids = [None, None, 5, 5, 6, 6, *range(7, len(odd_texts) + 1)]
    docs = with_conflicting_columns(
        documents(spark, odd_texts, ids), "shard", "position", "block", "row"
    )
    numbered = number_records(assign_shards(docs, balance_shards(docs, tmp_path, 2)))
    assert (
        numbered.columns[2:]
        == "block row a.b _0 _0 virtual_slot shard position".split()
    )
    rows = sorted(numbered.collect(), key=lambda row: row.position)
    assert Counter(row[:2] for row in rows) == Counter(zip(ids, odd_texts))
    for shard in (0, 1):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert shard_rows == sorted(shard_rows, key=lambda row: row.doc_id or 0)


def test_shard_map_built_from_empty_input_assigns_new_rows(spark, texts, tmp_path):
    shard_map = balance_shards(documents(spark, []), tmp_path / "map", 4)
    assert (
        number_records(assign_shards(documents(spark, []), shard_map)).collect() == []
    )
    write_shards(
        assign_shards(documents(spark, texts), shard_map), str(tmp_path / "shards")
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert imbalance(spark.read.parquet(str(tmp_path / "shards")).collect()) < 0.2


def test_sample_corpus_shards_are_balanced(spark, sample_exports, sample_texts, capsys):
    result = balanced_shards(spark, sample_exports)
    rows = sorted(result.collect())
    sizes = Counter()
    slots = defaultdict(list)
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text in sample_texts.items()
    ]
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.001 * min(
        sizes.values()
    )
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    result.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
