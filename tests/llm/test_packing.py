"""Test that sequence packing places every token exactly once with little padding."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm import packing
from funnelwright.llm.packing import assemble_sequences, pack_documents
from funnelwright.llm.packing_plan import (
    enumerate_packing_combinations,
    plan_packing,
    solve_repeats,
)
from funnelwright.llm.queries import packed_pieces
from funnelwright.llm.tokens import (
    BYTE_LEVEL_VOCABULARY,
    ID_TYPE,
    tokenize,
    tokenizer_path,
)
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    unpacked,
    with_conflicting_columns,
)

histograms = st.lists(st.integers(0, 40), min_size=1, max_size=30).map(
    lambda h: np.array([0, *h])
)


def make_tokenized_df(spark, token_lists: list[list[int]], doc_ids=None):
    columns = {"doc_id": pa.array(doc_ids or range(len(token_lists)), pa.int64())}
    packed = pa.array(
        [ids and np.array(ids, ID_TYPE).tobytes() for ids in token_lists], pa.binary()
    )
    return spark.createDataFrame(pa.table(columns | {"ids": packed})).repartition(3)


def padding_ratio(pieces: list, window: int) -> float:
    """Return the padding fraction, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return 1 - sum(lengths.values()) / (len(lengths) * window)


def reassemble_token_ids(pieces: list) -> list[list[int]]:
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpacked(piece.ids)
    return list(tokens_by_doc.values())


def test_enumerates_combinations_for_small_window():
    assert sorted(enumerate_packing_combinations(5).T.tolist()) == [
        [2, 2, 1],
        [3, 1, 1],
        [3, 2, 0],
        [4, 1, 0],
        [5, 0, 0],
    ]


@settings(deadline=None, derandomize=True)
@given(histograms)
def test_repeats_satisfy_least_squares_optimality_conditions(histogram):
    histogram = histogram * 1000
    combinations = enumerate_packing_combinations(len(histogram) - 1)
    length_counts = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(
        axis=0
    )
    repeats = solve_repeats(combinations, histogram)
    negative_gradient = length_counts @ (histogram[1:] - repeats @ length_counts)
    assert repeats.min() >= 0 and negative_gradient.max() < 0.5
    assert np.allclose(negative_gradient[repeats > 0], 0, atol=1e-4)


@settings(deadline=None, derandomize=True)
@given(histograms, st.sampled_from([0, 0.01, 10]))
def test_plan_places_every_piece_without_overlap(histogram, max_padding):
    window = len(histogram) - 1
    ranks = defaultdict(list)
    token_positions = []
    for run in plan_packing(histogram, max_padding):
        for i in range(run.pieces):
            sequence_index, piece_index = divmod(i, run.per_sequence)
            position = run.position + sequence_index * window + piece_index * run.length
            ranks[run.length].append(run.first_rank + i)
            token_positions += range(position, position + run.length)
    assert all(
        ranks[length] == list(range(count)) for length, count in enumerate(histogram)
    )
    assert len(token_positions) == len(set(token_positions))


def test_packs_without_padding_or_splits_where_best_fit_is_suboptimal(spark):
    token_lists = [[length] * length for length in (4, 3, 3) * 30]
    pieces = pack_documents(
        make_tokenized_df(spark, token_lists), window=10, max_padding=1
    ).collect()
    assert (len(pieces), padding_ratio(pieces, 10)) == (90, 0)


@pytest.mark.parametrize(("max_padding", "expected"), [(1, 0.4), (0.01, 0)])
def test_equal_length_documents_are_split_only_to_meet_max_padding(
    spark, max_padding, expected
):
    token_lists = [list(range(start, start + 6)) for start in range(50)]
    pieces = pack_documents(
        make_tokenized_df(spark, token_lists), window=10, max_padding=max_padding
    ).collect()
    assert reassemble_token_ids(pieces) == token_lists
    assert padding_ratio(pieces, 10) == pytest.approx(expected)


def test_packing_is_unchanged_above_broadcast_partition_limit(
    spark, as_if_large, monkeypatch
):
    df = make_tokenized_df(spark, [list(range(length)) for length in range(1, 40)])
    expected = sorted(pack_documents(df, window=8).collect())
    monkeypatch.setattr(packing, "MAX_BROADCAST_PARTS", 2)
    assert sorted(pack_documents(df, window=8).collect()) == expected


def test_edge_case_texts_round_trip_through_packing(spark, odd_texts, as_if_large):
    docs = with_conflicting_columns(
        documents(spark, odd_texts), "length", "start", "part", "position"
    )
    packed = pack_documents(
        tokenize(docs, tokenizer_path(BYTE_LEVEL_VOCABULARY), end_id=0), window=64
    )
    pieces = packed.collect()
    expected = reference_token_ids(BYTE_LEVEL_VOCABULARY, odd_texts)
    assert reassemble_token_ids(pieces) == [[*ids, 0] for ids in expected]
    assert padding_ratio(pieces, 64) < 0.01

    sequences = sorted(assemble_sequences(packed, pad_id=9, window=64).collect())
    for piece in pieces:
        assert sequences[piece.sequence_id].ids.startswith(piece.ids, 4 * piece.offset)
    for _, ids, lengths in sequences:
        assert unpacked(ids)[sum(lengths) :] == [9] * (64 - sum(lengths))


def test_keeps_null_and_duplicate_doc_ids_and_skips_null_tokens(spark):
    pieces = pack_documents(
        make_tokenized_df(spark, [[1], [1], [2], None], [7, 7, None, 8]), window=4
    ).collect()
    assert sorted(piece.doc_id or 0 for piece in pieces) == [0, 7, 7]
    assert padding_ratio(pieces, 4) == 0.25


def test_empty_input(spark):
    assert pack_documents(make_tokenized_df(spark, [])).collect() == []


def test_packed_pieces_cover_sample_corpus(spark, sample_exports, sample_texts):
    ids = dict(
        zip(
            sample_texts,
            reference_token_ids(BYTE_LEVEL_VOCABULARY, sample_texts.values()),
        )
    )
    pieces = sorted(packed_pieces(spark, sample_exports).collect())
    token_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        token_ids = np.array([*ids[doc_id], 0], ID_TYPE)
        assert (start, doc_tokens) == (token_counts[doc_id], len(token_ids))
        assert checksum == crc32(token_ids[start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    assert padding_ratio(pieces, 1024) < 0.015
