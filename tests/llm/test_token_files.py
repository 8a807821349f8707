"""Check that token IDs round-trip through token files, with or without Spark."""

from collections import Counter
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm.batches import sizes_to_bounds
from funnelwright.llm.queries import token_file_round_trip
from funnelwright.llm.token_files import (
    decode_ranks,
    encode_ranks,
    read_token_files,
    write_token_files,
)
from funnelwright.llm.tokens import BYTE_LEVEL_VOCABULARY, ID_TYPE, tokenizer_path
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    unpacked,
    with_conflicting_columns,
)


def round_trip_token_files(spark, docs_df, path, end_id=0) -> list:
    write_token_files(docs_df, path, tokenizer_path(BYTE_LEVEL_VOCABULARY), end_id)
    return read_token_files(spark, path).orderBy("start").collect()


def test_encodes_lengths_in_control_bytes_and_values_in_data_bytes():
    ranks = np.array([255, 256, 65536, 2**24, 7], ID_TYPE)
    control, data = encode_ranks(ranks, np.array([0, 5]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
def test_rank_encoding_round_trips(sequences):
    ranks = np.array(list(chain(*sequences)), ID_TYPE)
    sizes = np.array(list(map(len, sequences)))
    assert (
        decode_ranks(*encode_ranks(ranks, sizes_to_bounds(sizes)), sizes).tolist()
        == ranks.tolist()
    )


def test_spark_and_pyarrow_read_corpus_in_order(
    spark, odd_texts, tmp_path, as_if_large
):
    docs_df = with_conflicting_columns(
        documents(spark, odd_texts), "ids", "start", "part", "tie_break"
    )
    expected = [
        [*ids, 50256] for ids in reference_token_ids(BYTE_LEVEL_VOCABULARY, odd_texts)
    ]
    rows = round_trip_token_files(spark, docs_df, tmp_path, end_id=50256)
    assert [unpacked(row.ids) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )

    files = sorted(tmp_path.glob("tokens/*/*.parquet"))
    encoded = pa.concat_tables(pq.ParquetFile(file).read() for file in files)
    vocabulary = pq.read_table(tmp_path / "vocabulary")
    ranks = decode_ranks(
        encoded["control"], encoded["data"], encoded["n_tokens"].to_numpy()
    )
    assert len(files) > 1
    assert vocabulary["token_id"].to_numpy()[ranks].tolist() == list(chain(*expected))
    descending_counts = [count for _, count in Counter(chain(*expected)).most_common()]
    assert vocabulary["occurrences"].to_pylist() == descending_counts


def test_preserves_documents_with_null_or_duplicate_ids(spark, tmp_path):
    rows = round_trip_token_files(
        spark, documents(spark, ["a", "a", "b", None], [3, 3, None, -1]), tmp_path
    )
    assert [row[:3] for row in rows] == [(None, 0, 2), (-1, 2, 1), (3, 3, 2), (3, 5, 2)]


def test_empty_input(spark, tmp_path):
    assert round_trip_token_files(spark, documents(spark, []), tmp_path) == []


def test_sample_corpus_checksums_match_reference(spark, sample_exports, sample_texts):
    sequences = [
        [*ids, 0]
        for ids in reference_token_ids(BYTE_LEVEL_VOCABULARY, sample_texts.values())
    ]
    assert sorted(token_file_round_trip(spark, sample_exports).collect()) == [
        (doc_id, start, len(ids), crc32(np.array(ids, ID_TYPE)))
        for doc_id, start, ids in zip(
            sample_texts, accumulate(map(len, sequences), initial=0), sequences
        )
    ]
