"""Test the backtracking BPE encoder against pairwise merging and the tokenizers library."""

import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from funnelwright.llm import bpe
from funnelwright.llm.queries import bpe_round_trip
from funnelwright.llm.tokens import (
    BYTE_LEVEL_VOCABULARY,
    ID_TYPE,
    WORD_END_VOCABULARY,
    CachedEncoder,
    library_encoder,
    tokenizer_path,
)
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    unpacked,
    with_conflicting_columns,
)

VOCABULARIES = [WORD_END_VOCABULARY, BYTE_LEVEL_VOCABULARY]


def reference_bpe_merge(word: str, merges: list[list[str]]) -> list[str]:
    tokens = list(word)
    while ranks := [
        (merges.index(tokens[i : i + 2]), i)
        for i in range(len(tokens))
        if tokens[i : i + 2] in merges
    ]:
        _, i = min(ranks)
        tokens[i : i + 2] = ["".join(tokens[i : i + 2])]
    return tokens


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=False), st.text("abc", min_size=1, max_size=40))
def test_backtracking_encoder_matches_reference_bpe(rng, word):
    tokens, merges = list("abc"), []
    for _ in range(25):
        left = rng.choice(tokens)
        right = rng.choice(tokens[:8])
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append([left, right])
    encoder = bpe.BacktrackingEncoder(
        {token: i for i, token in enumerate(tokens)}, merges
    )
    assert [tokens[i] for i in encoder.encode(word)] == reference_bpe_merge(
        word, merges
    )


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_splitting_and_caching_preserve_token_ids(vocabulary):
    definition = Path(tokenizer_path(vocabulary)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    encoder = library_encoder(definition)
    parts = st.sampled_from(
        [*" \n\t.,'!1é\xa0\u2003\u0301\x00", "s", "The", "<|endoftext|>"]
    )

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.lists(st.lists(parts | st.text(max_size=2)).map("".join), min_size=1))
    def assert_matches_library(texts):
        actual = list(map(unpacked, encoder.encode(pa.array(texts)).to_pylist()))
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_library()


def test_texts_are_not_split_when_tokens_span_words():
    encoder = CachedEncoder(
        lambda pieces: [[len(piece)] for piece in pieces], specials=[]
    )
    assert unpacked(encoder.encode(pa.array(["one two, three."]))[0].as_py()) == [15]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_encode_and_decode_match_library_on_edge_cases(spark, odd_texts, vocabulary):
    path = tokenizer_path(vocabulary)
    expected = reference_token_ids(vocabulary, odd_texts)
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, odd_texts), "IDS"), path
    )
    assert encoded.columns == ["doc_id", "a.b", "_0", "_0", "ids"]
    assert [unpacked(row.ids) for row in sorted(encoded.collect())] == expected
    decoded = [row.text for row in sorted(bpe.decode(encoded, path).collect())]
    assert decoded == Tokenizer.from_file(path).decode_batch(
        expected, skip_special_tokens=False
    )


def test_decodes_null_unknown_and_truncated_ids(spark):
    partial_char_ids = reference_token_ids(BYTE_LEVEL_VOCABULARY, ["😀"])[0][:1]
    values = [
        None,
        *(np.array(ids, ID_TYPE).tobytes() for ids in ([2**31, 0], partial_char_ids)),
    ]
    df = spark.createDataFrame(pa.table({"ids": values}))
    decoded = bpe.decode(df, tokenizer_path(BYTE_LEVEL_VOCABULARY))
    assert [row.text for row in decoded.collect()] == ["", "!", "\ufffd"]


def test_round_trip_handles_empty_input_and_nulls(spark):
    path = tokenizer_path(WORD_END_VOCABULARY)
    assert bpe.encode_and_decode(documents(spark, []), path).collect() == []
    assert bpe.encode_and_decode(documents(spark, [None], [None]), path).collect() == [
        (None, b"", "")
    ]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    definition = json.loads(Path(tokenizer_path(BYTE_LEVEL_VOCABULARY)).read_bytes())
    definition["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(Exception, match="dropout is not supported"):
        bpe.encode(documents(spark, ["a"]), tmp_path / "tokenizer.json").collect()


def test_sample_corpus_digests_match_reference(spark, sample_exports, sample_texts):
    ids = reference_token_ids(WORD_END_VOCABULARY, sample_texts.values())
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_END_VOCABULARY))
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    payloads = [
        (np.array(tokens, ID_TYPE), text.encode()) for tokens, text in zip(ids, decoded)
    ]
    assert sorted(bpe_round_trip(spark, sample_exports).collect()) == [
        (doc_id, len(tokens), sha256(tokens).hexdigest(), sha256(text).hexdigest())
        for doc_id, (tokens, text) in zip(sample_texts, payloads)
    ]
