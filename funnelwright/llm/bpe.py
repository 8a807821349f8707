"""Byte-pair encoding in linear time, and decoding through an offset table.

A token sequence is the BPE of its text if and only if every adjacent pair is the BPE of its own
text. Instead of merging, the encoder therefore picks the longest token at each position that is
compatible with the previous one, and backtracks at dead ends without ever revisiting them (van
Antwerpen and Neubeck, "So many tokens, so little time", 2024).

The tokenizers library is used only to normalise and pre-tokenize, so both agree on Unicode classes.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import STORE_INTS, Automaton
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from funnelwright.llm.batches import (
    sizes_to_bounds,
    flatten_binary,
    pack_binary,
    with_computed_columns,
)
from funnelwright.llm.tokens import ID_TYPE, CachedEncoder, broadcast_tokenizer

# Maximum entries in a worker's token-pair compatibility cache. There are billions of possible pairs.
PAIR_TABLE_SIZE = 1 << 19

# Marker inserted before a word's last symbol when the vocabulary has an end-of-word suffix. It is
# not a byte-level symbol, and no token ends with it, so it is never split from that last symbol.
_WORD_END = " "
_NO_TOKEN = -1


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Replace `text` with packed token `ids` using the byte-level BPE tokenizer at `path`.

    Each row is encoded independently and in full, and duplicate rows are preserved. Null or empty
    text produces no ids. Special tokens in the text keep their ids, and none are added. Other
    columns are passed through, except that an existing `ids` column is replaced.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_load_encoder(tokenizer_json.value).encode(texts)]

    return with_computed_columns(
        docs, ["text"], encode_batch, "ids binary", drop=["text"]
    )


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Replace packed `ids` with decoded `text`. Null decodes to "", and unknown ids are skipped."""
    tokenizer_json = broadcast_tokenizer(encoded.sparkSession, path)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [_load_decoder(tokenizer_json.value).decode(ids)]

    return with_computed_columns(
        encoded, ["ids"], decode_batch, "text string", drop=["ids"]
    )


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Encode like `encode` and add the `decoded` text a model will see, in one Python worker."""
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = _load_encoder(tokenizer_json.value).encode(texts)
        return [ids, _load_decoder(tokenizer_json.value).decode(ids)]

    return with_computed_columns(
        docs, ["text"], round_trip, "ids binary, decoded string", drop=["text"]
    )


class BacktrackingEncoder:
    """Single-word BPE encoder. Tokens are indexed by rank: base symbols, then one per merge."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str = ""
    ):
        self._marks_ends = bool(suffix)
        token_strs = [
            token_str
            for token_str in vocabulary
            if len(token_str.removesuffix(suffix)) == 1
        ]
        self._symbols = len(token_strs)
        patterns = [
            token_str if len(token_str) == 1 else _WORD_END + token_str[0]
            for token_str in token_strs
        ]
        token_strs += [left + right for left, right in merges]
        ranks = {token_str: token for token, token_str in enumerate(token_strs)}
        self._ids = [vocabulary[token_str] for token_str in token_strs]
        self._parts = [(_NO_TOKEN, _NO_TOKEN)] * self._symbols
        self._parts += [(ranks[left], ranks[right]) for left, right in merges]
        self._merged: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}

        # A token is unreachable if its own text encodes differently, and must not be matched.
        reachable = set(range(self._symbols))
        for token, (left, right) in enumerate(
            self._parts[self._symbols :], self._symbols
        ):
            if ranks[token_strs[token]] != token or max(left, right) >= token:
                raise ValueError(
                    f"{token_strs[token]!r} must come from one merge of older tokens"
                )
            patterns.append(patterns[left] + patterns[right])
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(token)
            self._merged[left, right] = token

        pattern_to_token = {patterns[token]: token for token in reachable}
        self._lengths = [len(pattern) for pattern in patterns]
        self._shorter = [
            _find_longest_prefix(pattern[:-1], pattern_to_token) for pattern in patterns
        ]
        self._automaton = Automaton(STORE_INTS)
        for pattern, token in pattern_to_token.items():
            self._automaton.add_word(pattern, token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a non-empty word made up of the vocabulary's base symbols."""
        if self._marks_ends:
            word = word[:-1] + _WORD_END + word[-1]
        lengths, word_length = self._lengths, len(word)
        longest_match = [_NO_TOKEN] * word_length
        for last_index, token in self._automaton.iter(word):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        dead_ends, position, token = set(), 0, longest_match[0]
        while True:
            end = position + lengths[token]
            if end not in dead_ends and (
                not tokens or self._may_follow(tokens[-1], token)
            ):
                tokens.append(token)
                if end == word_length:
                    return [self._ids[token] for token in tokens]
                position, token = end, longest_match[end]
            elif (token := self._shorter[token]) == _NO_TOKEN:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]

    def _may_follow(self, left: int, right: int) -> bool:
        cache_key = left * len(self._ids) + right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) == PAIR_TABLE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        The tokens' own merges are undone in reverse rank order. At each step, the two subtokens at
        the boundary must not merge before the merge just undone. Ties go to the leftmost merge.
        """
        rank_limit = len(self._ids)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < self._symbols and right < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _find_longest_prefix(pattern: str, pattern_to_token: dict[str, int]) -> int:
    while pattern and pattern not in pattern_to_token:
        pattern = pattern[:-1]
    return pattern_to_token.get(pattern, _NO_TOKEN)


class OffsetDecoder:
    """Decoder backed by a contiguous buffer of token bytes and an offset table indexed by id."""

    def __init__(self, config: dict):
        decoder_type = config["decoder"] and config["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder_type} decoder is not supported")
        # Without a decoder, a tokenizer joins its tokens with spaces.
        self._is_listing = decoder_type is None
        id_to_token = {
            token_id: token_str
            for token_str, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._unknown = max(id_to_token) + 1
        token_bytes = [b""] * (self._unknown + 1)
        for token_id, token_str in id_to_token.items():
            token_bytes[token_id] = (
                f"{token_str} ".encode()
                if self._is_listing
                else _token_to_bytes(token_str)
            )
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = sizes_to_bounds([len(value) for value in token_bytes])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to text, replacing invalid UTF-8 with U+FFFD."""
        ids, bounds = flatten_binary(packed_ids, ID_TYPE)
        lookup_table = pack_binary(self._bytes, self._offsets)
        data, token_bounds = flatten_binary(
            lookup_table.take(np.minimum(ids, self._unknown))
        )
        texts = pack_binary(data, token_bounds[bounds])
        if self._is_listing:
            return pc.utf8_slice_codeunits(texts.view(pa.string()), 0, -1)
        raw = texts.to_numpy(zero_copy_only=False)
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())


@lru_cache(maxsize=1)
def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map visible Latin-1 characters to their own bytes, and U+0100 onwards to the other bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _token_to_bytes(token_str: str) -> bytes:
    values = [_build_unicode_to_byte_map().get(symbol) for symbol in token_str]
    return token_str.encode() if None in values else bytes(values)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the tokenizer must be a byte-level BPE")
    suffixes = ("", model.get("end_of_word_suffix") or "")
    if any(
        symbol + suffix not in model["vocab"]
        for symbol in _build_unicode_to_byte_map()
        for suffix in suffixes
    ):
        raise ValueError("the vocabulary must have a token for every byte")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"the BPE option {option} is not supported")
    for token in config["added_tokens"]:
        is_normalised = token["normalized"] and config["normalizer"]
        if is_normalised or token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(
                f"the added token {token['content']!r} must match literally"
            )


@lru_cache(maxsize=1)
def _load_encoder(text: str) -> CachedEncoder:
    config = json.loads(text)
    _check_supported(config)
    model = config["model"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    word_encoder = BacktrackingEncoder(
        model["vocab"], merges, model.get("end_of_word_suffix") or ""
    )
    empty_vocab_config = config | {"model": model | {"vocab": {}, "merges": []}}
    tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_config))
    normalise = tokenizer.normalizer.normalize_str if config["normalizer"] else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_token_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_token_regex = re.compile(f"({special_token_pattern or '(?!)'})")

    def encode_piece(piece: str) -> list[int]:
        ids = []
        for part in special_token_regex.split(piece):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenize(normalise(part)):
                    ids += word_encoder.encode(word)
        return ids

    return CachedEncoder(
        lambda pieces: list(map(encode_piece, pieces)), list(special_tokens)
    )


@lru_cache(maxsize=1)
def _load_decoder(text: str) -> OffsetDecoder:
    return OffsetDecoder(json.loads(text))
