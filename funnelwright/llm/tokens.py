"""Tokenize full texts, using a per-worker cache of token ids for recently seen words.

Each text's ids are packed into one binary value as little-endian unsigned 32-bit integers. Spark
can measure, slice and hash this format natively, and `numpy.frombuffer(ids, ID_TYPE)` reads it.
"""

import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from funnelwright.llm.batches import (
    sizes_to_bounds,
    flatten_binary,
    pack_binary,
    with_computed_columns,
)

ID_TYPE = np.dtype("<u4")
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
WORD_END_VOCABULARY = "word_bpe_49k.json"

# Each worker caches pieces of up to 15 bytes and 7 token ids in 2 ** 20 slots of 48 bytes each.
_SLOT_BITS = 20
_KEY_BYTES, _VALUE_IDS = 15, 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEPARATORS = " \n.,"

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Samples covering each kind of word ending and each kind of text that can follow whitespace.
_PROBE_WORDS = (
    "the",
    "Don't",
    "'s",
    "42",
    "end.",
    "?!",
    "é",
    "\u0301",
    "中",
    " ",
    "\n",
    "\t",
)


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def token_count(ids_col: str) -> Column:
    """Return the number of token ids in a packed binary column."""
    return (octet_length(ids_col) / ID_TYPE.itemsize).cast("long")


def tokenize(docs: DataFrame, path: str, end_id: int | None = None) -> DataFrame:
    """Replace `text` with token `ids` from the tokenizers library, appending `end_id` if given.

    Each row is encoded independently, without truncation or padding, and null text is treated as
    empty. Any existing `ids` column is replaced.
    """
    definition = broadcast_tokenizer(docs.sparkSession, path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [library_encoder(definition.value).encode(texts, end_id)]

    return with_computed_columns(docs, ["text"], encode, "ids binary", drop=["text"])


class CachedEncoder:
    """Splits texts into pieces at word boundaries and encodes only the cache misses.

    `encode_pieces` returns the token ids of each string. Texts are split only at separators that
    leave its output unchanged, as checked on a probe text covering every kind of word ending.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[list[int]]],
        specials: Sequence[str],
    ):
        self._encode_pieces = encode_pieces
        self._slots = np.zeros((1 << _SLOT_BITS, 6), np.uint64)
        words = (*_PROBE_WORDS, *specials)
        self._separators = "".join(
            sep for sep in _SEPARATORS if self._may_cut_at(sep, words)
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return the packed token ids of each text."""
        ids = self._encode(texts, self._separators)
        if end_id is None:
            return ids
        return pc.binary_join_element_wise(
            ids, np.array(end_id, ID_TYPE).tobytes(), b""
        )

    def _may_cut_at(self, sep: str, words: Sequence[str]) -> bool:
        probe = "".join(
            f"{left}{sep}{right}{sep}" for left in words for right in _PROBE_WORDS
        )
        split_ids, _ = flatten_binary(self._encode(pa.array([probe]), sep), ID_TYPE)
        return [split_ids.tolist()] == self._encode_pieces([probe])

    def _encode(self, texts: pa.Array, separators: str) -> pa.Array:
        data, bounds = flatten_binary(texts)
        split_points = _find_split_points(data, bounds, separators)
        keys = _to_fixed_width_rows(data, split_points, _KEY_BYTES).view(np.uint64)
        hashes = (keys[:, 0] * _HASH_MULTIPLIER ^ keys[:, 1]) * _HASH_MULTIPLIER
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0]) | (entries[:, 1] != keys[:, 1])
        )
        new_ids = self._learn(
            pack_binary(data, split_points).take(misses), keys[misses], slots[misses]
        )

        # Even segments of the cache entries hold token ids; ids for misses are appended after them.
        entries = entries.view(ID_TYPE)
        id_starts = (
            np.arange(len(entries)) * entries.shape[1]
            + (_KEY_BYTES + 1) // ID_TYPE.itemsize
        )
        segment_bounds = np.append(
            np.column_stack([id_starts, id_starts + entries[:, -1]]), entries.size
        )
        segment_indices = np.arange(0, 2 * len(entries), 2)
        segment_indices[misses] = 2 * len(entries) + np.arange(len(misses))
        segments = pa.concat_arrays(
            [pack_binary(entries.ravel(), segment_bounds), new_ids]
        )
        ids, piece_bounds = flatten_binary(segments.take(segment_indices))
        return pack_binary(ids, piece_bounds[np.searchsorted(split_points, bounds)])

    def _learn(self, pieces: pa.Array, keys: np.ndarray, slots: np.ndarray) -> pa.Array:
        """Encode pieces and cache those that fit in a slot, evicting the previous entries."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = self._encode_pieces(
            [piece.decode(errors="replace") for piece in distinct]
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        bounds = sizes_to_bounds(list(map(len, encoded)))
        values = _to_fixed_width_rows(ids, bounds, _VALUE_IDS)[
            dict_array.indices.to_numpy()
        ]
        is_cacheable = (keys.view(np.uint8)[:, -1] <= _KEY_BYTES) & (
            values[:, -1] <= _VALUE_IDS
        )
        self._slots[slots[is_cacheable]] = np.hstack([keys, values.view(np.uint64)])[
            is_cacheable
        ]
        return pack_binary(ids, bounds).take(dict_array.indices)


def _to_fixed_width_rows(
    items: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Zero-pad or truncate each segment to `width` and append its size, capped at `width` + 1."""
    sizes = np.minimum(np.diff(bounds), width + 1)
    padded = np.append(items, np.zeros(width + 1, items.dtype))
    rows = sliding_window_view(padded, width + 1)[bounds[:-1]]
    rows *= np.tri(width + 2, width + 1, -1, items.dtype).take(sizes, axis=0)
    rows[:, -1] = sizes
    return rows


def _find_split_points(
    data: np.ndarray, bounds: np.ndarray, separators: str
) -> np.ndarray:
    """Find text boundaries, whitespace after non-whitespace, and punctuation after a letter."""
    prev_bytes = data[1:-1]
    prev_lower = data[1:-1] | 0x20
    maybe_multibyte_space = np.logical_or.reduce(
        [data[:-2] == byte for byte in _MULTIBYTE_SPACE_BYTES]
    )
    after_non_space = (prev_bytes > ord(" ")) & ~maybe_multibyte_space
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    for sep in separators:
        is_split[2:-1] |= (data[2:] == ord(sep)) & (
            after_non_space if sep.isspace() else after_letter
        )
    is_split[bounds] = True
    return np.flatnonzero(is_split)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> CachedEncoder:
    """Return this worker's `tokenizers`-backed encoder, single-threaded to suit a Spark task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ]

    specials = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return CachedEncoder(encode_pieces, specials)
