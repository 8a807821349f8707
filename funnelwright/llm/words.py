"""Vectorised tokenisation and token hashing for batches of texts."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from funnelwright.llm.batches import sizes_to_bounds, flatten_binary, pack_binary

SPACE = ord(" ")

# Kana, CJK ideographs and their punctuation take three bytes in UTF-8. These are the lead bytes
# for U+3000 to U+9FFF, and the two-byte prefix of full-width punctuation.
CJK_CHAR_BYTES = 3
_WIDE_FIRST = 0xE3
_WIDE_LAST = 0xE9
_FULL_WIDTH = (0xEF, 0xBC)


class Words:
    """Word spans: maximal runs of symbols in `token_mask`, split at text boundaries and `splits`.

    `starts` and `ends` are offsets into `symbols`. Text i has words bounds[i]:bounds[i + 1].
    """

    def __init__(
        self,
        symbols: np.ndarray,
        text_bounds: np.ndarray,
        token_mask: np.ndarray,
        splits: Sequence = (),
    ):
        prev_in_token = np.insert(token_mask, 0, False)
        next_in_token = np.append(token_mask, False)
        is_boundary = ~(prev_in_token & next_in_token)
        is_boundary[text_bounds] = is_boundary[np.asarray(splits, np.intp)] = True
        self.symbols = symbols
        self.text_bounds = text_bounds
        self.inside = token_mask
        self.starts = np.flatnonzero(next_in_token & is_boundary)
        self.ends = np.flatnonzero(prev_in_token & is_boundary)
        self.bounds = np.searchsorted(self.starts, text_bounds)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words, and each word's index into them."""
        words = pack_binary(
            self.symbols[self.inside], sizes_to_bounds(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
        return hashes, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes, indices = self.vocabulary()
        return hashes.take(indices)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split the UTF-8 bytes of each text on ASCII whitespace."""
    data, bounds = flatten_binary(texts)
    return Words(data, bounds, ~is_space(data))


def segment_words(texts: pa.Array) -> Words:
    """Split on whitespace, and around each Chinese or Japanese character or punctuation mark."""
    data, bounds = flatten_binary(texts)
    lead_offsets = np.flatnonzero(data[: 1 - CJK_CHAR_BYTES] >= _WIDE_FIRST)
    is_full_width = (data[lead_offsets] == _FULL_WIDTH[0]) & (
        data[lead_offsets + 1] == _FULL_WIDTH[1]
    )
    cjk_starts = lead_offsets[(data[lead_offsets] <= _WIDE_LAST) | is_full_width]
    return Words(
        data,
        bounds,
        ~is_space(data),
        np.append(cjk_starts, cjk_starts + CJK_CHAR_BYTES),
    )


def terms(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase runs of Unicode letters and digits."""
    code_points, bounds = to_code_points(texts)
    lowercased = lower_case(digits=True).take(code_points)
    return Words(lowercased, bounds, lowercased != SPACE)


def to_code_points(texts: pa.Array, margin: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Pad both ends of each text with `margin`; return the concatenated code points and bounds."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    strings = [margin + text.decode(errors="replace") + margin for text in raw]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_bounds([len(text) for text in strings])


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building character property lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def lower_case(digits: bool) -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase.

    Digits are preserved if `digits` is true. All other characters map to a space.
    """
    characters = all_characters()
    token_codes = np.flatnonzero(
        np.char.isalnum(characters) if digits else np.char.isalpha(characters)
    )
    table = np.full(len(characters), SPACE, np.uint32)
    table[token_codes] = [ord(chr(code).lower()[0]) for code in token_codes.tolist()]
    return table
