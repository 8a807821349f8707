"""Deduplicate passages across a corpus using sliding windows of sentences (spans).

Every span is hashed, and one global aggregation finds the first occurrence of each hash. These are
joined back to their documents, and all other spans are duplicates. The hash is never a join key, so
even a passage shared by a third of the corpus is combined before the shuffle and causes no skew.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct, xxhash64
from xxhash import xxh3_128_digest

from funnelwright.llm.batches import (
    Batches,
    sizes_to_bounds,
    map_batches,
    get_segment_ids,
    pack_binary,
    slices,
    sum_segments,
    with_computed_columns,
)
from funnelwright.llm.columns import pack_columns, unpack_columns
from funnelwright.llm.stages import stored
from funnelwright.llm.words import CJK_CHAR_BYTES, segment_words

# Sentence terminators, closing punctuation that may follow them, and clause separators.
_STOPS = list(b".!?")
_CLOSERS = list(b"\"')]")
_PAUSES = list(b",;:")
_CJK_SENTENCE_TERMINATORS = [mark.encode() for mark in "。！？"]

_MAX_DOC_ID = 2**63 - 1
_RESULT_FIELDS = {
    "n_sentences": "long",
    "removed_sentences": "long",
    "removed_chars": "long",
    "removed_spans": "array<struct<start: long, end: long>>",
}
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine when consecutive sentences form a span.

    A span needs `sentences` sentence endings and `min_words` words, which preserves short phrases
    that recur by chance. With `long_words` words it qualifies regardless of sentence count. A
    sentence ends with . ! or ? before whitespace, with 。！ or ？, or at the end of a line.
    Words are split on whitespace, except that each Chinese or Japanese character is one word.

    Sentences longer than `run_on_words` words are split into clauses of at most `clause_words`, so
    duplicates embedded in them are still detected. With the defaults, any duplicate passage of 70
    words is removed except for at most 20 words at either end. For a 50-word passage with no
    sentence ending, at most 10 words remain at either end.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    run_on_words: int = 20
    clause_words: int = 10

    def __post_init__(self):
        if not 0 < self.clause_words <= self.run_on_words:
            raise ValueError("clause_words must be from 1 to run_on_words")


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), report: bool = True
) -> DataFrame:
    """Remove duplicate spans from each `text`, keeping their first occurrence in the corpus.

    Spans are compared ignoring whitespace. Occurrences are ordered by `doc_id`, then by position in
    the document. Every row is returned: null text stays null, and fully duplicated text becomes
    empty. `report` adds or replaces the columns `n_sentences`, `removed_sentences`, `removed_chars`
    and `removed_spans` (character offsets into the original text). Both sentence counts treat each
    clause of a run-on sentence as a sentence.

    Null ids sort last. Different texts with the same id are ordered by their xxhash64. Rows with
    the same id and text are treated as one document and get the same result.
    """
    doc_key = (
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("id"),
        xxhash64("text").alias("version"),
    )
    spans = map_batches(
        docs.select(*doc_key, "text"),
        partial(_hash_spans, rule),
        "id long, version long, span int, high long, low long",
    )
    first_occurrence = F.min(struct("id", "version", "span")).alias("first")
    # Materialise here to release the shuffle files for the hashes before the texts are shuffled.
    first_spans = (
        stored(
            spans.groupBy("high", "low").agg(first_occurrence).select("first.*"),
            "first-spans",
        )
        .groupBy("id", "version")
        .agg(collect_list("span").alias("firsts"))
    )
    report_columns = list(_RESULT_FIELDS) if report else []
    input_df = docs.drop(*report_columns)
    row_without_text = pack_columns(input_df).withField(
        f"_{input_df.columns.index('text')}", lit("")
    )
    joined_df = input_df.select(*doc_key, "text", row_without_text.alias("row")).join(
        first_spans, ["id", "version"], "left"
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in ({"text": "string"} | _RESULT_FIELDS).items()
    )
    deduped_df = with_computed_columns(
        joined_df,
        ["text", "firsts"],
        partial(_remove_spans, rule),
        schema,
        drop=["firsts"],
    )
    columns = zip(input_df.columns, unpack_columns("row", input_df))
    return deduped_df.select(
        *("text" if name == "text" else column for name, column in columns),
        *report_columns,
    )


class _Spans:
    """Sentence and span boundaries for a batch of texts.

    Sentence i (or a clause of a run-on sentence) covers words edges[i] to edges[i + 1]. Span j
    covers sentences starts[j] to ends[j]. Spans are the shortest qualifying windows that start or
    end at each sentence. They cover any longer window, so a duplicate passage is removed in full.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = segment_words(texts)
        is_end = self._ends_sentence()
        self.edges = np.append(
            0, np.flatnonzero(is_end | self._ends_clause(is_end, rule)) + 1
        )
        self.sentence_bounds = np.searchsorted(self.edges, self.words.bounds)

        text_ids = get_segment_ids(self.sentence_bounds)
        sentence_ids = np.arange(len(text_ids))
        stride = len(self.edges)
        end_counts = sizes_to_bounds(is_end[self.edges[1:] - 1])
        ends = _find_min_span_ends(self.edges, end_counts, rule)
        starts = (
            len(text_ids)
            - _find_min_span_ends(-self.edges[::-1], -end_counts[::-1], rule)[::-1]
        )
        forward_keys = (sentence_ids * stride + ends)[
            ends <= self.sentence_bounds[text_ids + 1]
        ]
        backward_keys = (starts * stride + sentence_ids + 1)[
            starts >= self.sentence_bounds[text_ids]
        ]
        span_keys = np.sort(np.append(forward_keys, backward_keys))
        self.starts, self.ends = np.divmod(
            span_keys[np.diff(span_keys, prepend=-1) > 0], stride
        )
        self.bounds = np.searchsorted(self.starts, self.sentence_bounds)

    def _ends_sentence(self) -> np.ndarray:
        data, ends = self.words.symbols, self.words.ends
        last_byte = data[ends - 1]
        prev_byte = data[np.maximum(ends - 2, self.words.starts)]
        is_end = np.isin(last_byte, _STOPS) | (
            np.isin(last_byte, _CLOSERS) & np.isin(prev_byte, _STOPS)
        )
        cjk_candidates = np.flatnonzero(
            (ends - self.words.starts == CJK_CHAR_BYTES) & (last_byte >= 0x80)
        )
        chars = data[
            self.words.starts[cjk_candidates, None] + np.arange(CJK_CHAR_BYTES)
        ].view(f"S{CJK_CHAR_BYTES}")
        is_end[cjk_candidates] = np.isin(chars.ravel(), _CJK_SENTENCE_TERMINATORS)
        line_breaks = np.searchsorted(ends, np.flatnonzero(data == ord("\n")), "right")
        breaks = np.append(line_breaks, self.words.bounds)
        is_end[breaks[breaks > 0] - 1] = True
        return is_end

    def _ends_clause(self, is_end: np.ndarray, rule: SpanRule) -> np.ndarray:
        """Mark a clause boundary in each window of `clause_words` words in run-on sentences.

        Punctuation is preferred, then the word with the lowest hash. Boundaries are content-defined,
        so a passage is split the same way wherever it appears.
        """
        sentence_lengths = np.diff(np.flatnonzero(is_end), prepend=-1)
        run_on_indices = np.flatnonzero(
            np.repeat(sentence_lengths > rule.run_on_words, sentence_lengths)
        )
        is_clause_end = np.zeros_like(is_end)
        if len(run_on_indices):
            is_separator = np.isin(
                self.words.symbols[self.words.ends[run_on_indices] - 1], _PAUSES
            )
            priority = np.select(
                [is_end[run_on_indices], is_separator], [0, 1], 2
            ).astype(np.uint64)
            rank = priority << 62 | self.words.hashes()[run_on_indices] >> 2
            best_offsets = sliding_window_view(rank, rule.clause_words).argmin(axis=1)
            is_clause_end[
                run_on_indices[np.arange(len(best_offsets)) + best_offsets]
            ] = True
        return is_clause_end

    def hashes(self) -> np.ndarray:
        """Return the 128-bit hash of each span's words as a row of two int64 values."""
        word_bytes = self.words.symbols[self.words.inside].tobytes()
        offsets = sizes_to_bounds(self.words.ends - self.words.starts)[self.edges]
        ranges = zip(offsets[self.starts].tolist(), offsets[self.ends].tolist())
        digests = b"".join(
            [xxh3_128_digest(word_bytes[start:end]) for start, end in ranges]
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)

    def byte_ranges(
        self, text_idx: int, is_removed: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the byte ranges to delete from one text.

        Each range covers consecutive removed sentences and the whitespace on one side. The side
        with more newlines is kept so that the surrounding lines are not joined.
        """
        words = self.words
        first_sentence = self.sentence_bounds[text_idx]
        mask = is_removed[first_sentence : self.sentence_bounds[text_idx + 1]]
        run_bounds = self.edges[
            first_sentence + np.flatnonzero(np.diff(mask, prepend=False, append=False))
        ]
        ranges = []
        for start_word, end_word in run_bounds.reshape(-1, 2):
            is_prefix = start_word == words.bounds[text_idx]
            is_suffix = end_word == words.bounds[text_idx + 1]
            start = words.starts[start_word]
            end = words.ends[end_word - 1]
            padded_start = (
                words.text_bounds[text_idx] if is_prefix else words.ends[start_word - 1]
            )
            padded_end = (
                words.text_bounds[text_idx + 1] if is_suffix else words.starts[end_word]
            )
            newlines_before = words.symbols[padded_start:start].tobytes().count(b"\n")
            newlines_after = words.symbols[end:padded_end].tobytes().count(b"\n")
            if is_prefix or is_suffix:
                ranges.append((padded_start, padded_end))
            elif newlines_after > newlines_before:
                ranges.append((padded_start, end))
            else:
                ranges.append((start, padded_end))
        return ranges


def _find_min_span_ends(
    edges: np.ndarray, end_counts: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the end index of the shortest qualifying span that starts at each sentence.

    Sentence i is preceded by edges[i] words and end_counts[i] sentence endings.
    """
    min_words_end, long_words_end = (
        np.searchsorted(edges, edges[:-1] + n_words)
        for n_words in (rule.min_words, rule.long_words)
    )
    min_sentences_end = np.searchsorted(end_counts, end_counts[:-1] + rule.sentences)
    return np.minimum(np.maximum(min_sentences_end, min_words_end), long_words_end)


def _hash_spans(rule: SpanRule, batches: Batches) -> Batches:
    for batch in slices(batches, "text"):
        spans = _Spans(batch["text"], rule)
        text_ids, (high, low) = get_segment_ids(spans.bounds), spans.hashes().T
        span_indices = (np.arange(len(text_ids)) - spans.bounds[text_ids]).astype(
            np.int32
        )
        doc_key = {name: batch[name].take(text_ids) for name in ("id", "version")}
        yield pa.record_batch(
            doc_key | {"span": span_indices, "high": high, "low": low}
        )


def _remove_spans(rule: SpanRule, texts: pa.Array, firsts: pa.Array) -> list:
    spans = _Spans(texts, rule)
    is_duplicate = np.ones(len(spans.starts), bool)
    n_first_spans = firsts.value_lengths().fill_null(0).to_numpy()
    is_duplicate[
        np.repeat(spans.bounds[:-1], n_first_spans) + firsts.flatten().to_numpy()
    ] = False
    start_counts = np.bincount(spans.starts[is_duplicate], minlength=len(spans.edges))
    end_counts = np.bincount(spans.ends[is_duplicate], minlength=len(spans.edges))
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = sum_segments(is_removed, spans.sentence_bounds)

    data = spans.words.symbols
    bounds = spans.words.text_bounds
    keep_mask = np.ones(len(data), bool)
    removed_spans = [[] for _ in range(len(texts))]
    for text_idx in np.flatnonzero(n_removed):
        text_start = bounds[text_idx]
        char_offsets = sizes_to_bounds(
            data[text_start : bounds[text_idx + 1]] & 0xC0 != 0x80
        )
        for start, end in spans.byte_ranges(text_idx, is_removed):
            keep_mask[start:end] = False
            removed_spans[text_idx].append(
                (char_offsets[start - text_start], char_offsets[end - text_start])
            )
    sizes = [
        np.count_nonzero(keep_mask[start:end])
        for start, end in pairwise(bounds.tolist())
    ]
    cleaned = pack_binary(data[keep_mask], sizes_to_bounds(sizes)).view(pa.string())
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return [
        cleaned.take(pa.array(np.arange(len(texts)), mask=is_null)),
        np.diff(spans.sentence_bounds),
        n_removed,
        pa.array(
            [sum(end - start for start, end in ranges) for ranges in removed_spans],
            pa.int64(),
        ),
        pa.array(removed_spans, _SPAN_LIST_TYPE),
    ]
