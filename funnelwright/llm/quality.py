"""Score document quality with a model trained on trusted documents and the unlabelled corpus.

No negative labels are needed: documents unlike the trusted ones are treated as low quality.
Features are computed on the executors for a bounded sample of each set. The model is fitted on
those samples and then scores every document without a shuffle.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from funnelwright.llm.batches import (
    flatten_binary,
    get_segment_ids,
    pack_binary,
    sum_segments,
    filter_by_text,
    with_computed_columns,
)
from funnelwright.llm.positive_unlabelled import estimate_prior, minimise_risk, sigmoid
from funnelwright.llm.words import all_characters, to_code_points, split_on_whitespace

MAX_TRAINING_ROWS = 20_000
WORD_BUCKETS = 256

# Character classes. _MARK is common prose punctuation; any other punctuation is a _SYMBOL.
_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _BLANK, _LINE_END, _MARK = range(7)
_PUNCTUATION = ".,;:?'\"()-’“”。，、"
_WORD_LENGTH_EDGES = (4, 8, 16)

# Added to the denominator of each ratio so that short texts do not produce extreme values.
_SMOOTHING = 10


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `extract_text_features`, with its assumed fraction of good documents."""

    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where 0.5 or more means it resembles the trusted texts."""
        return sigmoid(
            (extract_text_features(texts) * self.weights).sum(axis=1) + self.intercept
        )


def train_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train a model with the documents in `trusted_ids` as positives and all `docs` as unlabelled.

    Each set is sampled by hash to at most `max_training_rows` distinct non-null `doc_id` values. If
    either sample has fewer than two, training is skipped and every text scores 0.5.
    """
    ids = docs.select("doc_id").dropna()
    positive_ids = ids.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    # At most 2 * max_training_rows rows, so the sample is safe to broadcast and collect.
    sampled_ids = _sample_ids(positive_ids, max_training_rows, True).union(
        _sample_ids(ids, max_training_rows, False)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    examples = (
        with_computed_columns(
            texts, ["text"], _extract_packed_features, "features binary", drop=["text"]
        )
        .groupBy("is_trusted", "draw")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("is_trusted", "descending"), ("draw", "ascending")])
    )
    n_trusted = int(examples["is_trusted"].to_numpy().sum())
    if min(n_trusted, len(examples) - n_trusted) < 2:
        return QualityModel(np.zeros(1), intercept=0.0, prior=1.0)
    return _fit_model(
        flatten_binary(examples["features"], np.float32)[0].reshape(len(examples), -1),
        n_trusted,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the quality score of each row's full `text`.

    The score depends only on the text, so duplicates score the same. Null text is treated as empty.
    """
    return with_computed_columns(
        docs, ["text"], lambda texts: [model.score(texts)], "score double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return filter_by_text(docs, lambda texts: model.score(texts) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text of character class, word length, repetition and word features.

    The last WORD_BUCKETS columns are the square roots of the hashed words' relative frequencies.
    """
    code_points, bounds = to_code_points(texts)
    words = split_on_whitespace(texts)
    hashes, vocab_indices = words.vocabulary()
    length_bins = np.digitize(words.ends - words.starts, _WORD_LENGTH_EDGES)
    buckets = (hashes % WORD_BUCKETS).astype(np.intp).take(vocab_indices)
    return np.column_stack(
        [
            _compute_class_frequencies(
                _build_character_class_table().take(code_points), bounds, _MARK + 1
            ),
            _compute_class_frequencies(
                length_bins, words.bounds, len(_WORD_LENGTH_EDGES) + 1
            ),
            *_compute_repetition_ratios(hashes.take(vocab_indices), words.bounds),
            np.sqrt(_compute_class_frequencies(buckets, words.bounds, WORD_BUCKETS)),
        ]
    ).astype(np.float32)


def _compute_class_frequencies(
    classes: np.ndarray, bounds: np.ndarray, n_classes: int
) -> np.ndarray:
    sizes = np.diff(bounds)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes) + classes
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return counts / (sizes[:, None] + _SMOOTHING)


def _compute_repetition_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Return each text's ratios of consecutive duplicate words and of repeated word trigrams."""
    text_ids = get_segment_ids(bounds)
    positions = np.arange(len(hashes)) - bounds[text_ids]
    lag1, lag2 = (np.roll(hashes, lag) * (positions >= lag) for lag in (1, 2))
    trigrams = np.sort(
        text_ids.astype(np.uint64) << 40 | (hashes + 3 * lag1 + 9 * lag2) >> 24
    )
    repeat_masks = (
        hashes == lag1,
        (trigrams == np.roll(trigrams, 1)) & (positions > 0),
    )
    return [
        sum_segments(mask, bounds) / (np.diff(bounds) + _SMOOTHING)
        for mask in repeat_masks
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    characters = all_characters()
    table = np.full(len(characters), _SYMBOL, np.uint8)
    table[np.char.isalpha(characters)] = _LETTER
    table[np.char.isupper(characters)] = _CAPITAL
    table[np.char.isdigit(characters)] = _DIGIT
    table[np.char.isspace(characters)] = _BLANK
    table[ord("\n")] = _LINE_END
    table[[ord(mark) for mark in _PUNCTUATION]] = _MARK
    return table


def _extract_packed_features(texts: pa.Array) -> list[pa.Array]:
    features = extract_text_features(texts)
    return [
        pack_binary(features.ravel(), np.arange(len(texts) + 1) * features.shape[1])
    ]


def _sample_ids(ids: DataFrame, size: int, is_trusted: bool) -> DataFrame:
    """Sample the `size` distinct ids with the lowest hashes, prefiltering to about twice that."""
    scaled_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = (
        ids.withColumn("draw", scaled_hash)
        .filter(col("draw") * ids.count() <= 2 * size)
        .distinct()
    )
    return (
        candidates.orderBy("draw").limit(size).withColumn("is_trusted", lit(is_trusted))
    )


def _fit_model(examples: np.ndarray, n_trusted: int) -> QualityModel:
    """Fit on standardised features. Word buckets stay unscaled to weigh as one feature in total."""
    mean = examples[n_trusted:].mean(axis=0)
    scale = examples[n_trusted:].std(axis=0) + 0.03
    scale[-WORD_BUCKETS:] = 1
    scaled = np.pad((examples - mean) / scale, ((0, 0), (0, 1)), constant_values=1)
    positives = scaled[:n_trusted]
    unlabelled = scaled[n_trusted:]
    prior = estimate_prior(positives, unlabelled)
    coefficients = minimise_risk(positives, unlabelled, prior).astype(np.float64)
    weights = coefficients[:-1] / scale
    return QualityModel(weights, float(coefficients[-1] - weights @ mean), prior)
