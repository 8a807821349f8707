"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and non-letters are treated as spaces, so digits, markup symbols and casing do
not affect the prediction. Training pre-aggregates the n-gram counts of labelled texts within each
task, so only the partial sums are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelwright.llm.batches import (
    Batches,
    map_batches,
    slices,
    sum_segments,
    filter_by_text,
    with_computed_columns,
)
from funnelwright.llm.words import SPACE, to_code_points, lower_case

UNDETERMINED = "und"

# Prior odds that a text is in an unknown language, modelled as a uniform n-gram distribution.
# Without this background class, any long text would be confidently assigned the closest language.
FOREIGN_ODDS = 0.01

# The matrix is broadcast, so a model with more cells than this (256 MB) is rejected.
MAX_MODEL_CELLS = 1 << 26

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Ngrams:
    """Feature hasher that maps n-grams of 1 to `longest` characters to buckets 1 to 2 ** `bits`."""

    longest: int = 4
    bits: int = 17

    @property
    def width(self) -> int:
        """The number of buckets, including bucket 0 for positions with no valid n-gram."""
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse matrix (buckets, row bounds) per n-gram length, with one row per text.

        An n-gram is valid if it contains a letter and has no interior spaces. Texts are separated
        by two spaces, so no valid n-gram spans two texts.
        """
        code_points, bounds = to_code_points(texts, margin=" ")
        size = len(code_points)
        letters = lower_case(digits=False).take(np.pad(code_points, (0, self.longest)))
        is_letter = letters != SPACE
        hashes = np.zeros(size, np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes ^ hashes >> 15) + letters[offset : offset + size]
            ) * _HASH_MULTIPLIER
            if offset < 2:
                is_valid = is_letter[:size] | is_letter[offset : offset + size]
            else:
                is_valid = np.logical_and.reduce(
                    [is_letter[i : i + size] for i in range(1, offset)]
                )
            yield (((hashes >> 32 - self.bits) + 1) * is_valid).astype(np.intp), bounds


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of bucket log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: Ngrams

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        log_joint = np.tile(self.log_priors[:, None], len(texts))
        n_ngrams = np.zeros(len(texts), np.int64)
        for buckets, bounds in self.ngrams.of(texts):
            n_ngrams += sum_segments(buckets > 0, bounds)
            for scores, log_probs in zip(log_joint, self.log_probabilities):
                scores += sum_segments(log_probs.take(buckets), bounds, np.float64)
        log_background = np.log(FOREIGN_ODDS) - n_ngrams * np.log(self.ngrams.width)
        posterior = np.exp(
            log_joint.max(axis=0) - np.logaddexp.reduce([*log_joint, log_background])
        )
        best_indices = np.where(
            n_ngrams > 0, log_joint.argmax(axis=0), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(
            best_indices
        ), posterior * (n_ngrams > 0)


def train_language_model(
    labelled: DataFrame, ngrams: Ngrams = Ngrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`.

    Rows are not deduplicated. A language whose texts contain no letters is excluded from the model.
    """
    labelled = labelled.filter(col("lang").isNotNull()).select("lang", "text")
    max_languages = MAX_MODEL_CELLS // ngrams.width
    doc_counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer bits per n-gram than {ngrams.bits}"
        )
    languages = sorted(doc_counts)

    counts = np.zeros((len(languages), ngrams.width), np.float32)
    for batch in _count_ngrams(labelled, languages, ngrams).toArrow().to_batches():
        counts[batch["row"].to_numpy(), batch["bucket"].to_numpy()] = batch[
            "count"
        ].to_numpy()
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    languages, counts = [languages[row] for row in nonzero_rows], counts[
        nonzero_rows
    ] + smoothing
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    log_probabilities[:, 0] = 0
    class_counts = np.array([doc_counts[language] for language in languages])
    return LanguageModel(
        languages, np.log(class_counts / class_counts.sum()), log_probabilities, ngrams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, predicted independently from each full `text`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Existing columns with either name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        ["text"],
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep the rows, unchanged, that score at least `min_score` in one of `languages` (default: any)."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    languages = list(model.languages if languages is None else languages)

    def matches_language(texts: pa.Array) -> np.ndarray:
        predictions, scores = broadcast_model.value.predict(texts)
        return np.isin(predictions.to_numpy(zero_copy_only=False), languages) & (
            scores >= min_score
        )

    return filter_by_text(docs, matches_language)


def _count_ngrams(
    labelled: DataFrame, languages: list[str], ngrams: Ngrams
) -> DataFrame:
    """Return the n-gram `count` per language and `bucket`, where `row` indexes into `languages`."""

    def count_partition(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(ngrams.width, np.int64))
        for batch in slices(batches, "text"):
            for language in batch["lang"].unique():
                for buckets, _ in ngrams.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    totals[language.as_py()] += np.bincount(
                        buckets, minlength=ngrams.width
                    )
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts[1:]).astype(np.int32) + 1
            row_indices = np.full_like(nonzero_buckets, languages.index(language))
            yield pa.record_batch(
                {
                    "row": row_indices,
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )

    partial_counts = map_batches(
        labelled, count_partition, "row int, bucket int, count long"
    )
    return partial_counts.groupBy("row", "bucket").agg(F.sum("count").alias("count"))
