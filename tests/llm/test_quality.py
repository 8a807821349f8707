"""Test that the quality classifier detects low-quality text without labelled negatives."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelwright.llm.positive_unlabelled import estimate_prior, minimise_risk
from funnelwright.llm.quality import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from funnelwright.llm.queries import quality_scores, read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus where every fourth text is uppercase, one repeated word or symbol-heavy."""
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: f"{text.split()[1]} " * 60,
        lambda text: text.replace(" ", "#% "),
    ]
    texts = [generate_text(rng, rng.randint(4, 12)) for _ in range(1200)]
    return documents(
        spark,
        [text if i % 4 else corruptions[i % 3](text) for i, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    trusted = corpus.filter("doc_id % 4 > 0 AND doc_id < 600")
    with_duplicates = with_conflicting_columns(corpus.union(corpus), "draw", "features")
    return train_quality_model(
        with_duplicates, trusted.union(trusted), max_training_rows=800
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_decision_boundary_of_overlapping_gaussians(prior):
    rng = np.random.default_rng(0)

    def sample_features(is_positive: np.ndarray) -> np.ndarray:
        points = (
            rng.normal(size=(len(is_positive), 4))
            + np.where(is_positive, 1, -1)[:, None]
        )
        return np.column_stack([points, np.ones(len(points))])

    true_labels = rng.random(5000) < prior
    positives = sample_features(np.ones(2000, bool))
    unlabelled = sample_features(true_labels)
    estimate = estimate_prior(positives, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.04)
    weights = minimise_risk(positives, unlabelled, estimate)
    assert np.mean((unlabelled @ weights > 0) == true_labels) > 0.96


def test_filter_drops_only_low_quality_documents(corpus, model):
    docs = with_conflicting_columns(corpus, "score")
    assert model.prior == pytest.approx(0.75, abs=0.06)
    clean = docs.filter("doc_id % 4 > 0")
    assert sorted(filter_by_quality(docs, model).collect()) == sorted(clean.collect())


def test_score_depends_only_on_text(spark, model, odd_texts):
    scored = score_quality(
        with_conflicting_columns(documents(spark, odd_texts * 2), "Score"), model
    )
    scores = [row.score for row in sorted(scored.collect())]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1] and scores[: len(odd_texts)] == scores[len(odd_texts) :]
    )


def test_scores_default_to_one_half_without_trusted_documents(spark, corpus):
    empty_df = documents(spark, [])
    for docs, trusted in (
        (corpus, documents(spark, ["a"], [None])),
        (empty_df, corpus),
    ):
        empty_model = train_quality_model(docs, trusted)
        assert {row.score for row in score_quality(corpus, empty_model).collect()} == {
            0.5
        }
    assert score_quality(empty_df, empty_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_exports, tmp_path):
    scores = quality_scores(spark, sample_exports)
    labels = read_table(spark, sample_exports, "labels")
    joined = scores.join(labels, "doc_id")
    acceptance_rates = dict(
        joined.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1

    flipped = joined.withColumn(
        "quality", F.abs(col("held_out").cast("int") - col("quality"))
    )
    flipped.select(*labels.columns).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(sample_exports / "documents.parquet")
    assert_same_rows(quality_scores(spark, tmp_path), scores)
