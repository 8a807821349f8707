"""Test language identification against a reference naive Bayes model and on held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, when

from funnelwright.llm import language
from funnelwright.llm.language import (
    Ngrams,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from funnelwright.llm.queries import language_predictions, read_table
from tests.llm.corpora import documents, with_conflicting_columns
from tests.samples import table

LABELLED = [
    ("en", "The weather is fine, and the others are with them."),
    ("en", "What they thought of this"),
    ("de", "Das Wetter ist schön, und die anderen sind nicht dabei."),
    ("ru", "Погода хорошая"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no language given"), ("digits", "123"), ("nothing", None)]
    labelled = table(spark, "lang string, text string", LABELLED + invalid_rows)
    return train_language_model(
        with_conflicting_columns(labelled, "count", "row"), Ngrams(bits=20)
    )


def ngrams(text: str) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = [
        w[i : i + n] for w in words for n in (1, 2, 3, 4) for i in range(len(w) - n + 1)
    ]
    return [gram for gram in grams if gram != " "]


def reference_posteriors(text: str, width: int) -> dict[str, float]:
    weights = {}
    for lang, prior in Counter(lang for lang, _ in LABELLED).items():
        counts = Counter(
            gram for label, doc in LABELLED if label == lang for gram in ngrams(doc)
        )
        likelihoods = [
            (counts[gram] + 0.1) / (counts.total() + 0.1 * width)
            for gram in ngrams(text)
        ]
        weights[lang] = prior * math.prod(likelihoods)
    unknown_weight = language.FOREIGN_ODDS * len(LABELLED) / width ** len(ngrams(text))
    return {
        lang: weight / (sum(weights.values()) + unknown_weight)
        for lang, weight in weights.items()
    }


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["d", "ER, 7 s", "ist", "Го", "zz"]
    for doc_id, text, lang, score in identify_languages(
        documents(spark, texts), model
    ).collect():
        expected = reference_posteriors(texts[doc_id], model.ngrams.width)
        assert (text, lang) == (texts[doc_id], max(expected, key=expected.get))
        assert score == pytest.approx(expected[lang], rel=1e-4)


def test_texts_without_letters_are_undetermined(spark, model, odd_texts):
    docs = with_conflicting_columns(
        documents(spark, ["12 + 3", *odd_texts]), "score", "lang_pred"
    )
    rows = sorted(identify_languages(docs, model).collect())
    assert [row[-2:] for row in rows[:4]] == [("und", 0)] * 4
    assert all(
        row.lang_pred in ("de", "en", "ru") and 0.3 < row.score <= 1 for row in rows[4:]
    )
    assert rows[5][1:] == rows[6][1:]


def test_long_text_is_not_truncated(spark, model):
    text = "the weather is fine " * 30_000 + "die anderen sind nicht dabei " * 90_000
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "de"


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, "lang string, text string", [("b", "x"), ("a", "x")])
    )
    actual = identify_languages(documents(spark, ["x"], [None]), tied_model)
    assert actual.collect() == [(None, "x", "a", pytest.approx(0.5))]


def test_filter_preserves_high_confidence_rows_in_requested_languages(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["with them", "nicht dabei", "中", "42", None]), "score"
    )
    assert (
        sorted(filter_by_language(docs, model).collect()) == sorted(docs.collect())[:2]
    )
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["de"]).collect()
    ] == [1]


def test_filter_drops_scripts_absent_from_training_data(spark, sample_exports):
    corpus = read_table(spark, sample_exports, "documents")
    model = train_language_model(corpus)
    unseen_script_texts = ["Погода сегодня хорошая", "今天天气很好" * 99]
    assert (
        filter_by_language(documents(spark, unseen_script_texts), model).collect() == []
    )
    assert filter_by_language(corpus, model).count() > 0.99 * corpus.count()


def test_empty_input(spark, model):
    empty_model = train_language_model(table(spark, "lang string, text string", []))
    assert identify_languages(documents(spark, ["text"]), empty_model).first()[2:] == (
        "und",
        0,
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2 * Ngrams().width)
    with pytest.raises(ValueError, match="over 2 languages"):
        train_language_model(table(spark, "lang string, text string", LABELLED))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_exports, tmp_path
):
    docs = read_table(spark, sample_exports, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    masked = docs.withColumn("lang", when(is_held_out, "hidden").otherwise(col("lang")))
    masked.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        language_predictions(spark, tmp_path)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) == docs.filter(is_held_out).count()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows)
