"""Test the pipeline on a synthetic corpus with one kind of defect injected for each stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from funnelwright.llm.queries import read_table
from funnelwright.llm.stages import stored
from funnelwright.llm.tokens import BYTE_LEVEL_VOCABULARY
from tests.llm.corpora import reference_token_ids, generate_text, unpacked

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "component_id",
    "n_sentences",
    "ids",
    "row",
    "version",
)
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


def write_corpus(corpus_dir, texts: list, ids=None, lang: str | None = "xx"):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang}
        | dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), corpus_dir / "documents.parquet")
    labels = pa.table({"doc_id": range(200), "quality": [1, 1, 1, None] * 50})
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return corpus_dir


def collect_stage_results(spark, corpus_dir) -> list[list]:
    docs = read_table(spark, corpus_dir, "documents")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, corpus_dir), name)
        results.append(docs.orderBy(*docs.columns[:2]).collect())
    return results


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, 14) for _ in range(300)]
    unique_text = generate_text(rng, 9)
    no_language = ["12 34", None, ""]
    low_quality = [generate_text(rng, 9).upper() for _ in range(50)]
    duplicates = [clean[0], clean[1] + " One more."]
    with_repeated_span = f"{unique_text} {clean[2][: clean[2].index('.', 300) + 1]}"
    texts = [*clean, with_repeated_span, *duplicates, *low_quality, *no_language]

    *filtered, span_deduped, pieces = collect_stage_results(
        spark, write_corpus(tmp_path, texts)
    )
    assert [[row.text for row in rows] for rows in filtered] == [
        texts[:353],
        texts[:303],
        texts[:301],
    ]
    assert [row[1:] for row in span_deduped] == [
        (text, "xx", len(text), *CONFLICTING_COLUMNS) for text in (*clean, unique_text)
    ]
    expected = [
        token
        for ids in reference_token_ids(BYTE_LEVEL_VOCABULARY, [*clean, unique_text])
        for token in (*ids, 0)
    ]
    assert [token for piece in pieces for token in unpacked(piece.ids)] == expected


@pytest.mark.parametrize("lang", ["xx", None])
def test_edge_case_rows_produce_unique_doc_ids(spark, odd_texts, tmp_path, lang):
    ids = [*range(1000, 1000 + len(odd_texts))] * 2 + [None]
    *_, pieces = collect_stage_results(
        spark, write_corpus(tmp_path, [*odd_texts * 2, "No id"], ids, lang)
    )
    doc_id_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert set(doc_id_counts.values()) == {1}
    assert 1004 in doc_id_counts and not {None, 1000, 1005} & set(doc_id_counts)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
