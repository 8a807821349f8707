"""Test span deduplication against a brute-force search of all sentence spans."""

import random
from collections import Counter
from itertools import combinations

import pytest

from funnelwright.llm.queries import span_dedup
from funnelwright.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words


def run_span_removal(spark, texts, ids=None, rule=SpanRule()) -> list[str]:
    rows = (
        remove_repeated_spans(documents(spark, texts, ids), rule)
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows]


def test_removed_sentences_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=7, long_words=12)
    sentence_pool = [
        " ".join(words(rng, size)) + "." for size in (1, 1, 2, 2, 3, 4, 5, 6, 9, 13)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(120)]

    seen, expected = set(), []
    for sentences in corpus:
        removed = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            size = len((span := " ".join(sentences[start:end])).split())
            if span in seen and (size >= 12 or size >= 7 and end - start >= 3):
                removed.update(range(start, end))
            seen.add(span)
        expected.append(
            " ".join(s for i, s in enumerate(sentences) if i not in removed)
        )
    assert run_span_removal(spark, list(map(" ".join, corpus)), rule=rule) == expected


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 7)
    halves = [(generate_text(rng, 3), generate_text(rng, 3)) for _ in range(90)]
    texts = [
        f"{a} {b}" if i % 3 else f"{a} {passage} {b}" for i, (a, b) in enumerate(halves)
    ]
    assert run_span_removal(spark, texts) == [texts[0], *map(" ".join, halves[1:])]


def test_ignores_whitespace_differences_and_preserves_line_breaks(spark):
    passage = generate_text(random.Random(2), 3)
    texts = [
        passage,
        f"Café. {passage.replace(' ', '  ')}\nEnd",
        f"Title\n{passage} Bye",
        passage,
    ]
    rows = sorted(remove_repeated_spans(documents(spark, texts)).collect())
    assert [row.text for row in rows] == [passage, "Café.\nEnd", "Title\nBye", ""]
    assert rows[1][2:] == (5, 3, len(texts[1]) - 9, [(5, len(texts[1]) - 4)])


def test_detects_passage_in_run_on_sentence_at_comma_boundaries(spark):
    rng = random.Random(3)
    passage = ", ".join(" ".join(words(rng, 10)) for _ in range(6))
    texts = [" ".join([*words(rng, 20), passage, *words(rng, 20)]) for _ in range(2)]
    first, second = (text.split() for text in run_span_removal(spark, texts))
    assert (len(first), len(second)) == (100, 55)
    assert second[:20] + second[-20:] == texts[1].replace(passage, "").split()


@pytest.mark.parametrize(
    "size, stops, margin", [(50, 0, 10), (70, 0.04, 20), (70, 0.15, 20)]
)
def test_removes_repeated_passage_at_any_offset(spark, size, stops, margin):
    rng = random.Random(5)

    def make_words(prefix: str, count: int) -> list[str]:
        punctuation = rng.choices([".", ",", ""], [stops, 0.05, 1], k=count)
        return [
            f"{prefix}-{position}{mark}" for position, mark in enumerate(punctuation)
        ]

    passages = [make_words(f"quoted{i}", size) for i in range(200)]
    parts = [
        (
            make_words(f"before{i}", rng.randrange(30)),
            quote,
            make_words(f"after{i}", rng.randrange(30)),
        )
        for i, quote in enumerate(passages * 2)
    ]
    texts = [" ".join(before + passage + after) for before, passage, after in parts]
    results = run_span_removal(spark, texts)
    assert results[:200] == texts[:200]
    for text, (before, passage, after) in zip(results[200:], parts[200:]):
        assert set(text.split()).isdisjoint(passage[margin:-margin])
        assert [word for word in text.split() if word not in passage] == before + after


def test_clauses_in_short_phrase_do_not_count_as_sentences(spark):
    rng = random.Random(6)
    phrase = ", ".join(" ".join(words(rng, 4)) for _ in range(7))
    texts = [" ".join([*words(rng, 20), phrase, *words(rng, 20)]) for _ in range(20)]
    assert run_span_removal(spark, [*texts, phrase, phrase]) == [*texts, phrase, phrase]


def test_removes_whole_cjk_sentences_without_separating_spaces(spark):
    rng = random.Random(7)

    def make_sentences(count: int) -> str:
        """Generate synthetic sentences of random CJK ideographs."""
        samples = (
            map(chr, rng.choices(range(0x4E00, 0x9FA5), k=12)) for _ in range(count)
        )
        return "".join(
            "".join(characters) + rng.choice("。！？") for characters in samples
        )

    passage = make_sentences(4)
    short = make_sentences(2)
    before = make_sentences(2)
    after = make_sentences(1)
    texts = [short + make_sentences(1) + passage, before + passage + after + short]
    first, second = sorted(remove_repeated_spans(documents(spark, texts)).collect())
    assert (first.text, second.text) == (texts[0], before + after + short)
    assert second[2:] == (9, 4, 52, [(26, 78)])


def test_collapses_long_run_of_repeated_word(spark):
    assert run_span_removal(spark, ["Hello. " + "again " * 5000 + "\nBye."]) == [
        "Hello. again \nBye."
    ]


def test_rejects_clause_words_above_run_on_words():
    with pytest.raises(ValueError, match="clause_words"):
        SpanRule(run_on_words=5)


def test_preserves_edge_case_texts_and_extra_columns(spark, odd_texts):
    docs = with_conflicting_columns(
        documents(spark, odd_texts), "id", "row", "firsts", "n_sentences"
    )
    assert sorted(remove_repeated_spans(docs, report=False).collect()) == sorted(
        docs.collect()
    )
    assert sorted(remove_repeated_spans(docs).collect())[-1].n_sentences == 25_000


def test_null_ids_rank_last_and_identical_rows_get_same_result(spark):
    passage = generate_text(random.Random(4), 4)
    assert run_span_removal(spark, [passage] * 3, [None, 9, 9]) == [
        "",
        passage,
        passage,
    ]
    same_id_texts = run_span_removal(spark, [passage, f"{passage} More."], [1, 1])
    assert sum(passage in text for text in same_id_texts) == 1


def test_empty_input_and_null_text(spark):
    assert run_span_removal(spark, []) == []
    assert run_span_removal(spark, [None]) == [None]


def test_removes_duplicates_and_keeps_originals_in_sample_corpus(
    spark, sample_exports, sample_texts
):
    def extract_shingles(text: str) -> list[tuple]:
        tokens = text.split()
        return [tuple(tokens[i : i + 20]) for i in range(len(tokens) - 19)]

    shingle_counts, seen_texts = Counter(), set()
    for row in sorted(span_dedup(spark, sample_exports).collect()):
        text = sample_texts[row.doc_id]
        shingle_counts.update(extract_shingles(text))
        assert len(text) - len(row.text) == row.removed_chars
        if all(shingle_counts[shingle] == 1 for shingle in extract_shingles(text)):
            assert row.text == text
        if text in seen_texts and len(text.split()) >= 30:
            assert row.text == ""
        seen_texts.add(text)
