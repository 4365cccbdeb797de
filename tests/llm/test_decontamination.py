"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import pytest

from obralens.llm.decontamination import WORD_PATTERN, find_contamination
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import sort_rows, get_physical_plan, table, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"


def expected_contamination(
    rows: list[tuple], items: list[tuple], window_words: int
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            ngram_index.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    expected = []
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
                bool(matched_positions),
            )
        )
    return sort_rows(expected)


@pytest.mark.parametrize("max_window_bytes", [300, 10**6])
def test_edge_case_rows_match_reference_with_one_or_more_automata(
    spark, max_window_bytes
):
    items = [
        (item_id, prose(item_id, 9, n_distinct=5)) for item_id in (2, 9, 10, 11, 11)
    ]
    items += [
        (20, "ÑANDÚ"),
        (21, "Here; ISN'T"),
        (22, None),
        (23, "?!"),
        (None, "a"),
        (2, "w1 w1"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 30, n_distinct=5) for seed in range(30))]
    rows = [*enumerate(texts), (None, prose(1, 60_000, n_distinct=6)), (4, "a")]
    result = find_contamination(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        table(spark, BENCHMARK_SCHEMA, items),
        window_words=4,
        max_window_bytes=max_window_bytes,
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_tuples(result, *columns) == expected_contamination(
        rows, items, 4
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "🙂 Él dijo:  WHAT is\n\ntwo + two? Sí -- what is two two, four."
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(1, "What is two + two?"), (1, "Four")]
    )
    result = find_contamination(documents(spark, [text]), benchmark_df)
    assert "Exchange" not in get_physical_plan(result)
    assert [text[span.start : span.end] for span in result.first().spans] == [
        "WHAT is\n\ntwo + two",
        "what is two two, four",
    ]


def test_ngrams_do_not_match_partial_words_or_across_documents(spark):
    docs_df = documents(spark, ["one", "two", "someone twofold"]).coalesce(1)
    result = find_contamination(
        docs_df, table(spark, BENCHMARK_SCHEMA, [(1, "one two")])
    )
    assert collect_sorted_tuples(result, "n_hit") == [(0,)] * 3


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
    result = find_contamination(
        documents(spark, ["a b"]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_tuples(result, "n_words", "contaminated") == [(2, False)]
