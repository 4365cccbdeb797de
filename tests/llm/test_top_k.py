"""Tests for exact top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from obralens.llm.top_k import SearchConfig, exact_top_k, quantise
from tests.llm.corpus import with_conflicting_columns
from tests.support import table, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def expected_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(k=3, n_slices=4, list_depth=1, block_rows=25),
        SearchConfig(k=900),
    ],
)
def test_matches_brute_force_with_ties_duplicates_and_edge_case_vectors(spark, search):
    rng = random.Random(2)
    vectors = [[rng.randint(-3, 3) for _ in range(9)] for _ in range(500)]
    vectors += [[3] * 9] * 200 + [
        [0] * 9,
        [],
        [5],
        [-9] * 9,
        [2**31 + 1, 1],
        [2**31 + 1, 2],
    ]
    rows = list(zip(rng.sample(range(-900, 900), len(vectors)), vectors))
    queries = [*rows[::20], *rows[-5:]]
    queries = list(dict(queries).items())
    result_df = exact_top_k(
        table(spark, VECTOR_SCHEMA, queries), table(spark, VECTOR_SCHEMA, rows), search
    )
    assert collect_sorted_tuples(result_df) == expected_top_k(queries, rows, search.k)


def test_finds_candidate_not_ranked_first_in_any_dimension(spark):
    skewed_rows = [
        (vec_id, [10, -9] if vec_id % 2 else [-9, 10]) for vec_id in range(1, 400)
    ]
    candidates_df = table(spark, VECTOR_SCHEMA, [*skewed_rows, (400, [1, 1])])
    result_df = exact_top_k(
        table(spark, VECTOR_SCHEMA, [(0, [1, 1])]),
        candidates_df,
        SearchConfig(k=1, list_depth=1),
    )
    assert collect_sorted_tuples(result_df) == [(0, 1, 400, 2)]


def test_handles_invalid_rows_duplicate_ids_and_empty_inputs(spark):
    rows = [(1, [1]), (2, [2]), (2, [2]), (2, [7])]
    rows += [(None, [9]), (3, None), (4, [None]), (5, [2**40])]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    assert collect_sorted_tuples(exact_top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
    ]
    assert exact_top_k(vectors_df, vectors_df.limit(0)).isEmpty()
    assert exact_top_k(vectors_df.limit(0), vectors_df).isEmpty()


def test_quantise_floors_components_and_nulls_invalid_values(spark):
    floats_df = table(
        spark, "v array<float>", [([0.5, -0.001, math.nan, -math.inf, 3e38, None],)]
    )
    assert floats_df.select(quantise("v", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
