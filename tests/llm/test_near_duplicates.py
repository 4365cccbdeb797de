"""Tests for near-duplicate detection against a brute-force all-pairs similarity comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from obralens.llm.corpus import saved
from obralens.llm.minhash import (
    SimilarityConfig,
    TensoringConfig,
    shingle_set,
    minhash_sketch,
)
from obralens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from obralens.llm.prefix_filter import find_prefix_candidates
from obralens.operators import joins
from tests import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import table, collect_sorted_tuples


def shingles(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def links(shingle_sets: list[set]) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 7 * len(a & b) >= 3 * (len(a) + len(b))
    }


def expected_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for group in brute_force.components(
            range(len(shingle_sets)), links(shingle_sets)
        )
        for doc_id in group
    )


def make_texts_with_shared_passage(n_texts: int) -> list[str]:
    """Append unique suffixes to a shared passage; only short suffixes yield near duplicates."""
    return [f"{prose(0, 64)} {prose(1_000 + i, 4 + i % 40)}" for i in range(n_texts)]


def test_groups_match_reference_for_chains_dense_clusters_and_edge_cases(at_scale):
    rng = random.Random(1)
    base_words = prose(7, 400).split()
    chained_texts = [
        " ".join(base_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    mutated_texts = [
        " ".join(
            f"x{rng.randrange(3)}" if rng.random() < 0.03 else word
            for word in base_words[:90]
        )
        for _ in range(150)
    ]
    borderline_texts = [prose(8, 34), prose(8, 44), prose(9, 34), prose(9, 45)]
    texts = [
        *chained_texts,
        *mutated_texts,
        *make_texts_with_shared_passage(150),
        *borderline_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
    ]
    texts += ["a a", "a a a a a", "a a a a a a a", prose(2, 80_000), prose(2, 70_000)]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        with_conflicting_columns(documents(at_scale, texts))
    )
    assert collect_sorted_tuples(result.drop("text_hash")) == expected_duplicate_groups(
        texts
    )


def test_groups_match_reference_when_candidates_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 200)
    texts = [prose(seed, n_words) for seed in range(90) for n_words in (40, 40 + seed)]
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, texts)).drop("text_hash")
    ) == expected_duplicate_groups(texts)


def test_prefix_filter_prunes_most_pairs_without_false_negatives(spark):
    texts = make_texts_with_shared_passage(200)
    shingles_df = documents(spark, texts).select(
        col("doc_id").alias("node"),
        col("doc_id").alias("component"),
        shingle_set("text", 5).alias("shingles"),
    )
    candidates = collect_sorted_tuples(
        find_prefix_candidates(shingles_df, SimilarityConfig(), saved)
    )
    assert {tuple(sorted(pair)) for pair in candidates} >= links(
        list(map(shingles, texts))
    )
    assert len(candidates) < 200 * 199 / 2 / 10


def test_half_key_collisions_match_binomial_distribution(spark):
    texts = [prose(seed, n_words, 10**6) for seed in range(400) for n_words in (34, 44)]
    sketches_df = documents(spark, texts).select(
        "doc_id", minhash_sketch("text", 5, TensoringConfig())["halves"]
    )
    half_keys = np.array([keys for _, keys in collect_sorted_tuples(sketches_df)])
    n_collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert n_collisions.mean() == pytest.approx(24 * 0.75**3, rel=0.05)
    assert n_collisions.var() == pytest.approx(24 * 0.75**3 * (1 - 0.75**3), rel=0.25)
    assert n_collisions.min() >= 2 and TensoringConfig().miss_rate(0.75) < 1e-4


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (2, "b"), (None, "b"), (None, "c"), (3, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "id") == [
        (None, "c", "id"),
        (1, "a", "id"),
        (2, "b", "id"),
        (3, None, "id"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
