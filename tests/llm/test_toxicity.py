"""Tests for ordinal regression on known parameters and the severity model on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from obralens.llm import queries
from obralens.llm.corpus import read_corpus
from obralens.llm.ordinal import SparseRows, fit_ordinal
from obralens.llm.toxicity import TrainingConfig, fit_to_flags, fit_to_grades
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import column, get_physical_plan, table, collect_sorted_tuples

# Synthetic insults indexed by severity grade, from none to most severe.
INSULTS = ("", "blah", "grrk", "zzzt")


def make_graded_text(seed: int, grade: int) -> str:
    return f"{prose(seed, random.Random(seed).randint(40, 60), 200)} {INSULTS[grade].upper()}!"


@pytest.fixture(scope="module")
def graded_model(spark):
    docs_df = documents(
        spark,
        [make_graded_text(seed, seed % 4) for seed in range(600)] + EDGE_CASE_TEXTS,
    )
    grades = [(seed, seed % 4) for seed in range(600)]
    grades += [(3, 0), (None, 3), (0, None), (4, 9), (600, 0), (601, 0), (10**6, 3)]
    labels_df = table(spark, "doc_id bigint, grade int", grades)
    return fit_to_grades(
        with_conflicting_columns(docs_df.union(docs_df)),
        labels_df,
        TrainingConfig(n_grades=4),
    )


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    weights = [4.0, -2.0, 0.0]
    thresholds = [-0.5, 1.0, 3.0]
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)
    model = fit_ordinal(features, grades, n_grades=4, ridge=1e-6)
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_held_out_grades(spark, graded_model):
    grades = [seed % 4 for seed in range(100)]
    texts = [make_graded_text(1_000 + seed, grade) for seed, grade in enumerate(grades)]
    scored_df = graded_model.score(documents(spark, texts))
    assert "Exchange" not in get_physical_plan(scored_df)
    assert column(scored_df, "grade", by="doc_id") == grades
    for row in scored_df.collect():
        assert min(row.grade_probabilities) >= 0 and row.toxic == (row.grade > 0)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, range(4))
        )


def test_scoring_keeps_edge_case_rows_and_does_not_truncate_long_texts(
    spark, graded_model
):
    long_text = prose(1, 100_000, 200)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, long_text + " zzzt" * 100]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(None, text) for text in texts])
    )
    assert [row.toxic for row in graded_model.score(docs_df).collect()] == [
        False
    ] * 14 + [True]
    assert graded_model.score(documents(spark, [])).isEmpty()


def test_keeps_weakest_predictive_term_in_large_vocabulary(spark):
    long_toxic_text = prose(1, 20_000)
    texts = [f"{long_toxic_text} n{i}" for i in range(20)] + [
        f"zzzt n{i}" for i in range(8)
    ]
    train_df = documents(spark, texts + [f"fine n{i}" for i in range(60)])
    model = fit_to_flags(
        train_df, train_df.selectExpr("doc_id", "doc_id < 28 AS toxic")
    )
    assert len(model.terms.hashes) > 4_000
    assert collect_sorted_tuples(
        model.score(documents(spark, ["fine", "zzzt"])), "doc_id", "toxic"
    ) == [
        (0, False),
        (1, True),
    ]


@pytest.mark.parametrize("flags", [[], [(0, 0)], [(0, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, flags):
    docs_df = documents(spark, ["zzzt"])
    model = fit_to_flags(docs_df, table(spark, "doc_id bigint, toxic int", flags))
    assert collect_sorted_tuples(model.score(docs_df), "toxic") == [(False,)]


def test_recall_and_false_positive_rate_on_held_out_sample(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    docs_df, labels_df = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    scored_df = fit_to_flags(docs_df, labels_df.where(~is_held_out)).score(docs_df)
    eval_df = scored_df.join(
        labels_df.where(is_held_out).selectExpr("doc_id", "toxic AS label"), "doc_id"
    )
    toxic_rate_by_label = dict(
        eval_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert toxic_rate_by_label[1] >= 0.95 and toxic_rate_by_label[0] <= 0.01


def test_scores_severity_for_every_sample_document(spark, sample_dir):
    result = queries.toxicity_severity(spark, sample_dir).toPandas()
    assert len(result) == read_corpus(spark, sample_dir, "documents").count()
    assert result.expected_severity.between(0, 2).all() and set(result.grade) == {
        0,
        1,
        2,
    }
