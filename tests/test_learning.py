"""Tests for ML models, evaluated on held-out rows or against a single-node reference."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from obralens.learning import models, themes
from obralens.operators.clustering import init_centroids
from obralens.queries import oversight, problems
from obralens.queries.portfolio import Portfolio
from obralens.schema import CODE, PROBLEM
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    table,
    collect_sorted_tuples,
)

TEXT_VECTOR_SCHEMA = f"{PROBLEM} string, embedding array<double>"
FORM_SCHEMA = "row_no bigint, avance_ejecucion double, avance_fisico double"


def l2_normalise(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=-1, keepdims=True)


def directions(data_dir: str) -> dict[str, np.ndarray]:
    rows = run_reference_sql(data_dir, "problem_text_vectors")
    return {
        row[PROBLEM]: l2_normalise(row["embedding"])
        for row in rows
        if any(row["embedding"] or [])
    }


@pytest.fixture(params=["sample", "odd"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_topics_are_independent_of_partitioning(spark, sample_dir):
    vectors_df = problems.problem_text_vectors(spark, sample_dir)
    single_partition_df, multi_partition_df = (
        themes.discover_topics(vectors_df.repartition(n)) for n in (1, 7)
    )
    assert_same_rows(
        collect_sorted_tuples(single_partition_df),
        collect_sorted_tuples(multi_partition_df),
    )


def test_init_centroids_selects_single_outlier(spark):
    vectors_df = spark.range(50_000).selectExpr(
        f"string(id) AS {PROBLEM}",
        "if(id = 31337, array(0d, 2d), array(1d, 0d)) AS embedding",
    )
    assert init_centroids(vectors_df, PROBLEM, 12, seed=1).matrix.tolist() == [
        [1, 0],
        [0, 1],
    ]


def test_topic_discovery_runs_to_convergence(spark):
    angles = np.linspace(0, 1, 80) ** 2
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    vectors_df = table(
        spark, TEXT_VECTOR_SCHEMA, [(f"{i:02d}", list(p)) for i, p in enumerate(points)]
    )
    topics_df = themes.discover_topics(
        vectors_df.coalesce(1), max_topics=3, settled_share=0
    )
    labels = np.array([topic for _, topic, _ in collect_sorted_tuples(topics_df)])
    centroids = np.array([points[labels == topic].mean(axis=0) for topic in range(3)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_classifier_keeps_rare_words_in_large_vocabulary(spark):
    filler = " ".join(map("".join, itertools.product("bcdfghjkmpqtvwxyz", repeat=4)))
    texts = [
        f"huelga {filler}",
        f"huelga {filler}!",
        "lluvia rara",
        "pago",
        "rara",
        "nueva",
    ]
    predictions_df = models.classify_by_bag_of_words(
        table(spark, f"{PROBLEM} string", zip(texts))
    )
    unseen_row, rare_row = (
        predictions_df.where("fold = 'UNLABELLED'").orderBy(PROBLEM).collect()
    )
    assert len(set(filler.split())) > 2**16
    assert (
        rare_row.predicted_category == "TECNICO"
        and rare_row.confidence != unseen_row.confidence
    )


def test_topic_discovery_with_fewer_distinct_unit_vectors_than_topics(spark):
    rows = [
        ("a", [1.0, 0.0]),
        ("b", [5.0, 0.0]),
        ("c", [0.0, 1.0]),
        ("d", [0.0, 0.0]),
        ("e", None),
    ]
    a, b, c = (
        themes.discover_topics(table(spark, TEXT_VECTOR_SCHEMA, rows))
        .orderBy(PROBLEM)
        .collect()
    )
    assert a.topic == b.topic != c.topic and a.distance == c.distance == 0


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["lluvia", "?"], "TECNICO"),
        (["huelga", "otra"], "SOCIAL"),
        (["covid", "?"], "OTRO"),
    ],
)
def test_classifier_predicts_only_labels_seen_in_training(spark, texts, expected):
    predictions_df = models.classify_by_bag_of_words(
        table(spark, f"{PROBLEM} string", zip(texts))
    )
    assert collect_sorted_tuples(predictions_df, "predicted_category") == [
        (expected,)
    ] * len(texts)


def test_gap_coverage_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    predictions_pdf = oversight.gap_coverage_model(spark, sample_dir).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.fold == "TEST"]
    positive_scores, negative_scores = (
        test_pdf.probability[test_pdf.has_gap == label] for label in (True, False)
    )
    auc = (positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()).mean()
    assert auc >= 0.65
    assert test_pdf.probability.mean() == pytest.approx(
        test_pdf.has_gap.mean(), abs=0.07
    )


@pytest.mark.parametrize("has_gap", [True, False])
def test_gap_coverage_handles_single_class_input(spark, odd_dir, has_gap):
    projects_df = (
        Portfolio(spark, odd_dir).projects().where(isnotnull("brecha") == has_gap)
    )
    assert set(
        collect_sorted_tuples(models.estimate_gap_coverage(projects_df), "probability")
    ) == {(float(has_gap),)}


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([(1, 10.0, 40.0)], 40.0),
        ([(1, 10.0, -9.0)], 0.0),
        ([(1, 7.0, 20.0), (2, 7.0, 900.0)], 60.0),
    ],
)
def test_progress_estimate_handles_empty_or_tiny_training_set(
    spark, training, expected
):
    forms_df = table(
        spark,
        FORM_SCHEMA,
        [*training, (5, 1e300, 3.0), (6, -4.0, None), (7, None, 1.0)],
    )
    estimates = collect_sorted_tuples(
        models.estimate_physical_progress(forms_df), "estimate"
    )
    assert_same_rows(estimates, [(expected,)] * (len(training) + 2))


@pytest.mark.parametrize(
    "query",
    [
        problems.problem_anchor_refinement,
        problems.problem_topic_discovery,
        problems.problem_classifier_trained,
        oversight.gap_coverage_model,
        oversight.physical_progress_estimate,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, odd_dir, query
):
    result_df = query(spark, empty_dir)
    assert result_df.isEmpty() and result_df.dtypes == query(spark, odd_dir).dtypes
