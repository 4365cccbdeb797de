"""Cluster problem text embeddings to refine anchors and discover topics no category covers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from obralens.operators.clustering import Centres, fit_centroids, init_centroids
from obralens.operators.vectors import EMBEDDING_COLUMN, is_finite_nonzero
from obralens.schema import PROBLEM
from obralens.sources.storage import checkpoint_reliably, empty_table

MAX_CENTROIDS = 1_000


def refine_anchors(
    embeddings_df: DataFrame, anchors_df: DataFrame, max_iterations: int = 10
) -> DataFrame:
    """Run cosine k-means seeded with the anchors until convergence or `max_iterations`.

    `anchors_df` has `priority`, `label` and `embedding`. Returns each text with a finite, nonzero
    embedding, along with its initial and final category and its `similarity` to its final centroid.
    """
    points_df = _filter_valid_vectors(embeddings_df)
    valid_anchors = anchors_df.where(is_finite_nonzero(col(EMBEDDING_COLUMN)))
    valid_anchors = valid_anchors.orderBy("priority").limit(MAX_CENTROIDS + 1).collect()
    if len(valid_anchors) > MAX_CENTROIDS:
        raise ValueError(f"At most {MAX_CENTROIDS} anchors can be refined")
    if not valid_anchors or points_df.isEmpty():
        null_categories = (
            "string(NULL) AS first_category",
            "string(NULL) AS final_category",
        )
        return points_df.selectExpr(
            PROBLEM, *null_categories, "double(NULL) AS similarity"
        )

    initial_centroids = Centres(
        np.array([anchor.embedding for anchor in valid_anchors]), by_cosine=True
    )
    _, final_centroids = fit_centroids(
        points_df, initial_centroids, max_moves=max_iterations - 1
    )

    def lookup_category(match_col: str) -> Column:
        return get(
            lit([anchor.label for anchor in valid_anchors]), col(match_col)["centre"]
        )

    return points_df.withColumns(
        {"first": initial_centroids.nearest(), "final": final_centroids.nearest()}
    ).select(
        PROBLEM,
        lookup_category("first").alias("first_category"),
        lookup_category("final").alias("final_category"),
        col("final.cosine").alias("similarity"),
    )


def discover_topics(
    embeddings_df: DataFrame,
    max_topics: int = 12,
    settled_share: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Run k-means on unit embeddings; return each text's `topic` and `distance` to the topic mean.

    Iterates until at most `settled_share` of the texts are closer to another cluster's mean.
    """
    points_df = _filter_valid_vectors(embeddings_df)
    if points_df.isEmpty():
        return empty_table(
            embeddings_df.sparkSession, f"{PROBLEM} string, topic int, distance double"
        )
    initial_centroids = init_centroids(points_df, PROBLEM, max_topics, seed)
    centroids, cluster_means = fit_centroids(
        points_df, initial_centroids, None, settled_share
    )
    return points_df.withColumn(
        "match", centroids.nearest(measured_to=cluster_means)
    ).select(PROBLEM, col("match.centre").alias("topic"), "match.distance")


def _filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    return checkpoint_reliably(embeddings_df.select(PROBLEM, EMBEDDING_COLUMN)).where(
        is_finite_nonzero(col(EMBEDDING_COLUMN))
    )
