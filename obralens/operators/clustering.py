"""K-means (Lloyd's algorithm) on unit vectors, with supplied or deterministic initial centroids.

MLlib's k-means does not accept initial centroids, and its initialisation depends on partitioning.
In each iteration here, tasks pre-aggregate their vectors per centroid and shuffle only those sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log, shiftrightunsigned, xxhash64

from obralens.operators.shaping import filter_without_pushdown
from obralens.operators.vectors import (
    EMBEDDING_COLUMN,
    TIE_TOLERANCE,
    argmax_with_tolerance,
    to_matrix,
    normalise_rows,
)


@dataclass(frozen=True)
class Centres:
    """Centroids stored as matrix rows, compared by cosine similarity or Euclidean distance."""

    matrix: np.ndarray
    by_cosine: bool

    def directions(self, vectors: pa.ListArray) -> np.ndarray:
        """Normalise a batch of vectors to unit length."""
        return normalise_rows(to_matrix(vectors, self.matrix.shape[1]))

    def assign(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of each unit vector's nearest centroid; ties go to the lowest index."""
        if self.by_cosine:
            return argmax_with_tolerance(unit_vectors @ normalise_rows(self.matrix).T)[
                0
            ]
        return argmax_with_tolerance(
            unit_vectors @ self.matrix.T - (self.matrix**2).sum(axis=1) / 2
        )[0]

    def nearest(self, measured_to: "Centres | None" = None) -> Column:
        """Return a struct of the `centre` nearest to `embedding`, with its `cosine` and `distance`.

        If `measured_to` is given, both metrics use its centroid at the same index instead.
        """
        targets = (measured_to or self).matrix

        @arrow_udf("centre int, cosine double, distance double")
        def nearest_centre(vectors: pa.Array) -> pa.Array:
            unit_vectors = self.directions(vectors)
            labels = self.assign(unit_vectors).astype(np.int32)
            cosine = (unit_vectors * normalise_rows(targets)[labels]).sum(axis=1)
            distance = np.linalg.norm(unit_vectors - targets[labels], axis=1)
            return pa.StructArray.from_arrays(
                [labels, cosine, distance], ["centre", "cosine", "distance"]
            )

        return nearest_centre(EMBEDDING_COLUMN)


def init_centroids(points: DataFrame, id_column: str, k: int, seed: int) -> Centres:
    """Choose up to `k` distinct initial centroids with k-means++, using one full scan for each.

    Each point gets an exponential sampling key from the hash of `id_column`, divided by its squared
    distance to the nearest centroid so far. The smallest key is chosen, regardless of partitioning.
    """
    centroids, distance = None, lit(1.0)
    for iteration in range(k):
        random_bits = shiftrightunsigned(
            xxhash64(lit([seed, iteration]), id_column), 12
        )
        exponential_key = -log((random_bits + 1) / 2**52)
        candidates = filter_without_pushdown(
            points.withColumn("weight", distance**2), col("weight") >= TIE_TOLERANCE
        )
        sampled_row = (
            candidates.orderBy(exponential_key / col("weight"), id_column)
            .select(EMBEDDING_COLUMN)
            .first()
        )
        if sampled_row is None:
            break
        unit_vector = normalise_rows(np.array([sampled_row[EMBEDDING_COLUMN]]))
        centroids = Centres(
            np.vstack([centroids.matrix, unit_vector]) if centroids else unit_vector,
            by_cosine=False,
        )
        distance = centroids.nearest()["distance"]
    return centroids


def fit_centroids(
    points: DataFrame, initial: Centres, max_moves: int | None, tolerance: float = 0.0
) -> tuple[Centres, Centres]:
    """Run Lloyd iterations until the fraction of reassigned points is at most `tolerance`.

    Returns the centroids before and after the last update; the latter are the means of the clusters
    assigned by the former. `points` is read once per iteration and must be non-empty, with only
    normalisable vectors. If `max_moves` is None, runs until convergence, which is guaranteed because
    every update improves the objective.
    """
    previous, (current, _) = initial, _update_centroids(points, initial, initial)
    for _ in count() if max_moves is None else range(max_moves - 1):
        updated, reassigned_fraction = _update_centroids(points, current, previous)
        if reassigned_fraction <= tolerance:
            break
        previous, current = current, updated
    return previous, current


def _update_centroids(
    points: DataFrame, centroids: Centres, previous: Centres
) -> tuple[Centres, float]:
    """Return the cluster means and the fraction of points reassigned since `previous`."""
    k, n_dims = centroids.matrix.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, n_dims + 2))
        for batch in batches:
            vectors = centroids.directions(batch[EMBEDDING_COLUMN])
            labels = centroids.assign(vectors)
            point_stats = np.column_stack(
                [vectors, np.ones(len(vectors)), labels != previous.assign(vectors)]
            )
            sums += (np.arange(k)[:, None] == labels) @ point_stats
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = points.select(EMBEDDING_COLUMN).mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    totals = sorted(partial_sums.groupBy("cell").sum("total").collect())
    totals = np.array([total for _, total in totals]).reshape(k, n_dims + 2)
    sums = totals[:, :n_dims]
    sizes = totals[:, n_dims]
    n_reassigned = totals[:, n_dims + 1]

    # Leave a centroid unchanged if its cluster is empty or its vectors sum to zero.
    update_mask = sums.any(axis=1)
    means = centroids.matrix.copy()
    means[update_mask] = sums[update_mask] / sizes[update_mask, None]
    return replace(centroids, matrix=means), n_reassigned.sum() / sizes.sum()
