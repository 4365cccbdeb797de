"""Match vectors to their most similar anchor, one Arrow batch at a time and without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    greatest,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from obralens.sources.storage import checkpoint_reliably

EMBEDDING_COLUMN = "embedding"
ANCHORS_PER_PASS = 1_024

# Cosine similarities within this tolerance differ only by floating-point noise and count as a tie.
TIE_TOLERANCE = 1e-12


def with_nearest_anchor(
    df: DataFrame, anchors: DataFrame, anchors_per_pass: int = ANCHORS_PER_PASS
) -> DataFrame:
    """Replace `embedding` with `nearest`: the nearest anchor's `label` and cosine `similarity`.

    `anchors` must have a `label`, an `embedding` and a unique `priority` (the lowest breaks ties).
    A vector is only compared with anchors of the same dimension. Both fields are null if there are
    none, or if the vector is null, all zero or not finite. Anchors are shipped in the UDF closure
    in pages of up to `anchors_per_pass`, and each row keeps its best match across pages.
    """
    label_type = anchors.schema["label"].dataType
    pages = _paginate_anchors(anchors, anchors_per_pass)
    df = df.withColumn("nearest", _find_nearest_anchor(next(pages), label_type))
    for page in pages:
        best = col("nearest")
        candidate = col("_rival")
        is_better = best["similarity"].isNull() | (
            candidate["similarity"] > best["similarity"] + TIE_TOLERANCE
        )
        df = checkpoint_reliably(df).withColumn(
            "_rival", _find_nearest_anchor(page, label_type)
        )
        df = df.withColumn("nearest", when(is_better, candidate).otherwise(best)).drop(
            "_rival"
        )
    return df.drop(EMBEDDING_COLUMN)


def is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector has only finite, non-null elements and is not all zero."""
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    # `array_contains` returns null, not false, when the value is absent and the array has nulls.
    has_no_nulls = array_contains(vector, float("inf")).isNotNull()
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors of length `dim` to the rows of a float64 matrix; null elements become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), dim)


def to_vectors(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.ListArray:
    """Build a list array with successive `matrix` rows where `valid_mask` is true, else null."""
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]])
    values = pa.array(matrix.ravel(), pa.float64())
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array(~valid_mask)
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row; all-zero or non-finite rows contain NaN in the result."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def argmax_with_tolerance(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and value of each row's first score within `TIE_TOLERANCE` of its max."""
    indices = (scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE).argmax(
        axis=1
    )
    return indices, scores[np.arange(len(scores)), indices]


def _paginate_anchors(anchors: DataFrame, page_size: int) -> Iterator[list[Row]]:
    remaining = anchors
    while True:
        page = remaining.orderBy("priority").limit(page_size).collect()
        yield page
        if len(page) < page_size:
            return
        remaining = checkpoint_reliably(
            remaining.where(col("priority") > page[-1].priority)
        )


def _find_nearest_anchor(anchors: list[Row], label_type: DataType) -> Column:
    labels = pa.array([anchor.label for anchor in anchors], to_arrow_type(label_type))
    anchor_vectors = pa.array(
        [anchor.embedding for anchor in anchors], pa.list_(pa.float64())
    )
    dims = {len(anchor.embedding) for anchor in anchors if anchor.embedding}
    anchors_by_dim = {
        dim: _normalise_valid_vectors(anchor_vectors, dim) for dim in dims
    }

    @arrow_udf(StructType().add("label", label_type).add("similarity", "double"))
    def nearest_anchor(vectors: pa.Array) -> pa.Array:
        nearest_indices = np.zeros(len(vectors), np.int64)
        similarity = np.full(len(vectors), np.nan)
        for dim, (anchor_indices, anchor_unit_vectors) in anchors_by_dim.items():
            if len(anchor_indices):
                indices, unit_vectors = _normalise_valid_vectors(vectors, dim)
                best_columns, similarity[indices] = argmax_with_tolerance(
                    unit_vectors @ anchor_unit_vectors.T
                )
                nearest_indices[indices] = anchor_indices[best_columns]
        unmatched = np.isnan(similarity)
        matched_labels = labels.take(pa.array(nearest_indices, mask=unmatched))
        fields = [matched_labels, pa.array(similarity, mask=unmatched)]
        return pa.StructArray.from_arrays(fields, ["label", "similarity"])

    return nearest_anchor(EMBEDDING_COLUMN)


def _normalise_valid_vectors(
    vectors: pa.ListArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and unit vectors of the finite, non-zero vectors of length `dim`."""
    indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(0).to_numpy() == dim
    )
    unit_vectors = normalise_rows(to_matrix(vectors.take(indices), dim))
    valid_mask = np.isfinite(unit_vectors).all(axis=1)
    return indices[valid_mask], unit_vectors[valid_mask]
