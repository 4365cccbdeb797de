"""Exact top-k by inner product, with a three-phase uniform threshold (Cao and Wang, PODC 2004).

Vector dimensions are split into slices. Each slice ranks the candidates by partial score, and the
full score is the sum over all slices. Queries and candidates are compared block by block.

1. Compute full scores for the top entries of each local ranking. A query's k-th best score among
   these is its cutoff, a lower bound on its true k-th best score.
2. Send the cutoff to every block. Any candidate that reaches it must score at least cutoff / slices
   in some slice, so only entries that meet this uniform threshold are needed.
3. Compute exact full scores for those entries and keep the top k.

Each task holds all slices of its block, so only k result rows per query and block are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from obralens.llm.corpus import saved
from obralens.llm.words import expand_run_lengths
from obralens.operators.joins import shuffle_join
from obralens.operators.ordering import first_per_key, top_per_key

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Up to this squared norm, every score fits in 64 bits and is greater than `NO_CUTOFF`.
MAX_SQUARED_NORM = 9.2e18
NO_CUTOFF = 1 - 2**63

MAX_CHUNK_ELEMENTS = 1_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. `k` is the number of results per query; the rest only affect performance."""

    k: int = 5
    n_slices: int = 2
    list_depth: int = 64
    block_rows: int = 32_768


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if that is not a finite 64-bit integer."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top k candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Candidates with
    the query's own id are excluded, and ties go to the smaller id. A query gets fewer than k rows
    only if there are too few candidates. Rows are dropped if the id, vector or any component is
    null, or if the squared norm would overflow. Shorter vectors are zero-padded. Duplicate ids are
    resolved by keeping the smallest vector.
    """
    queries = saved(_filter_valid_vectors(queries), "queries")
    # Only the first k + 1 copies of a duplicate vector can appear in any result.
    capped_candidates = top_per_key(
        _filter_valid_vectors(candidates), ["vector"], ["vec_id"], search.k + 1
    )
    candidates = saved(capped_candidates.drop("place"), "candidates")
    n_query_blocks = math.ceil(max(queries.count(), 1) / search.block_rows)
    n_blocks = max(
        math.ceil(candidates.count() / search.block_rows),
        math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
        ),
    )

    def find_top_k(query_df: DataFrame, selector: Callable) -> DataFrame:
        tiles = _group_by_tile(query_df, n_query_blocks, n_blocks, True).cogroup(
            _group_by_tile(candidates, n_query_blocks, n_blocks, False)
        )
        matches = tiles.applyInArrow(
            lambda a, b: _search_tile(a, b, selector, search), MATCH_SCHEMA
        )
        return top_per_key(matches, ["query_id"], [desc("score"), "vec_id"], search.k)

    cutoffs = find_top_k(queries, _select_list_heads).where(col("place") == search.k)
    cutoffs = cutoffs.drop("place").toDF("vec_id", "cutoff_id", "cutoff")
    queries_with_cutoffs = shuffle_join(queries, cutoffs, ["vec_id"])
    return find_top_k(queries_with_cutoffs, _select_by_threshold).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_valid = col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM)
    return first_per_key(df.where(is_valid), ["vec_id"], ["vector"])


def _group_by_tile(
    df: DataFrame, n_query_blocks: int, n_blocks: int, is_query_side: bool
) -> GroupedData:
    """Group by tile, hashing each row to a block and replicating it per block of the other side."""
    n_buckets, n_replicas = (
        (n_query_blocks, n_blocks) if is_query_side else (n_blocks, n_query_blocks)
    )
    block = pmod(xxhash64("vec_id"), n_buckets)
    other_blocks = sequence(lit(0), lit(n_replicas - 1))
    tile_ids = transform(
        other_blocks,
        lambda other: (
            block * n_blocks + other if is_query_side else other * n_blocks + block
        ),
    )
    # Tiles are compute-heavy relative to their size, so each gets its own partition.
    tiled_df = df.withColumn("tile", explode(tile_ids.cast("array<int>")))
    return tiled_df.repartitionById(n_query_blocks * n_blocks, "tile").groupBy("tile")


def _search_tile(
    queries: pa.Table, block: pa.Table, selector: Callable, search: SearchConfig
) -> pa.Table:
    """Select candidates from each slice, compute their full scores and keep the top k per query."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(block):
        block = block.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        ids = block["vec_id"].to_numpy()
        query_slices, candidate_slices = _slice_vectors(
            [queries["vector"], block["vector"]], search.n_slices
        )
        chunk_size = max(MAX_CHUNK_ELEMENTS // len(block), 1)
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            partial_scores = (
                q[chunk] @ c.T for q, c in zip(query_slices, candidate_slices)
            )
            is_selected = reduce(
                or_,
                (
                    selector(scores, queries[chunk], ids, search)
                    for scores in partial_scores
                ),
            )
            rows, columns = np.nonzero(is_selected)
            scores = _compute_full_scores(
                query_slices, candidate_slices, start + rows, columns
            )
            results.append(
                _keep_top_k(
                    np.stack([query_ids[start + rows], ids[columns], scores]), search.k
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _select_list_heads(
    scores: np.ndarray, _: pa.Table, ids: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Return a mask covering each query's top `list_depth` entries; ties go to smaller ids."""
    depth = min(max(search.list_depth, search.k + 1), len(ids))
    threshold = np.partition(scores, -depth)[:, [-depth]]
    is_tied = scores == threshold
    return (scores > threshold) | is_tied & (is_tied.cumsum(1, np.int32) <= depth)


def _select_by_threshold(
    scores: np.ndarray, queries: pa.Table, ids: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Return a mask of the partial scores that meet each query's uniform threshold.

    Ids greater than `cutoff_id` must exceed the cutoff, so ties do not inflate the candidate set.
    """
    cutoffs = queries["cutoff"].fill_null(NO_CUTOFF).to_numpy()[:, None]
    cutoff_ids = queries["cutoff_id"].fill_null(0).to_numpy()[:, None]
    tie_threshold, strict_threshold = (
        -(-bound // search.n_slices) for bound in (cutoffs, cutoffs + 1)
    )
    return (scores >= strict_threshold) | (scores >= tie_threshold) & (
        ids <= cutoff_ids
    )


def _compute_full_scores(
    query_slices: np.ndarray,
    candidate_slices: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute the full inner product for each pair of query and candidate indices."""
    n_chunks = len(rows) * query_slices[:, 0].size // MAX_CHUNK_ELEMENTS + 1
    partial_scores = [
        np.einsum(
            "spd,spd->sp",
            query_slices[:, chunk_rows],
            candidate_slices[:, chunk_columns],
        )
        for chunk_rows, chunk_columns in np.array_split(
            np.array([rows, columns]), n_chunks, axis=1
        )
    ]
    return np.hstack(partial_scores).astype(np.int64).sum(axis=0)


def _slice_vectors(columns: list[pa.ChunkedArray], n_slices: int) -> list[np.ndarray]:
    """Reshape each column to (slice, row, dimension), using float64 if dot products stay exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = math.ceil(max(length.max() for length in lengths) / n_slices)
    matrices = [
        np.zeros((len(column), n_slices * width), np.int64) for column in columns
    ]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[expand_run_lengths(length)] = pc.list_flatten(column).to_numpy()
    is_exact = (
        width * math.prod(int(abs(matrix).max(initial=0)) for matrix in matrices)
        < 2**53
    )
    dtype = np.float64 if is_exact else np.int64
    return [
        np.stack(np.split(matrix, n_slices, axis=1)).astype(dtype)
        for matrix in matrices
    ]


def _keep_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    query_ids, ids, scores = matches = matches[:, matches[0] != matches[1]]
    matches = matches[:, np.lexsort((ids, -scores, query_ids))]
    _, ranks = expand_run_lengths(np.unique(query_ids, return_counts=True)[1])
    return matches[:, ranks < k]
