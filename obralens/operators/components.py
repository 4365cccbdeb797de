"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, greatest, least

from obralens.operators.joins import lookup_join
from obralens.sources.storage import checkpoint_reliably

MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each `node` of a bigint edge list with its `component`, a representative node id.

    Each iteration merges every node into its lowest-hash neighbour, which shrinks any graph by a
    constant factor. Once at most `max_local_edges` edges remain, a single task processes the rest.
    """
    edges = checkpoint_reliably(edges.toDF("a", "b"))
    leader_mappings = []
    while edges.count() > max_local_edges:
        mapping = checkpoint_reliably(
            _find_min_hash_neighbours(edges, seed=len(leader_mappings))
        )
        leader_mappings.append(mapping)
        edges = checkpoint_reliably(_contract_edges(edges, mapping))

    labels = edges.coalesce(1).mapInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    for mapping in reversed(leader_mappings):
        labels = checkpoint_reliably(labels.toDF("leader", "component"))
        component = coalesce("component", "leader").alias("component")
        labels = lookup_join(mapping, labels, ["leader"], spread_by="node").select(
            "node", component
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        expr(f"struct(xxhash64({seed}, {column}) AS rank, {column} AS id)")
        for column in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower_end")
        )
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    edges = lookup_join(
        edges, leader_mapping.toDF("a", "leader_a"), ["a"], spread_by="b"
    )
    edges = lookup_join(
        edges, leader_mapping.toDF("b", "leader_b"), ["b"], spread_by="a"
    )
    leaders = col("leader_a"), col("leader_b")
    return (
        edges.where(leaders[0] != leaders[1])
        .select(least(*leaders).alias("a"), greatest(*leaders).alias("b"))
        .distinct()
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    endpoints = node_indices.reshape(endpoints.shape)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
