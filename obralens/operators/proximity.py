"""Exact single-linkage clustering of geographic points without enumerating neighbour pairs.

Points are bucketed into a 3D grid of cubes small enough that all points in a cube are neighbours,
so only links between nearby cubes need checking. Bounding boxes prune cube pairs that are too far
apart, and a few sample points (witnesses) confirm links. Only unresolved pairs are subdivided into
finer cells and checked again, so dense areas cost about the same as sparse ones.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sin,
    struct,
    xxhash64,
)

from obralens.functions.geo import EARTH_RADIUS_KM
from obralens.operators.components import connected_components
from obralens.operators.joins import lookup_join
from obralens.operators.ordering import top_per_key
from obralens.operators.shaping import union_all
from obralens.sources.storage import checkpoint_reliably

MIN_RADIUS_KM = 0.05
SAMPLE_POINTS_PER_CELL = 16

# Coordinates are in cube edge lengths. The radius slightly exceeds the cube diagonal, sqrt(3).
_SCALED_RADIUS = 1.75
_AXES = ("x", "y", "z")
_AXIS_STRIDES = (1 << 40, 1 << 20, 1)
_SUBDIVISION_FACTOR = 4
# Cells at this level are nanometres wide; any pairs still unresolved are floating-point noise.
_MAX_LEVEL = 20


def with_cluster(
    points: DataFrame,
    latitude_col: str,
    longitude_col: str,
    radius_km: float,
    spread_by: str,
    witnesses: int = SAMPLE_POINTS_PER_CELL,
) -> DataFrame:
    """Add a `cluster` ID, shared by points if and only if hops of up to `radius_km` link them."""
    if radius_km < MIN_RADIUS_KM:
        raise ValueError(f"The radius must be at least {MIN_RADIUS_KM} km")
    coordinates = _to_cartesian(
        radians(latitude_col), radians(longitude_col), radius_km
    )
    cube_id = sum(floor(axis) * stride for axis, stride in zip(_AXES, _AXIS_STRIDES))
    indexed_points = checkpoint_reliably(
        points.withColumns(coordinates).withColumn("cube", cube_id)
    )

    edges = _find_linked_cells(
        indexed_points.select("cube", *_AXES).distinct(), witnesses
    )
    components = checkpoint_reliably(
        connected_components(edges).toDF("cube", "component")
    )
    return lookup_join(indexed_points, components, ["cube"], spread_by).select(
        *points.columns, coalesce("component", "cube").alias("cluster")
    )


def _to_cartesian(
    latitude: Column, longitude: Column, radius_km: float
) -> dict[str, Column]:
    """Return Cartesian coordinates scaled so a `radius_km` arc has a chord of `_SCALED_RADIUS`."""
    scale = _SCALED_RADIUS / (2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM)))
    return {
        "x": cos(latitude) * cos(longitude) * scale,
        "y": cos(latitude) * sin(longitude) * scale,
        "z": sin(latitude) * scale,
    }


def _find_linked_cells(points: DataFrame, witnesses: int) -> DataFrame:
    edge_cols = ["cube_a", "cube_b"]
    edges = []
    pairs = _find_neighbour_cell_pairs(_summarise_cells(points, 0, witnesses))
    for level in range(_MAX_LEVEL):
        evaluated_pairs = checkpoint_reliably(_evaluate_cell_pairs(pairs, witnesses))
        edges.append(evaluated_pairs.where("linked").select(*edge_cols).distinct())
        inconclusive_pairs = evaluated_pairs.where("NOT linked AND NOT fully_seen")
        unresolved_pairs = inconclusive_pairs.join(edges[-1], edge_cols, "left_anti")
        unresolved_pairs = checkpoint_reliably(
            unresolved_pairs.select("cell_a", "cell_b")
        )
        if unresolved_pairs.isEmpty():
            break
        exploded_cell = explode(array("cell_a", "cell_b")).alias("cell")
        unresolved_cells = unresolved_pairs.select(exploded_cell).distinct()
        points = lookup_join(
            points.withColumn("cell", _cell_index(level)),
            unresolved_cells,
            ["cell"],
            "x",
            "inner",
        )
        points = checkpoint_reliably(points.drop("cell"))
        pairs = _refine_cell_pairs(
            unresolved_pairs, _summarise_cells(points, level + 1, witnesses)
        )
    return union_all(edges)


def _cell_index(level: int) -> Column:
    return array(
        *(floor(col(axis) * float(_SUBDIVISION_FACTOR) ** level) for axis in _AXES)
    )


def _summarise_cells(points: DataFrame, level: int, witnesses: int) -> DataFrame:
    """Return the bounding box, point count and sample points of each non-empty cell at `level`."""
    points = points.withColumns(
        {"cell": _cell_index(level), "parent": _cell_index(level - 1)}
    )
    bounding_boxes = points.groupBy("cell", "parent", "cube").agg(
        count("*").alias("n"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    samples = top_per_key(points, ["cell"], [xxhash64(*_AXES)], witnesses)
    samples = samples.groupBy("cell").agg(
        collect_list(struct(*_AXES)).alias("witnesses")
    )
    return checkpoint_reliably(bounding_boxes.join(samples, "cell"))


def _alias_for_self_join(cells: DataFrame) -> list[DataFrame]:
    return [cells.select(struct("*").alias(side)) for side in "ab"]


def _find_neighbour_cell_pairs(cubes: DataFrame) -> DataFrame:
    """Return the unique, unordered pairs of cubes at most two steps apart on every axis."""
    offsets = itertools.product(range(-2, 3), repeat=len(_AXES))
    shifts = [
        sum(step * stride for step, stride in zip(offset, _AXIS_STRIDES))
        for offset in offsets
    ]
    positive_shifts = lit([shift for shift in shifts if shift > 0])
    a, b = _alias_for_self_join(cubes)
    a = a.withColumn("shift", explode(positive_shifts))
    return a.join(b, col("a.cube") + col("shift") == col("b.cube"))


def _refine_cell_pairs(unresolved_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    a, b = _alias_for_self_join(cells)
    pairs = unresolved_pairs.join(a, col("cell_a") == col("a.parent"))
    return pairs.join(b, col("cell_b") == col("b.parent"))


def _evaluate_cell_pairs(pairs: DataFrame, witnesses: int) -> DataFrame:
    """Prune pairs by bounding box distance and flag those linked by their sample points."""
    a, b = col("a"), col("b")

    def is_within_radius(offsets) -> Column:
        return sum(offset * offset for offset in offsets) <= _SCALED_RADIUS**2

    def are_neighbours(p: Column, q: Column) -> Column:
        return is_within_radius(p[axis] - q[axis] for axis in _AXES)

    box_gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in _AXES
    )
    is_linked = exists(
        a["witnesses"], lambda p: exists(b["witnesses"], lambda q: are_neighbours(p, q))
    )
    return pairs.where(is_within_radius(box_gaps)).select(
        a["cube"].alias("cube_a"),
        b["cube"].alias("cube_b"),
        a["cell"].alias("cell_a"),
        b["cell"].alias("cell_b"),
        is_linked.alias("linked"),
        (greatest(a["n"], b["n"]) <= witnesses).alias("fully_seen"),
    )
