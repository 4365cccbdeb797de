"""Connected components and proximity clustering, checked against brute-force references."""

import random

import pytest
from pyspark.sql.functions import lit

from obralens.operators.components import connected_components
from obralens.operators.proximity import with_cluster
from obralens.queries.oversight import alert_hotspots
from tests import brute_force
from tests.support import table, collect_sorted_tuples

DEGREES_PER_KM = 1 / 111.19492664455873


def compute_clusters(spark, points, **options) -> set[frozenset]:
    points_df = table(
        spark, "id int, lat double, lon double", [(i, *p) for i, p in enumerate(points)]
    )
    clustered_df = with_cluster(points_df, "lat", "lon", 5.0, spread_by="id", **options)
    return brute_force.group_by_label(
        collect_sorted_tuples(clustered_df, "id", "cluster")
    )


@pytest.mark.parametrize("max_local_edges", [0, 40, 10_000])
def test_connected_components_of_chains_stars_and_pairs(spark, max_local_edges):
    ids = random.Random(3).sample(range(-(2**40), 2**40), 400)
    edges = [*zip(ids[:150], ids[1:151]), *((ids[200], leaf) for leaf in ids[201:350])]
    edges += [(ids[360], ids[361]), (ids[361], ids[360]), (ids[370], ids[370])]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), max_local_edges
    )
    nodes = {node for edge in edges for node in edge}
    assert components_df.count() == len(nodes)
    assert brute_force.group_by_label(
        collect_sorted_tuples(components_df)
    ) == brute_force.components(nodes, edges)


@pytest.mark.parametrize("witnesses", [1, 16])
def test_clusters_match_brute_force_at_pole_and_antimeridian(spark, witnesses):
    rng, points = random.Random(4), []
    for _ in range(70):
        lat = -12 + rng.uniform(0, 65 * DEGREES_PER_KM)
        lon = 179.7 + rng.uniform(0, 65 * DEGREES_PER_KM)
        for _ in range(rng.choice([1, 3, 30])):
            jittered_lon = lon + rng.gauss(0, 0.4 * DEGREES_PER_KM)
            points.append(
                (
                    lat + rng.gauss(0, 0.4 * DEGREES_PER_KM),
                    (jittered_lon + 180) % 360 - 180,
                )
            )
    points += [
        (90.0, 0.0),
        (90 - 4 * DEGREES_PER_KM, 120.0),
        (90 - 8 * DEGREES_PER_KM, 120.0),
        (90 - 8 * DEGREES_PER_KM, -60.0),
    ]
    points += points[:1] * 50
    expected = brute_force.cluster_points_by_distance(dict(enumerate(points)), 5.0)
    assert len(expected) > 10
    assert compute_clusters(spark, points, witnesses=witnesses) == expected


@pytest.mark.parametrize(("gap_km", "n_clusters"), [(4.9999, 1), (5.0001, 2)])
def test_dense_clusters_merge_only_if_closest_pair_is_within_radius(
    spark, gap_km, n_clusters
):
    south_points = [(-i * 0.0005 * DEGREES_PER_KM, 20.0) for i in range(3_000)]
    north_points = [
        ((gap_km + i * 0.0005) * DEGREES_PER_KM, 20.0) for i in range(3_000)
    ]
    assert len(compute_clusters(spark, south_points + north_points)) == n_clusters


def test_rejects_radius_below_minimum(spark):
    with pytest.raises(ValueError, match="radius"):
        with_cluster(spark.range(1).withColumn("x", lit(0.0)), "x", "x", 0.001, "id")
