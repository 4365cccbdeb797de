"""Geospatial analysis of projects: alert map points, hotspots and coordinate validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from obralens.functions.geo import distance_km, is_valid_coordinate, has_known_location
from obralens.functions.measures import ALERT_GAP, CRITICAL
from obralens.operators.joins import lookup_join
from obralens.operators.proximity import with_cluster
from obralens.operators.quantiles import exact_quantiles, value_counts
from obralens.operators.shaping import filter_without_pushdown
from obralens.schema import CODE
from obralens.sources.storage import checkpoint_reliably

COORDINATE_COLUMNS = ("latitud", "longitud")


def alert_map_points(projects: DataFrame) -> DataFrame:
    """Return alert and critical projects with a known location, using project-level coordinates."""
    is_mappable_alert = (col("brecha") > ALERT_GAP) & has_known_location(
        *map(col, COORDINATE_COLUMNS)
    )
    return projects.where(is_mappable_alert).select(
        CODE,
        "lifecycle",
        "sector",
        "departamento",
        *COORDINATE_COLUMNS,
        "brecha",
        "semaforo_brecha"
    )


def alert_hotspots(map_points: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Group alerts into hotspots by single-linkage clustering within `radius_km`.

    Each hotspot is identified by its lowest project code.
    """
    points = map_points.select(CODE, *COORDINATE_COLUMNS, "semaforo_brecha")
    clustered = with_cluster(points, *COORDINATE_COLUMNS, radius_km, spread_by=CODE)
    hotspots = clustered.groupBy("cluster").agg(
        F.min(CODE).alias("hotspot"),
        count("*").alias("n_projects"),
        count_if(col("semaforo_brecha") == CRITICAL).alias("n_critico"),
    )
    return lookup_join(
        clustered, checkpoint_reliably(hotspots), ["cluster"], spread_by=CODE
    ).select(CODE, "hotspot", "n_projects", "n_critico")


def coordinate_audit(projects: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Return projects whose coordinates are flagged as ZERO, SWAPPED, OFF_GLOBE or FAR.

    A district's centre is the median of its projects' coordinates, which is robust to outliers.
    A site more than `max_km` from the centre is FAR, or SWAPPED if swapping its latitude and
    longitude puts it within range.
    """
    sites = checkpoint_reliably(
        projects.select(CODE, "ubigeo", *COORDINATE_COLUMNS).dropna(
            subset=COORDINATE_COLUMNS
        )
    )
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    centre = col("centre_latitud"), col("centre_longitud")
    candidate_points = {
        "distance_km": (latitude, longitude),
        "if_swapped_km": (longitude, latitude),
    }
    distances = {
        name: when(has_known_location(*point), distance_km(point, centre))
        for name, point in candidate_points.items()
    }
    finding = (
        when(col("distance_km") <= max_km, None)
        .when((latitude == 0) & (longitude == 0), "ZERO")
        .when(col("if_swapped_km") <= max_km, "SWAPPED")
        .when(~is_valid_coordinate(latitude, longitude), "OFF_GLOBE")
        .when(col("distance_km") > max_km, "FAR")
    )
    sites_with_centres = lookup_join(
        sites, _compute_district_centres(sites), ["ubigeo"], spread_by=CODE
    )
    audited_sites = sites_with_centres.withColumns(distances).withColumn(
        "finding", finding
    )
    return filter_without_pushdown(audited_sites, isnotnull("finding")).select(
        CODE, "ubigeo", *COORDINATE_COLUMNS, "finding", "distance_km"
    )


def _compute_district_centres(sites: DataFrame) -> DataFrame:
    keys = ["ubigeo", "axis"]
    valid_sites = sites.where(
        isnotnull("ubigeo") & has_known_location(*map(col, COORDINATE_COLUMNS))
    )
    counts = value_counts(
        valid_sites.unpivot("ubigeo", list(COORDINATE_COLUMNS), "axis", "degrees"),
        keys,
        "degrees",
    )
    medians = exact_quantiles(counts, keys, {"median": 0.5})
    centres = (
        medians.groupBy("ubigeo").pivot("axis", list(COORDINATE_COLUMNS)).max("median")
    )
    return checkpoint_reliably(
        centres.toDF("ubigeo", "centre_latitud", "centre_longitud")
    )
