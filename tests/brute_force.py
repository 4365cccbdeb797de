"""Naive single-machine reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import itertools
import math
from collections.abc import Hashable, Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from obralens import schema


def expected_landed_files(folder: str) -> dict[tuple[str, str], str]:
    """Return the expected content of each landed file, keyed by dataset and file name."""
    rows = pq.read_table(f"{folder}/csv_records.parquet").to_pylist()
    rows.sort(key=lambda row: (row["fetched_at"], row["fetch_id"], row["record_no"]))
    files = {}
    for _, attempt in itertools.groupby(rows, key=lambda row: row["fetch_id"]):
        records = [row for row in attempt if row["record_text"]]
        if records:
            content = "".join(row["record_text"] + "\n" for row in records)
            files.setdefault((records[0]["dataset"], records[0]["file_name"]), content)
    return files


def parse_csv_rows(content: str) -> list[list[str]]:
    """Parse a file's header and records with the standard library's CSV reader."""
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
    return [row for row in csv.reader(lines) if row]


def normalise_column_name(raw_name: str) -> str:
    """Trim and uppercase a header field, replace spaces with underscores and drop double quotes."""
    return "".join(
        "_" if char == " " else char for char in raw_name.strip().upper() if char != '"'
    )


def expected_bronze_records(folder: str) -> list[tuple[str, str, int, dict]]:
    """Return sorted (dataset, file name, position, non-null fields) tuples for landed records."""
    records = []
    for (dataset, file_name), content in sorted(expected_landed_files(folder).items()):
        header, *rows = parse_csv_rows(content)
        for position, row in enumerate(rows, start=1):
            fields = {
                normalise_column_name(name): value
                for name, value in zip(header, row)
                if value
            }
            records.append((dataset, file_name, position, fields))
    return records


def write_export_as_sources(folder: str, target: Path) -> str:
    """Write the landed records as the three source tables and copy the text model tables."""
    target.mkdir(exist_ok=True)
    records = expected_bronze_records(folder)
    for name in schema.DATASETS:
        rows = [
            {
                "row_no": row_no,
                **{column.lower(): value for column, value in fields.items()},
            }
            for row_no, (dataset, _, _, fields) in enumerate(records)
            if dataset == name
        ]
        source_schema = pq.read_schema(f"{folder}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, source_schema), target / f"{name}.parquet"
        )
    for name in ("word_vectors", "problem_anchors"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet"), target / f"{name}.parquet"
        )
    return str(target)


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def cluster_points_by_distance(
    points: Mapping[Hashable, tuple[float, float]], max_km: float
) -> set[frozenset]:
    """Return single-linkage clusters with a `max_km` threshold by comparing all pairs of points."""
    pairs = itertools.combinations(points, 2)
    return components(
        points, ((a, b) for a, b in pairs if _haversine(points[a], points[b]) <= max_km)
    )


def group_by_label(labelled_items: Iterable[tuple]) -> set[frozenset]:
    """Group (item, label) pairs into sets of items that share a label."""
    items_by_label = {}
    for item, label in labelled_items:
        items_by_label.setdefault(label, set()).add(item)
    return set(map(frozenset, items_by_label.values()))


def _haversine(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )
