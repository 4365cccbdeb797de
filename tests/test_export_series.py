"""Tests for project history and change deliveries against a full star schema build per export."""

import csv
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from obralens.plans import star
from obralens.plans.deliveries import StarChangeExporter
from obralens.plans.dimensions import KEYED_DIMENSIONS, LOCATION
from obralens.plans.exports import (
    ProcessedExportLog,
    folder_name,
    read_export,
    read_exports,
)
from obralens.plans.history import ProjectHistory
from obralens.plans.problems import KeywordClassifier
from obralens.plans.validation import DuplicateKeyError
from obralens.queries import updates
from obralens.schema import CODE, PROBLEM
from obralens.sources.keyed_table import KeyedTable
from obralens.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import (
    count_scanned_records,
    run_reference_sql,
    collect_sorted_tuples,
    write_parquet,
)

AS_OF = datetime(2026, 6, 30)

# Synthetic snapshots of active projects: 1 is updated, 2 is deleted and re-added, one has no code.
WEEKLY_RECORDS = {
    datetime(2026, 6, 1): "1,ACTIVO,M\n2,ACTIVO,Z\n,ACTIVO,M\n",
    datetime(2026, 6, 8): "1,PARADO,A\n,ACTIVO,M\n",
    datetime(2026, 6, 15): "1,PARADO,A\n2,ACTIVO,Z\n",
}
FIRST, SECOND, THIRD = WEEKLY_RECORDS


@pytest.fixture(scope="module")
def weeks(spark, tmp_path_factory) -> list:
    exports = []
    for exported_at, rows in WEEKLY_RECORDS.items():
        export_dir = tmp_path_factory.mktemp("export")
        (export_dir / "landing/detalle").mkdir(parents=True)
        (export_dir / "landing/detalle/a.csv").write_text(
            f"{CODE},estado,entidad\n{rows}"
        )
        exports.append(
            read_export(spark, str(export_dir), exported_at, AS_OF, KeywordClassifier())
        )
    return exports


@pytest.fixture(scope="module")
def projects_by_export(tiny_dir, tmp_path_factory) -> dict[datetime, dict]:
    series = pq.read_table(f"{tiny_dir}/export_series.parquet")
    projects = {}
    for exported_at in sorted(series["exported_at"].unique().to_pylist()):
        data_dir = tmp_path_factory.mktemp("tables")
        for name in ("detalle", "cierre", "f12b", "word_vectors", "problem_anchors"):
            shutil.copyfile(f"{tiny_dir}/{name}.parquet", data_dir / f"{name}.parquet")
        export_records = series.filter(pc.field("exported_at") == exported_at)
        csv_records = export_records.rename_columns(
            {"file_id": "fetch_id", "exported_at": "fetched_at"}
        )
        pq.write_table(csv_records, data_dir / "csv_records.parquet")
        sources_dir = brute_force.write_export_as_sources(
            str(data_dir), data_dir / "sources"
        )
        projects[exported_at] = {
            row[CODE]: row for row in run_reference_sql(sources_dir, "projects")
        }
    return projects


def build_exports(spark, data_dir: Path, records: list[tuple]):
    write_parquet(data_dir / "export_series.parquet", SCHEMAS["export_series"], records)
    series_df = read_table(spark, str(data_dir), "export_series")
    return read_exports(series_df, f"{data_dir}/exports", AS_OF, KeywordClassifier())


def fail_before_ledger_commit(monkeypatch, job, export) -> None:
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ProcessedExportLog, "enter", lambda *_: 1 / 0)
        job(export)


@pytest.mark.parametrize(
    "query", [updates.dim_project_history, updates.star_incremental_export]
)
def test_empty_export_series_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_series_is_not_rescanned_per_export(spark, tmp_path):
    records = [
        (file_id, exported_at, "detalle", "a.csv", record_no, text)
        for file_id, exported_at in enumerate(WEEKLY_RECORDS)
        for record_no, text in enumerate([CODE, *map(str, range(500))])
    ]
    exports = build_exports(spark, tmp_path, records)
    # Two scans of the series and one of the bronze tables.
    assert (
        3 * len(records)
        <= count_scanned_records(spark, lambda: list(exports))
        < 4 * len(records)
    )


def test_edge_case_exports_land_separately_and_empty_export_is_kept(spark, tmp_path):
    subsecond_time = FIRST.replace(microsecond=500_000)
    dst_gap_time = datetime(2026, 9, 6, 0, 30)
    # Synthetic files with the same ID and name, including duplicate, null and empty records.
    files = {
        FIRST: [(1, "1"), (0, CODE), (1, "1"), (2, None)],
        subsecond_time: [(0, CODE), (2**62, "3"), (5, "2")],
        SECOND: [(0, ""), (1, None)],
        dst_gap_time: [(0, f"{CODE},estado"), (1, ",ACTIVO")],
    }
    records = [
        (7, exported_at, "detalle", "a.csv", *row)
        for exported_at, rows in files.items()
        for row in rows
    ]
    exports = list(build_exports(spark, tmp_path, records))

    assert [export.exported_at for export in exports] == list(files)
    codes = [collect_sorted_tuples(export.projects, CODE) for export in exports]
    assert codes == [[("1",)], [("2",), ("3",)], [], [(None,)]]
    landing_files = tmp_path.glob("exports/*/landing/detalle/a.csv")
    assert {path.parts[-4]: path.read_text() for path in landing_files} == {
        folder_name(FIRST): f"{CODE}\n1\n1\n",
        folder_name(subsecond_time): f"{CODE}\n2\n3\n",
        folder_name(dst_gap_time): f"{CODE},estado\n,ACTIVO\n",
    }


def test_history_merge_recovers_from_failure_and_is_idempotent(
    spark, weeks, tmp_path, monkeypatch
):
    history = ProjectHistory(spark, str(tmp_path))
    history.merge(weeks[0])
    fail_before_ledger_commit(monkeypatch, history.merge, weeks[1])
    for export in (weeks[1], weeks[2], weeks[0]):
        history.merge(export)
    assert collect_sorted_tuples(
        history.read(), CODE, "version_no", "valid_from", "valid_to", "estado"
    ) == [
        (None, 1, FIRST, THIRD, "ACTIVO"),
        ("1", 1, FIRST, SECOND, "ACTIVO"),
        ("1", 2, SECOND, None, "PARADO"),
        ("2", 1, FIRST, SECOND, "ACTIVO"),
        ("2", 2, THIRD, None, "ACTIVO"),
    ]
    with pytest.raises(ValueError, match="comes after"):
        history.merge(weeks[0]._replace(exported_at=datetime(2026, 6, 2)))


def test_merge_reads_each_stored_row_once(spark, weeks, tmp_path):
    history = ProjectHistory(spark, str(tmp_path))
    history.merge(weeks[0])
    history.merge(weeks[1])
    n_stored = spark.read.parquet(f"{tmp_path}/versions/*").count()
    n_read = count_scanned_records(spark, lambda: history.merge(weeks[2]))
    assert n_read == n_stored + weeks[2].projects.count()


def test_closed_versions_stay_closed_including_null_keys(spark, weeks, tmp_path):
    history = ProjectHistory(spark, str(tmp_path))
    fourth_week = datetime(2026, 6, 22)
    full_export = weeks[0]
    empty_export = weeks[0]._replace(projects=weeks[0].projects.limit(0))
    for exported_at, export in zip(
        (*WEEKLY_RECORDS, fourth_week),
        (full_export, empty_export, empty_export, full_export),
    ):
        history.merge(export._replace(exported_at=exported_at))
    periods = [(1, FIRST, SECOND), (2, fourth_week, None)]
    expected = [(code, *period) for code in (None, "1", "2") for period in periods]
    assert (
        collect_sorted_tuples(
            history.read(), CODE, "version_no", "valid_from", "valid_to"
        )
        == expected
    )


def test_delivery_recovers_from_failure_and_is_idempotent(
    spark, weeks, tmp_path, monkeypatch
):
    def read_delivered_rows(pattern: str, *headers: str) -> list[tuple]:
        parts = map(Path.read_text, tmp_path.glob(f"deliveries/{pattern}/*.csv"))
        rows = (row for part in parts for row in csv.DictReader(part.splitlines()))
        return sorted(tuple(row[name] for name in headers) for row in rows)

    exporter = StarChangeExporter(spark, str(tmp_path))
    duplicated_df = weeks[0].projects.union(weeks[0].projects)
    with pytest.raises(DuplicateKeyError):
        exporter.deliver(weeks[0]._replace(projects=duplicated_df))
    assert not any(tmp_path.iterdir())

    exporter.deliver(weeks[0])
    fail_before_ledger_commit(monkeypatch, exporter.deliver, weeks[1])
    with pytest.raises(ValueError, match="repeat it first"):
        exporter.deliver(weeks[2])
    for export in (weeks[1], weeks[1], weeks[0]):
        exporter.deliver(export)

    changes = read_delivered_rows(
        "20260608*/fact_inversiones", "SK_Proyecto", "SK_Institucion", "OPERATION"
    )
    assert changes == [("1", "3", "UPDATE"), ("2", "2", "DELETE")]
    institutions = read_delivered_rows("*/dim_institucion", "SK_Institucion", "ENTIDAD")
    assert institutions == [("1", "M"), ("2", "Z"), ("3", "A")]
    assert len(read_delivered_rows("*/dim_tiempo", "SK_Tiempo")) == 13_149
    assert collect_sorted_tuples(exporter.current(star.FACT), star.FACT_KEY) == [
        (None,),
        ("1",),
    ]
    assert (
        star.workbook_header("sk_tiempo_fecha_registro") == "SK_Tiempo_FECHA_REGISTRO"
    )


def test_dimension_members_written_twice_do_not_duplicate_later_facts(
    spark, weeks, tmp_path, monkeypatch
):
    exporter = StarChangeExporter(spark, str(tmp_path))
    fail_before_ledger_commit(monkeypatch, exporter.deliver, weeks[0])
    exporter.deliver(weeks[0])
    updated_df = weeks[0].projects.withColumn("costo_actualizado", lit(5.0))
    exporter.deliver(weeks[0]._replace(exported_at=SECOND, projects=updated_df))
    changes_df = exporter.delivered(star.FACT).where("operation != 'INSERT'")
    assert collect_sorted_tuples(changes_df, star.FACT_KEY, "sk_institucion") == [
        (None, 1),
        ("1", 1),
        ("2", 2),
    ]


def test_new_members_scans_stored_dimension_at_most_twice(spark, weeks, tmp_path):
    def make_listings(*districts: str | None):
        return weeks[0].listings.withColumn("ubigeo", explode(lit(list(districts))))

    dim_table = KeyedTable(spark, str(tmp_path), LOCATION.natural_key)
    dim_table.replace(LOCATION.build(make_listings("0", None)))
    LOCATION.add_members(dim_table, make_listings(*map(str, range(99))))
    results = []
    listings_df = make_listings("new", "0", "98", None)
    n_read = count_scanned_records(
        spark, lambda: results.append(LOCATION.new_members(dim_table, listings_df))
    )
    assert n_read < 3 * 100
    assert collect_sorted_tuples(results[0], "sk_ubicacion", "ubigeo") == [(101, "new")]
