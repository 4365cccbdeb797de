"""End-to-end CLI tests, from source CSV URLs to queries on the stored run output."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from obralens import cli
from obralens.queries.catalog import all_queries
from obralens.queries.portfolio import Portfolio
from obralens.schema import CODE, DECLARED_AT
from obralens.sources.storage import MissingTableError
from obralens.sources.tables import SCHEMAS
from tests.support import collect_sorted_tuples, write_parquet

# Synthetic CSV exports for the three sources.
EXPORTS = {
    "detalle": "Codigo Unico,Sector,Costo Actualizado\n1,SALUD,900\n2,AGUA,7e7\n1,COPIA,5\n",
    "f12b": (
        "codigo_unico,avance_ejecucion,avance_fisico,ult_problema\n"
        '1,90,10,"huelga,\nsin fin"\n2,50,45,nada\n'
    ),
    "cierre": "codigo_unico,sector\n3,AGUA\n",
}


def exported_rows(root: Path, table_name: str) -> list[dict]:
    rows = []
    for part_file in (root / "export" / table_name).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    """Run the full pipeline on downloaded files, with no input tables, and return its root path."""
    work_dir = tmp_path_factory.mktemp("command-line")
    args = ["run", "--root", f"{work_dir}/root", "--keywords-only", "--unknown-day"]
    for dataset, content in EXPORTS.items():
        (work_dir / f"{dataset}.csv").write_text(content, encoding="utf-8")
        args += [f"--{dataset}", (work_dir / f"{dataset}.csv").as_uri()]
    cli.main(args)
    return work_dir / "root"


def test_run_requires_only_source_urls(root):
    fact_rows = exported_rows(root, "fact_inversiones")
    bands = {row["sk_proyecto"]: row["semaforo_brecha"] for row in fact_rows}
    assert bands == {"1": "CRITICO", "2": "NORMAL", "3": "SIN DATO"}
    categories = {
        row[CODE]: row["categoria_problema"]
        for row in exported_rows(root, "dim_proyecto")
    }
    assert categories == {"1": "SOCIAL", "2": "OTRO", "3": ""}


def test_missing_dates_map_to_unknown_date_member(root):
    date_keys = [row["sk_tiempo"] for row in exported_rows(root, "dim_tiempo")]
    assert len(set(date_keys)) == len(date_keys) == 13_150
    assert (
        exported_rows(root, "fact_inversiones")[0]["sk_tiempo_fecha_registro"]
        in date_keys
    )


def test_queries_read_bronze_layer_of_run(spark, root):
    def run_query(name: str):
        return all_queries()[name](spark, str(root))

    assert collect_sorted_tuples(run_query("audit_shortlist"), CODE, "exposure") == [
        ("1", 720.0)
    ]
    assert collect_sorted_tuples(
        run_query("repeated_code_audit"), "first_row_no", "differing_columns"
    ) == [(("detalle.csv", 1), "costo_actualizado,sector")]
    assert (
        collect_sorted_tuples(run_query("physical_progress_estimate"), "fold")
        == [("TRAIN",)] * 2
    )


def test_missing_anchors_table_raises(spark, root):
    with pytest.raises(MissingTableError, match="problem_anchors"):
        Portfolio(spark, str(root)).anchors()


def test_runs_command_prints_run_log(root, capsys):
    cli.main(["runs", "--root", str(root)])
    assert "dim_tiempo|OK|13150|6|" in capsys.readouterr().out.replace(" ", "")


def test_streaming_jobs_persist_tables_under_root(spark, tmp_path, capsys):
    (tmp_path / "landing/detalle").mkdir(parents=True)
    (tmp_path / "landing/detalle/a.csv").write_text(
        EXPORTS["detalle"], encoding="utf-8"
    )
    report = {
        "report_id": 7,
        "received_at": datetime(2026, 1, 2),
        DECLARED_AT: "2026-01-01",
    }
    report |= {CODE: "1", "avance_ejecucion": "90", "avance_fisico": "10"}
    write_parquet(
        tmp_path / "f12b_feed.parquet/0.parquet", SCHEMAS["f12b_feed"], [report]
    )

    for job in ("bronze", "alerts", "alerts"):
        capsys.readouterr()
        cli.main(["stream", job, "--root", str(tmp_path)])
    assert capsys.readouterr().out.count("SALUD") == 1


def test_every_query_is_listed_and_described(capsys):
    cli.main(["list"])
    listed = capsys.readouterr().out.split()
    for name in all_queries():
        cli.main(["describe", name])
        summary, _, detail = capsys.readouterr().out.partition("\n\n")
        assert name in listed and summary and detail, name
