"""Tests for the star schema: dimensions, fact table, validation and pipeline exports."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from obralens.plans import dimensions, medallion, star
from obralens.plans.projects import projects_from_gold
from obralens.plans.run_record import read_run_records
from obralens.plans.validation import DuplicateKeyError
from obralens.queries.portfolio import Portfolio
from obralens.sources.storage import MissingTableError
from tests.support import run_reference_sql, collect_sorted_tuples

AS_OF = datetime(2026, 6, 30)


def members(folder: str, dimension: dimensions.Dimension) -> dict[tuple, tuple]:
    """Map each natural key to its expected dimension row.

    Surrogate keys follow natural key order; attributes come from the key's first listing.
    """
    first_by_key = {}
    listings = run_reference_sql(folder, "project_universe")
    for row in sorted(listings, key=lambda row: (row["lifecycle"], row["row_no"])):
        first_by_key.setdefault(tuple(map(row.get, dimension.natural_key)), row)
    keys = sorted(
        first_by_key, key=lambda key: [(part is not None, part) for part in key]
    )
    return {
        key: (surrogate_key, *key, *map(first_by_key[key].get, dimension.attributes))
        for surrogate_key, key in enumerate(keys, start=1)
    }


def resolved_projects(folder: str, columns: list[str]) -> list[tuple]:
    rows = []
    for project in run_reference_sql(folder, "projects"):
        timestamp = project["fecha_registro"]
        registered_date = (
            timestamp.date() if timestamp and 2000 <= timestamp.year <= 2035 else None
        )
        project |= {
            "sk_proyecto": project["codigo_unico"],
            "fecha_registro": registered_date,
        }
        rows.append(tuple(project[name] for name in columns))
    return rows


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_date_dimension_has_expected_range_and_attributes(spark):
    rows = collect_sorted_tuples(dimensions.build_date_dimension(spark))
    assert len(rows) == 13_149
    assert rows[0] == (date(2000, 1, 1), 2000, 1, 1, "Enero", 20000101)
    assert (date(2024, 9, 8), 2024, 9, 3, "Setiembre", 20240908) in rows
    assert rows[-1] == (date(2035, 12, 31), 2035, 12, 4, "Diciembre", 20351231)


def test_projects_from_gold_match_direct_query(spark, odd_dir):
    portfolio = Portfolio(spark, odd_dir)
    direct_df = portfolio.projects()
    assert collect_sorted_tuples(
        projects_from_gold(portfolio.gold()), *direct_df.columns
    ) == collect_sorted_tuples(direct_df)


def test_pipeline_writes_every_step_and_is_idempotent_and_resumable(
    spark, tiny_dir, tmp_path
):
    portfolio = Portfolio(spark, tiny_dir)
    raw_df = portfolio.table("csv_records")
    classifier = portfolio.classifier()
    pipeline = medallion.Medallion(spark, str(tmp_path), AS_OF, raw_df, classifier)
    assert tuple(pipeline.run()) == medallion.STEPS
    fact_rows = collect_sorted_tuples(pipeline.export[star.FACT])

    assert {path.name for path in (tmp_path / "export").iterdir()} == {
        "fact_inversiones",
        "dim_proyecto",
        "dim_ubicacion",
        "dim_institucion",
        "dim_estructura",
        "dim_tiempo",
    }
    assert pipeline.read("reports/star/validation").count() == 15
    for name in (
        "bronze/numeric_histograms",
        "gold/staleness_histogram",
        "star/segments",
    ):
        assert not pipeline.read(f"reports/{name}").isEmpty()
    profile = (tmp_path / "reports/bronze/profile.md").read_text(encoding="utf-8")
    assert profile.count("\n## ") == 5 and "Limitar a 100" in profile

    pipeline.run()
    assert collect_sorted_tuples(pipeline.export[star.FACT]) == fact_rows

    silver_mtimes = get_file_mtimes(tmp_path / "silver")
    resumed_pipeline = medallion.Medallion(spark, str(tmp_path), AS_OF)
    assert list(resumed_pipeline.run(first="gold")) == [
        "gold",
        "eda_gold",
        "star_schema",
    ]
    assert collect_sorted_tuples(resumed_pipeline.export[star.FACT]) == fact_rows
    assert get_file_mtimes(tmp_path / "silver") == silver_mtimes


@pytest.mark.parametrize("step", medallion.STEPS[1:])
def test_step_fails_when_upstream_layer_is_missing(spark, tmp_path, step):
    with pytest.raises(MissingTableError):
        medallion.Medallion(spark, str(tmp_path), AS_OF).run(first=step)
    assert [path.name for path in tmp_path.iterdir()] == ["runs"]
    runs_df = read_run_records(spark, str(tmp_path))
    assert collect_sorted_tuples(runs_df, "step", "status") == [
        (step, "FAILED"),
        ("total", "FAILED"),
    ]


@pytest.mark.parametrize("steps", [("platinum", "gold"), ("gold", "silver")])
def test_pipeline_rejects_unknown_or_out_of_order_steps(spark, tmp_path, steps):
    with pytest.raises(ValueError, match=steps[0]):
        medallion.Medallion(spark, str(tmp_path), AS_OF).run(*steps)


def test_external_bronze_layer_is_read_only(spark, tmp_path):
    pipeline = medallion.Medallion(
        spark, f"{tmp_path}/run", AS_OF, bronze_folder=f"{tmp_path}/theirs"
    )
    with pytest.raises(ValueError, match="only read"):
        pipeline.run(first="bronze")


def test_duplicate_fact_key_prevents_export(spark, odd_dir, tmp_path, monkeypatch):
    def duplicate_projects(gold):
        return projects_from_gold(gold).union(projects_from_gold(gold))

    monkeypatch.setattr(medallion, "projects_from_gold", duplicate_projects)
    pipeline = replace(Portfolio(spark, odd_dir).medallion(), root=str(tmp_path))
    with pytest.raises(DuplicateKeyError):
        pipeline.run(first="silver")
    assert not (tmp_path / "export").exists()
