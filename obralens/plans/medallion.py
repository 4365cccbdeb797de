"""End-to-end pipeline from raw CSV files to the star schema export, under one root directory."""

import hashlib
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obralens.plans import bronze, silver, star
from obralens.plans.dashboard import build_segment_report
from obralens.plans.dimensions import with_unknown_date_member
from obralens.plans.gold import build_gold
from obralens.plans.gold_report import write_gold_report
from obralens.plans.problems import KeywordClassifier
from obralens.plans.profile_report import write_profile
from obralens.plans.projects import projects_from_gold
from obralens.plans.run_record import TOTAL, RunRecord, TableSize
from obralens.plans.validation import get_table_row_counts, validate_star
from obralens.schema import DATASETS
from obralens.session import run_concurrently_by_name, run_concurrently
from obralens.sources import storage
from obralens.sources.download import download_files
from obralens.sources.landing import land_files
from obralens.sources.tables import table_path

STEPS = (
    "download",
    "bronze",
    "eda_preliminary",
    "silver",
    "gold",
    "eda_gold",
    "star_schema",
)

# Lineage file in each stored layer, recording its bronze input fingerprint and as-of timestamps.
ORIGIN_FILE = "_ORIGIN"
MAX_ORIGIN_BYTES = 1_024

TableSizes = dict[str, TableSize]


@dataclass
class Medallion:
    """Seven-step pipeline. Steps share only stored outputs, so a run can start from any step.

    Every run, including a failed one, is appended to the run log returned by `read_run_records`.

    Attributes:
        root: Root directory for all layers, reports and the export.
        as_of: Reference timestamp for measuring delays.
        fetched: Records of fetched files to write to the landing zone; see `land_files`.
        classifier: Classifier that assigns problem categories in the silver layer.
        downloads: Files to download to the landing zone; see `download_files`.
        bronze_folder: Path to a read-only bronze layer outside the root.
        unknown_day: Whether to add an unknown member to the exported date dimension.
        workbook_headers: Whether to format exported headers with `star.workbook_header`.
        export: Star schema tables read back from the exported CSV files; set by the last step.
    """

    spark: SparkSession
    root: str
    as_of: datetime
    fetched: DataFrame | None = None
    classifier: KeywordClassifier = field(default_factory=KeywordClassifier)
    downloads: DataFrame | None = None
    bronze_folder: str | None = None
    unknown_day: bool = False
    workbook_headers: bool = False
    export: star.StarTables | None = field(default=None, init=False)

    @staticmethod
    def steps(first: str, last: str) -> tuple[str, ...]:
        """Return the step names from `first` to `last`, inclusive."""
        for name in (first, last):
            if name not in STEPS:
                raise ValueError(
                    f"Unknown step {name!r}; the steps are {', '.join(STEPS)}"
                )
        if STEPS.index(first) > STEPS.index(last):
            raise ValueError(f"Step {first!r} comes after {last!r}")
        return STEPS[STEPS.index(first) : STEPS.index(last) + 1]

    def run(self, first: str = STEPS[0], last: str = STEPS[-1]) -> dict[str, float]:
        """Run steps `first` to `last` and return their durations in seconds. Abort on failure."""
        steps = self.steps(first, last)
        run_record = RunRecord(self.spark, self.root)
        with run_record.step(TOTAL):
            for name in steps:
                with run_record.step(name) as table_sizes:
                    table_sizes |= getattr(self, f"_run_{name}")() or {}
        return {name: run_record.seconds[name] for name in steps}

    def read(self, name: str) -> DataFrame:
        """A stored table by its path below the root, such as `gold` or `reports/star/segments`."""
        return storage.read_stored_table(self.spark, f"{self.root}/{name}")

    def current_projects(self) -> DataFrame | None:
        """Return the projects table if built from the current bronze data and `as_of`, else None."""
        is_current = (
            self._origin("projects")
            == f"{self._bronze_state()} {self.as_of} {self.as_of}"
        )
        return self.read("projects") if is_current else None

    def _run_download(self) -> None:
        if self.fetched is None and self.downloads is None:
            raise ValueError(
                "Nothing to land: give records or downloads, or start from bronze"
            )
        landing_dir = f"{self.root}/landing"
        reports_dir = f"{self.root}/reports"
        if self.fetched is not None:
            storage.stored(
                land_files(self.fetched, landing_dir), f"{reports_dir}/landing"
            )
        if self.downloads is not None:
            storage.stored(
                download_files(self.downloads, landing_dir), f"{reports_dir}/downloads"
            )

    def _run_bronze(self) -> TableSizes:
        if self.bronze_folder:
            raise ValueError(
                "A bronze layer outside the root is only read; start at a later step"
            )
        return self._sizes(
            bronze.ingest(self.spark, f"{self.root}/landing", f"{self.root}/bronze")
        )

    def _run_eda_preliminary(self) -> None:
        write_profile(self._bronze_tables(), f"{self.root}/reports/bronze", self.as_of)

    def _run_silver(self) -> TableSizes:
        lineage = f"{self._bronze_state()} {self.as_of}"
        detalle, f12b, cierre = map(
            bronze.with_source_order, self._bronze_tables().values()
        )
        listings, forms = run_concurrently(
            self.spark,
            [
                partial(silver.project_listings, detalle, cierre, self.as_of),
                partial(silver.monitoring_forms, f12b, self.as_of, self.classifier),
            ],
        )
        silver_master = self._store(
            silver.build_silver(listings, forms), "silver", lineage
        )
        project_universe = listings.drop(silver.LISTED_PROGRESS)
        return self._sizes(
            {"project_universe": project_universe, "silver_master": silver_master}
        )

    def _run_gold(self) -> TableSizes:
        lineage = f"{self._origin('silver')} {self.as_of}"
        gold_master = self._store(
            build_gold(self.read("silver"), self.as_of), "gold", lineage
        )
        return self._sizes({"gold_master": gold_master})

    def _run_eda_gold(self) -> None:
        write_gold_report(self.read("gold"), f"{self.root}/reports/gold")

    def _run_star_schema(self) -> TableSizes:
        gold = self.read("gold")
        write_projects = partial(
            self._store, projects_from_gold(gold), "projects", self._origin("gold")
        )
        build_dimensions = partial(star.keyed_dimensions, gold)
        projects, dimensions = run_concurrently(
            self.spark, [write_projects, build_dimensions]
        )
        reports_dir = f"{self.root}/reports/star"

        def validate_and_export() -> TableSizes:
            tables = dict(star.build_star(projects, dimensions))
            tables[star.FACT] = storage.stored(tables[star.FACT], f"{self.root}/fact")
            row_counts = get_table_row_counts(
                storage.stored(validate_star(tables), f"{reports_dir}/validation")
            )
            if self.unknown_day:
                tables[star.CALENDAR] = with_unknown_date_member(tables[star.CALENDAR])
                row_counts[star.CALENDAR] += 1
            format_header = star.workbook_header if self.workbook_headers else str
            self.export = star.export_star(tables, f"{self.root}/export", format_header)
            return {
                name: TableSize.of(table, row_counts[name])
                for name, table in tables.items()
            }

        write_segments = partial(
            storage.stored, build_segment_report(projects), f"{reports_dir}/segments"
        )
        return run_concurrently(self.spark, [validate_and_export, write_segments])[0]

    def _store(self, df: DataFrame, name: str, lineage: str) -> DataFrame:
        table = storage.stored(df, f"{self.root}/{name}")
        storage.write_file(
            self.spark, f"{self.root}/{name}/{ORIGIN_FILE}", [lineage.encode()]
        )
        return table

    def _origin(self, name: str) -> str:
        path = f"{self.root}/{name}/{ORIGIN_FILE}"
        if not storage.exists(self.spark, path):
            return "unknown"
        return storage.read_file(self.spark, path, MAX_ORIGIN_BYTES).decode()

    def _sizes(self, tables: dict[str, DataFrame]) -> TableSizes:
        return run_concurrently_by_name(
            self.spark, tables, lambda name: TableSize.of(tables[name])
        )

    def _bronze_state(self) -> str:
        """Hash the bronze directory listings. The fingerprint changes with every write or batch."""
        file_names = [
            storage.list_folder(self.spark, self._bronze_path(name))
            for name in DATASETS
        ]
        return hashlib.sha256(repr(file_names).encode()).hexdigest()

    def _bronze_tables(self) -> dict[str, DataFrame]:
        def read_table(name: str) -> DataFrame:
            return bronze.read_bronze(
                self.spark, self._bronze_path(name), bool(self.bronze_folder)
            )

        return run_concurrently_by_name(self.spark, DATASETS, read_table)

    def _bronze_path(self, name: str) -> str:
        return table_path(self.bronze_folder or f"{self.root}/bronze", name)
