"""Access to a directory of input tables and the lazily evaluated views that queries build on."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from obralens import schema
from obralens.learning.encoders import WordModel
from obralens.plans import bronze, silver
from obralens.plans.exports import ExportSnapshot, read_exports
from obralens.plans.gold import build_gold
from obralens.plans.medallion import Medallion
from obralens.plans.problems import ProblemClassifier, count_problem_texts
from obralens.plans.projects import build_projects_from_sources
from obralens.plans.reports import get_valid_reports
from obralens.session import run_concurrently_by_name, apply_runtime_settings
from obralens.sources.landing import get_files_to_land
from obralens.sources.storage import MissingTableError, exists, new_work_folder
from obralens.sources.tables import read_source, read_table, table_path

# Spark config key for the as-of time of the input tables, and its default value.
AS_OF_SETTING = "spark.obralens.asOf"
DEFAULT_AS_OF = "2026-06-30 00:00:00"


@dataclass(frozen=True)
class Portfolio:
    """Views over the project tables in `folder`. Each view reads only the tables it needs.

    If `folder` is the root of a pipeline run, the three sources are read from its bronze layer.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_runtime_settings(self.spark)

    @property
    def as_of(self) -> datetime:
        """The reference time for calculating delays."""
        return datetime.fromisoformat(self.spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF))

    @cached_property
    def is_run_root(self) -> bool:
        """Whether `folder` contains a bronze layer."""
        return exists(self.spark, f"{self.folder}/bronze")

    def table(self, name: str) -> DataFrame:
        """Read an input table with all its columns."""
        if name in schema.DATASETS and self.is_run_root:
            path = table_path(f"{self.folder}/bronze", name)
            return bronze.with_source_order(bronze.read_bronze(self.spark, path))
        return read_table(self.spark, self.folder, name)

    def bronze(self, datasets: Sequence[str] = schema.DATASETS) -> dict[str, DataFrame]:
        """Read the raw sources with all their columns."""
        return run_concurrently_by_name(self.spark, datasets, self.table)

    def source(self, name: str) -> DataFrame:
        """Read a raw source with at least the columns required by silver."""
        if self.is_run_root:
            return self.table(name)
        return read_source(self.spark, self.folder, name, schema.SELECTED_COLUMNS[name])

    def listings(self, closed: bool = True) -> DataFrame:
        """Return all project listings, cleaned and typed."""
        cierre = self.source("cierre") if closed else None
        return silver.project_listings(self.source("detalle"), cierre, self.as_of)

    def forms(self, classified: bool = False) -> DataFrame:
        """Return all monitoring forms, cleaned and typed."""
        classifier = self.classifier() if classified else None
        return silver.monitoring_forms(self.source("f12b"), self.as_of, classifier)

    def gold(self, closed: bool = True) -> DataFrame:
        """Compute the gold rows without problem categories. The result is not persisted."""
        return build_gold(
            silver.build_silver(self.listings(closed), self.forms()), self.as_of
        )

    def projects(self, closed: bool = True, classified: bool = False) -> DataFrame:
        """Return one gold row per project with its bands, reusing a run's output if up to date."""
        pipeline = Medallion(self.spark, self.folder, self.as_of)
        if self.is_run_root and (stored := pipeline.current_projects()) is not None:
            stored = (
                stored if closed else stored.where(stored.lifecycle == schema.ACTIVE)
            )
            return stored if classified else stored.drop(schema.CATEGORY)
        return build_projects_from_sources(
            self.listings(closed), self.forms(classified), self.as_of
        )

    def problem_texts(self) -> DataFrame:
        """Return the distinct problem texts from the forms."""
        return count_problem_texts(self.forms()).drop("n")

    def word_model(self) -> WordModel:
        """Build a text encoder from the `word_vectors` table."""
        return WordModel(self.table("word_vectors"))

    def anchors(self) -> DataFrame:
        """Read the anchor sentences required for semantic matching; raise if they are missing."""
        path = table_path(self.folder, "problem_anchors")
        if not exists(self.spark, path):
            raise MissingTableError(
                f"Put one sentence per problem category into {path}"
            )
        return self.table("problem_anchors")

    def classifier(self) -> ProblemClassifier:
        """Build the problem classifier from the word model and anchor sentences."""
        return ProblemClassifier(self.word_model(), self.anchors())

    def reports(self) -> DataFrame:
        """Return the valid reports from the feed."""
        return get_valid_reports(self.table("f12b_feed"), self.as_of)

    def export_listings(self) -> DataFrame:
        """Parse listings from the downloaded CSV files, which are a later, partial export."""
        tables = bronze.parse_files(
            get_files_to_land(self.table("csv_records")), ["detalle", "cierre"]
        )
        detalle, cierre = map(bronze.with_source_order, tables.values())
        return silver.project_listings(detalle, cierre, self.as_of)

    def exports(self, root: str) -> Iterator[ExportSnapshot]:
        """Land the full export snapshots under `root` and iterate over them in order."""
        return read_exports(
            self.table("export_series"), root, self.as_of, self.classifier()
        )

    def medallion(self) -> Medallion:
        """Create a pipeline in a new directory, using the raw sources as its bronze layer."""
        root = new_work_folder(self.spark, "medallion")
        bronze_folder = f"{self.folder}/bronze" if self.is_run_root else self.folder
        return Medallion(
            self.spark,
            root,
            self.as_of,
            classifier=self.classifier(),
            bronze_folder=bronze_folder,
        )
