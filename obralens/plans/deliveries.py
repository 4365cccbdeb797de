"""Change data capture for the star schema, so BI extracts refresh without a full fact reload."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from obralens.functions.dates import timestamp_ntz_literal
from obralens.operators.joins import lookup_join
from obralens.operators.shaping import union_all, union_with_label
from obralens.plans import star
from obralens.plans.dimensions import (
    KEYED_DIMENSIONS,
    Dimension,
    build_date_dimension,
    build_project_dimension,
)
from obralens.plans.exports import (
    ExportSnapshot,
    ProcessedExportLog,
    folder_name,
    join_snapshots,
)
from obralens.plans.star import CALENDAR, FACT, FACT_KEY, PROJECT_DIMENSION
from obralens.plans.validation import require_unique_key
from obralens.schema import CODE, PROBLEM
from obralens.session import run_concurrently_by_name
from obralens.sources import storage
from obralens.sources.csv_export import exported, read_exported_table
from obralens.sources.keyed_table import KeyedTable

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
OPERATION = "operation"

DIMENSIONS = {dimension.table: dimension for dimension in KEYED_DIMENSIONS}
MEMBER_KEYS = {
    FACT: (FACT_KEY,),
    PROJECT_DIMENSION: (CODE,),
    **{name: dimension.natural_key for name, dimension in DIMENSIONS.items()},
}

CHANGE_LOG_SCHEMA = (
    "exported_at timestamp_ntz, table_name string, member string, sector string, operation string, "
    "costo_actualizado double, brecha double, ubigeo string, entidad string, funcion string, "
    f"{PROBLEM} string"
)


class StarChangeExporter:
    """Writes each export's changed rows to `<folder>/deliveries/<export>/<table>` as CSV.

    The delivered state is persisted, so an export does not depend on earlier exports' files.
    Location, institution and structure members are never deleted and keep their surrogate keys.
    All changes are staged before any are published or upserted, and retries resume from staging.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._delivered = ProcessedExportLog(spark, f"{folder}/delivered")
        self._tables = {
            name: KeyedTable(spark, f"{folder}/star/{name}", keys)
            for name, keys in MEMBER_KEYS.items()
        }

    def deliver(self, export: ExportSnapshot) -> None:
        """Publish an export's changes. Skip delivered exports and reject duplicate fact keys."""
        if not self._delivered.is_due(export.exported_at):
            return
        export_name = folder_name(export.exported_at)
        staged_exports = set(storage.list_folder(self._spark, f"{self._folder}/staged"))
        if interrupted_exports := staged_exports - {
            export_name,
            *map(folder_name, self._delivered.finished()),
        }:
            raise ValueError(
                f"The delivery of {min(interrupted_exports)} was stopped; repeat it first"
            )
        require_unique_key(export.projects.select(col(CODE).alias(FACT_KEY)))
        changes = self._stage(export, f"{self._folder}/staged/{export_name}")

        def publish(name: str) -> None:
            exported(
                changes[name],
                self._path(export.exported_at, name),
                star.workbook_header,
            )
            if name in self._tables:
                self._tables[name].upsert(changes[name])

        run_concurrently_by_name(self._spark, changes, publish)
        self._delivered.enter(export.exported_at)

    def current(self, table_name: str) -> DataFrame:
        """Return the current state of a star schema table, excluding deleted rows."""
        return (
            self._tables[table_name]
            .read()
            .where(col(OPERATION) != DELETE)
            .drop(OPERATION)
        )

    def delivered(self, table_name: str) -> DataFrame:
        """Read all delivered CSV rows for a table, each tagged with its `exported_at`."""
        schema = self._tables[table_name].read(with_replaced=True).schema
        return union_all(
            read_exported_table(
                self._spark, self._path(exported_at, table_name), schema
            ).withColumn("exported_at", timestamp_ntz_literal(exported_at))
            for exported_at in self._delivered.finished()
        )

    def change_log(self) -> DataFrame:
        """Return one `CHANGE_LOG_SCHEMA` row per delivered change.

        Surrogate keys are resolved against the delivered dimensions, as in a BI tool.
        """
        empty_log = storage.empty_table(self._spark, CHANGE_LOG_SCHEMA)
        if not self._delivered.finished():
            return empty_log
        tables = run_concurrently_by_name(self._spark, self._tables, self.delivered)
        for name, dimension in DIMENSIONS.items():
            members = tables[name].select(
                dimension.surrogate_key, *dimension.natural_key
            )
            tables[FACT] = lookup_join(
                tables[FACT], members, [dimension.surrogate_key], FACT_KEY
            )
        logged_columns = {
            FACT: ("costo_actualizado", "brecha", "ubigeo", "entidad", "funcion"),
            PROJECT_DIMENSION: (PROBLEM,),
        }

        def build_log_entries(name: str) -> DataFrame:
            *key_prefix, member_key = MEMBER_KEYS[name]
            not_deleted = col(OPERATION) != DELETE
            values = (
                when(not_deleted, col(column)).alias(column)
                for column in logged_columns.get(name, ())
            )
            member_key = col(member_key).alias("member")
            return tables[name].select(
                "exported_at", member_key, *key_prefix, OPERATION, *values
            )

        changes = union_with_label(
            {name: build_log_entries(name) for name in tables}, "table_name"
        )
        return union_all([empty_log, changes])

    def _stage(
        self, export: ExportSnapshot, staging_dir: str
    ) -> Mapping[str, DataFrame]:
        def read_or_stage(
            name: str, compute_changes: Callable[[str], DataFrame]
        ) -> DataFrame:
            if storage.is_complete(self._spark, f"{staging_dir}/{name}"):
                return storage.read_stored_table(self._spark, f"{staging_dir}/{name}")
            return storage.stored(compute_changes(name), f"{staging_dir}/{name}")

        def find_new_members(name: str) -> DataFrame:
            return _mark_as_inserts(
                self._new_members(DIMENSIONS[name], export.listings)
            )

        changes = run_concurrently_by_name(
            self._spark, DIMENSIONS, lambda name: read_or_stage(name, find_new_members)
        )

        def find_changed_rows(name: str) -> DataFrame:
            if name == PROJECT_DIMENSION:
                return self._differences(name, build_project_dimension(export.projects))
            members = {
                name: self._with_stored(name, changes[name]) for name in DIMENSIONS
            }
            return self._differences(name, star.build_fact(export.projects, members))

        large_tables = [FACT, PROJECT_DIMENSION]
        changes |= run_concurrently_by_name(
            self._spark,
            large_tables,
            lambda name: read_or_stage(name, find_changed_rows),
        )
        if not self._delivered.finished():
            changes[CALENDAR] = _mark_as_inserts(build_date_dimension(self._spark))
        return changes

    def _new_members(self, dimension: Dimension, listings: DataFrame) -> DataFrame:
        table = self._tables[dimension.table]
        if table.exists():
            return dimension.new_members(table, listings)
        return dimension.build(listings)

    def _with_stored(self, table_name: str, new_members: DataFrame) -> DataFrame:
        table = self._tables[table_name]
        dimension = DIMENSIONS[table_name]
        if not table.exists():
            return new_members
        # Members are immutable, but a retried delivery writes them again, so deduplicate.
        members = table.read(with_replaced=True).unionByName(new_members)
        keys = members.select(
            dimension.surrogate_key, *dimension.natural_key
        ).distinct()
        return storage.checkpoint_reliably(keys)

    def _differences(self, table_name: str, snapshot: DataFrame) -> DataFrame:
        if not self._tables[table_name].exists():
            return _mark_as_inserts(snapshot)
        old_row, new_row = col("before"), col("now")
        operation = (
            when(old_row.isNull(), INSERT)
            .when(new_row.isNull(), DELETE)
            .otherwise(UPDATE)
        )
        return (
            join_snapshots(self.current(table_name), snapshot, *MEMBER_KEYS[table_name])
            .where(~old_row.eqNullSafe(new_row))
            .select(coalesce(new_row, old_row).alias("row"), operation.alias(OPERATION))
            .select("row.*", OPERATION)
        )

    def _path(self, exported_at: datetime, table_name: str) -> str:
        return f"{self._folder}/deliveries/{folder_name(exported_at)}/{table_name}"


def _mark_as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumn(OPERATION, lit(INSERT))
