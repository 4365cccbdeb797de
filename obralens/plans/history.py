"""Type 2 slowly changing dimension (SCD) of projects, built from successive full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    when,
)

from obralens.functions.dates import timestamp_ntz_literal
from obralens.operators.ordering import first_per_key
from obralens.plans.dimensions import PROJECT_ATTRIBUTES, build_project_dimension
from obralens.plans.exports import ExportSnapshot, ProcessedExportLog, join_snapshots
from obralens.schema import CODE
from obralens.sources.keyed_table import KeyedTable
from obralens.sources.storage import empty_table

TRACKED_COLUMNS = [name for name in PROJECT_ATTRIBUTES if name != CODE]
HISTORY_SCHEMA = (
    f"{CODE} string, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    + ", ".join(f"{name} string" for name in TRACKED_COLUMNS)
)


class ProjectHistory:
    """SCD Type 2 table with one row per project code and period of unchanged attributes.

    A version is valid from its first export (inclusive) until one omits or changes it (exclusive).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._versions = KeyedTable(spark, f"{base_dir}/versions", [CODE, "version_no"])
        self._merged = ProcessedExportLog(spark, f"{base_dir}/merged")

    def read(self, with_replaced: bool = False) -> DataFrame:
        """Read all versions. `with_replaced` may add the superseded open rows of closed versions."""
        if self._versions.exists():
            return self._versions.read(with_replaced)
        return empty_table(self._spark, HISTORY_SCHEMA)

    def merge(self, export: ExportSnapshot) -> None:
        """Close outdated versions and insert new ones from an export, in one idempotent upsert."""
        if not self._merged.is_due(export.exported_at):
            return
        export_ts = timestamp_ntz_literal(export.exported_at)
        previous = col("before")
        current = col("now")
        incoming = build_project_dimension(export.projects).select(
            CODE,
            lit(1).alias("version_no"),
            export_ts.alias("valid_from"),
            lit(None).cast("timestamp_ntz").alias("valid_to"),
            *TRACKED_COLUMNS,
        )
        # A version is only rewritten to close it, so its closed row supersedes its open row.
        newest_first = [desc("version_no"), desc_nulls_last("valid_to")]
        latest_versions = first_per_key(
            self.read(with_replaced=True), [CODE], newest_first
        )

        is_open = previous.isNotNull() & previous["valid_to"].isNull()
        old_values, new_values = (
            array(*(row[name] for name in TRACKED_COLUMNS))
            for row in (previous, current)
        )
        is_unchanged = is_open & current.isNotNull() & (old_values == new_values)
        next_version_no = coalesce(previous["version_no"] + 1, lit(1))
        closed_version = when(is_open, previous.withField("valid_to", export_ts))
        new_version = current.withField("version_no", next_version_no)
        changed = join_snapshots(latest_versions, incoming, CODE).where(~is_unchanged)
        versions = changed.select(
            explode(array(closed_version, new_version)).alias("version")
        )
        self._versions.upsert(versions.where(isnotnull("version")).select("version.*"))
        self._merged.enter(export.exported_at)
