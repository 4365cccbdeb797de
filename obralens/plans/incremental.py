"""Incremental updates to stored tables.

Every merge is idempotent and writes only changed rows, so an interrupted batch can safely be
retried. For small batches, the keys are broadcast to look up existing rows, so the target table is
scanned but not shuffled.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from obralens.operators.joins import build_batch_key_filter, lookup_join, shuffle_join
from obralens.plans.projects import (
    derive_project_metrics,
    deduplicate_forms,
    deduplicate_listings,
)
from obralens.plans.reports import (
    REPORT_ORDER,
    get_invalid_reports,
    get_latest_reports,
    get_valid_reports,
)
from obralens.plans.star import FACT_KEY, SURROGATE_KEYS, select_fact_columns
from obralens.plans.validation import require_unique_key
from obralens.schema import ACTIVE, CLOSED, CODE, DECLARED_AT, PROBLEM, PROGRESS_COLUMNS
from obralens.session import run_concurrently
from obralens.sources.keyed_table import KeyedTable
from obralens.sources.storage import checkpoint_reliably

KEPT = "KEPT"
UPDATED = "UPDATED"
INSERTED = "INSERTED"

STATE_COLUMNS = (DECLARED_AT, *PROGRESS_COLUMNS, "devengado_acumulado", PROBLEM)


def build_initial_state(forms: DataFrame) -> DataFrame:
    """Build the initial monitoring state from the first form for each project code."""
    null_report_id = lit(None).cast("bigint").alias("report_id")
    return deduplicate_forms(forms).select(
        CODE, lit(KEPT).alias("origin"), null_report_id, *STATE_COLUMNS
    )


def get_newer_reports(reports: DataFrame, state: DataFrame) -> DataFrame:
    """Return each code's latest report if newer than its `state` row, attached as `previous`."""
    return _filter_newer_than_state(get_latest_reports(reports), state)


def get_reports_newer_than_stored(reports: DataFrame, state: KeyedTable) -> DataFrame:
    """Like `get_newer_reports`, for a stored state. Small batches shuffle only matching codes."""
    latest_reports = checkpoint_reliably(get_latest_reports(reports))
    return _filter_newer_than_state(latest_reports, state.read_for(latest_reports))


class MonitoringState:
    """Stores the latest monitoring state per project code and quarantines invalid reports."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(spark, f"{base_dir}/state", [CODE])
        self.quarantine = KeyedTable(spark, f"{base_dir}/quarantine", ["report_id"])

    def start_from(self, forms: DataFrame) -> None:
        """Overwrite the state table with the initial state built from the monitoring forms."""
        self.table.replace(build_initial_state(forms))

    def merge(self, raw_reports: DataFrame, as_of: datetime) -> None:
        """Merge a batch of raw reports. Batches may arrive out of order or be replayed."""
        upsert_valid = partial(self._take_in, get_valid_reports(raw_reports, as_of))
        quarantine_invalid = partial(
            self._set_aside, get_invalid_reports(raw_reports, as_of)
        )
        run_concurrently(raw_reports.sparkSession, [upsert_valid, quarantine_invalid])

    def _take_in(self, reports: DataFrame) -> None:
        had_form = col("previous.origin").isin(KEPT, UPDATED)
        origin = when(had_form, UPDATED).otherwise(INSERTED).alias("origin")
        updates = get_reports_newer_than_stored(
            reports.select(CODE, "report_id", *STATE_COLUMNS), self.table
        )
        self.table.upsert(updates.select(CODE, origin, "report_id", *STATE_COLUMNS))

    def _set_aside(self, invalid_reports: DataFrame) -> None:
        self.quarantine.upsert(self.quarantine.absent(invalid_reports))


def write_fact_snapshot(fact: KeyedTable, df: DataFrame) -> None:
    """Validate key uniqueness and overwrite the fact table. Refreshes check only their own keys."""
    df = checkpoint_reliably(df)
    require_unique_key(df)
    fact.replace(df)


def refresh_fact(
    fact: KeyedTable, listings: DataFrame, winners: DataFrame, as_of: datetime
) -> DataFrame:
    """Recompute and upsert fact rows for only the projects in `winners`.

    `winners` has one report per code, which replaces the project's form. All business rules are
    reapplied as in a full rebuild, but existing surrogate keys are preserved. Returns the full
    fact table with a `refreshed` flag and each row's `previous_band`.
    """
    winners = checkpoint_reliably(winners.select(CODE, *STATE_COLUMNS))
    filter_to_batch = build_batch_key_filter(winners, [CODE])
    code = col(FACT_KEY).alias(CODE)
    band = col("semaforo_brecha")
    existing = fact.read_for(winners.select(col(CODE).alias(FACT_KEY)))
    previous = existing.select(code, *SURROGATE_KEYS, band.alias("previous_band"))
    joined = deduplicate_listings(filter_to_batch(listings)).join(winners, CODE)
    refreshed = checkpoint_reliably(
        select_fact_columns(
            derive_project_metrics(joined, as_of).join(previous, CODE), "previous_band"
        )
    )
    require_unique_key(refreshed)
    fact.upsert(refreshed.drop("previous_band"))
    return (
        lookup_join(
            fact.read(),
            refreshed.select(FACT_KEY, "previous_band"),
            [FACT_KEY],
            FACT_KEY,
        )
        .withColumn("refreshed", isnotnull("previous_band"))
        .withColumn("previous_band", coalesce("previous_band", band))
    )


def build_project_list(listings: DataFrame) -> DataFrame:
    """Return the first listing for each non-null code, dropping the source row number."""
    return deduplicate_listings(listings.where(isnotnull(CODE))).drop("row_no")


def upsert_export(projects: KeyedTable, export_listings: DataFrame) -> DataFrame:
    """Upsert a partial export into the stored project list. No rows are deleted.

    Returns every project in the merged list with its `change_kind` and `previous_cost`.
    """
    incoming = checkpoint_reliably(build_project_list(export_listings))
    existing = projects.read_for(incoming).select(
        CODE, struct(*incoming.columns).alias("old")
    )
    old = col("old")

    def has_transitioned(from_state: str, to_state: str):
        return (old["lifecycle"] == from_state) & (col("lifecycle") == to_state)

    def has_changed(col_name: str):
        return ~old[col_name].eqNullSafe(col(col_name))

    change_kind = (
        when(old.isNull(), "NEW")
        .when(has_transitioned(ACTIVE, CLOSED), "CLOSED")
        .when(has_transitioned(CLOSED, ACTIVE), "REOPENED")
        .when(has_changed("situacion") | has_changed("costo_actualizado"), "CHANGED")
        .otherwise("UNCHANGED")
    )
    compared = checkpoint_reliably(
        shuffle_join(incoming, existing, [CODE]).select(
            *incoming.columns,
            change_kind.alias("change_kind"),
            old["costo_actualizado"].alias("previous_cost"),
            old.eqNullSafe(struct(*incoming.columns)).alias("is_stored"),
        )
    )
    projects.upsert(compared.where(~col("is_stored")).select(*incoming.columns))

    changes = compared.select(CODE, "change_kind", "previous_cost")
    cost = col("costo_actualizado")
    is_in_export = isnotnull("change_kind")
    return (
        projects.read()
        .join(changes, CODE, "left")
        .select(
            CODE,
            coalesce("change_kind", lit(KEPT)).alias("change_kind"),
            "lifecycle",
            "situacion",
            cost,
            when(is_in_export, col("previous_cost"))
            .otherwise(cost)
            .alias("previous_cost"),
        )
    )


def _filter_newer_than_state(latest_reports: DataFrame, state: DataFrame) -> DataFrame:
    """Keep reports that are newer than their state row.

    Nulls sort first, so a report supersedes a row with no timestamp or a form with the same one.
    """
    previous = state.select(CODE, struct("*").alias("previous"))
    previous_sort_key = struct(
        *(col("previous")[name].alias(name) for name in REPORT_ORDER)
    )
    return shuffle_join(latest_reports, previous, [CODE]).where(
        struct(*REPORT_ORDER) > previous_sort_key
    )
