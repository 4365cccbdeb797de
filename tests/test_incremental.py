"""Merges into stored tables are idempotent and independent of batch boundaries and order."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import isnull

from obralens.plans import incremental, silver
from obralens.plans.dimensions import INSTITUTION
from obralens.plans.star import FACT_KEY, SURROGATE_KEYS
from obralens.plans.validation import DuplicateKeyError
from obralens.queries.portfolio import Portfolio
from obralens.queries.star import fact_investments
from obralens.schema import CODE, DECLARED_AT
from obralens.sources.keyed_table import KeyedTable
from obralens.sources.tables import SCHEMAS
from tests.support import (
    count_shuffled_records,
    source,
    run_reference_sql,
    table,
    collect_sorted_tuples,
)

AS_OF = datetime(2026, 6, 30)


def first_record_by_code(data_dir: str) -> dict[str, dict]:
    listings = run_reference_sql(data_dir, "project_universe")
    listings.sort(key=lambda row: (row["lifecycle"], row["row_no"]), reverse=True)
    return {row[CODE]: row for row in listings if row[CODE]}


def test_merge_keeps_existing_form_only_if_strictly_newer_than_report(spark, tmp_path):
    form_dates = {"later": "2026-01-03", "same": "2026-01-02", "untimed": None}
    rows = (
        {CODE: code, DECLARED_AT: date, "avance_fisico": "5"}
        for code, date in form_dates.items()
    )
    f12b_df = source(spark, *rows)
    defaults = {"received_at": datetime(2026, 1, 2), DECLARED_AT: "2026-01-02"}
    reports = [{CODE: code} for code in (*form_dates, "new", None)]
    reports += [
        {CODE: "same", DECLARED_AT: ts} for ts in ("junk", "2026-01-02 00:00:01")
    ]
    feed_rows = [
        defaults | report | {"report_id": i} for i, report in enumerate(reports)
    ]

    state = incremental.MonitoringState(spark, str(tmp_path))
    state.start_from(silver.monitoring_forms(f12b_df, AS_OF))
    state.merge(table(spark, SCHEMAS["f12b_feed"], feed_rows), AS_OF)
    assert collect_sorted_tuples(
        state.table.read(), CODE, "origin", "report_id", "avance_fisico"
    ) == [
        ("later", "KEPT", None, 5.0),
        ("new", "INSERTED", 3, None),
        ("same", "UPDATED", 1, None),
        ("untimed", "UPDATED", 2, None),
    ]
    reasons = collect_sorted_tuples(state.quarantine.read(), "report_id", "reason")
    assert reasons == [(4, "NO_CODE"), (5, "NO_TIME"), (6, "DECLARED_AFTER_RECEIPT")]


def test_fact_refresh_is_idempotent_preserves_keys_and_rejects_duplicates(
    spark, odd_dir, tmp_path
):
    portfolio = Portfolio(spark, odd_dir)
    fact_table = KeyedTable(spark, str(tmp_path), [FACT_KEY])
    fact_table.replace(fact_investments(spark, odd_dir))
    before_df = fact_table.read()
    initial_state_df = incremental.build_initial_state(portfolio.forms())
    updates_df = incremental.get_newer_reports(portfolio.reports(), initial_state_df)

    def refresh() -> list[tuple]:
        incremental.refresh_fact(fact_table, portfolio.listings(), updates_df, AS_OF)
        return collect_sorted_tuples(fact_table.read())

    assert collect_sorted_tuples(before_df) != refresh() == refresh()
    key_cols = (FACT_KEY, *SURROGATE_KEYS)
    assert collect_sorted_tuples(fact_table.read(), *key_cols) == collect_sorted_tuples(
        before_df, *key_cols
    )

    with pytest.raises(DuplicateKeyError):
        incremental.write_fact_snapshot(
            fact_table, before_df.union(before_df.where(isnull(FACT_KEY)))
        )
    fact_table.replace(before_df.union(before_df))
    with pytest.raises(DuplicateKeyError):
        refresh()


def test_small_refresh_shuffles_only_affected_keys(at_scale, sample_dir, tmp_path):
    portfolio = Portfolio(at_scale, sample_dir)
    fact_table = KeyedTable(at_scale, str(tmp_path), [FACT_KEY])
    incremental.write_fact_snapshot(fact_table, fact_investments(at_scale, sample_dir))
    initial_state_df = incremental.build_initial_state(portfolio.forms())
    updates_df = (
        incremental.get_newer_reports(portfolio.reports(), initial_state_df)
        .limit(5)
        .checkpoint()
    )
    refresh = partial(
        incremental.refresh_fact, fact_table, portfolio.listings(), updates_df, AS_OF
    )
    assert (
        0
        < count_shuffled_records(at_scale, refresh)
        < 100
        < fact_table.read().count() / 10
    )


def test_export_upsert_is_idempotent(spark, odd_dir, tmp_path):
    portfolio = Portfolio(spark, odd_dir)
    export_df = portfolio.export_listings()
    project_table = KeyedTable(spark, f"{tmp_path}/projects", [CODE])
    project_table.replace(incremental.build_project_list(portfolio.listings()))
    institution_table = KeyedTable(spark, f"{tmp_path}/bodies", INSTITUTION.natural_key)
    institution_table.replace(INSTITUTION.build(portfolio.listings()))

    incremental.upsert_export(project_table, export_df)
    INSTITUTION.add_members(institution_table, export_df)
    after_first_upsert = collect_sorted_tuples(
        project_table.read()
    ), collect_sorted_tuples(institution_table.read())

    change_kinds_df = (
        incremental.upsert_export(project_table, export_df)
        .select("change_kind")
        .distinct()
    )
    INSTITUTION.add_members(institution_table, export_df)
    assert (
        collect_sorted_tuples(project_table.read()),
        collect_sorted_tuples(institution_table.read()),
    ) == after_first_upsert
    assert collect_sorted_tuples(change_kinds_df) == [("KEPT",), ("UNCHANGED",)]
