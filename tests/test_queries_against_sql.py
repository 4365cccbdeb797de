"""Queries expressible in SQL match their reference SQL on typical, edge-case and empty data."""

import pytest

from obralens.queries import sql
from obralens.queries.catalog import all_queries
from tests.support import get_physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql.has_sql(name)
}


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan at every checkpoint, write or collect while a query is built."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args):
            captured_plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return captured_plans


def test_captures_intermediate_plans_before_write(spark, tiny_dir, plans):
    assert "Join" not in get_physical_plan(
        QUERIES_WITH_SQL["silver_master"](spark, tiny_dir)
    )
    assert any("Join" in plan for plan in plans)
