"""Helpers for building small tables and for comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obralens.queries import sql

# DuckDB rounds a double's binary value and Spark its decimal form, so halfway values may differ.
ROUNDED_COLUMNS = ("pct_ejecucion_presupuestal", "brecha_media")


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and tuples or dicts. Dicts may omit columns."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def source(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a raw source DataFrame with a string column per dict key and a 1-based `row_no`."""
    column_names = dict.fromkeys(name for row in rows for name in row)
    schema = ", ".join(
        ["row_no bigint", *(f"`{name}` string" for name in column_names)]
    )
    return table(
        spark,
        schema,
        ({"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)),
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence | dict]) -> None:
    """Write rows as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def column(df: DataFrame, name: str, by: str = "row_no") -> list:
    """Collect one column's values, ordered by the `by` column."""
    return [row[name] for row in df.orderBy(by).collect()]


def collect_sorted_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(
        tuple(row)
        for row in (df.select(*column_names) if column_names else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floating-point values last."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(rows, key=sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's reference SQL queries in DuckDB and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(sql.build_statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], column_names: Sequence[str] = ()
) -> None:
    """Assert that rows match in any order, allowing floating-point error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    rounded_indices = {
        i for i, name in enumerate(column_names) if name in ROUNDED_COLUMNS
    }
    for actual_row, expected_row in zip(actual, expected):
        for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True)):
            assert _values_match(a, b, 0.010001 if i in rounded_indices else 1e-9), (
                actual_row,
                expected_row,
            )


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL query."""
    actual = result_df.toArrow()
    expected = (
        connect_duckdb(data_dir).sql(sql.build_statement(query_name)).to_arrow_table()
    )
    assert actual.column_names == expected.column_names
    assert list(map(_format_arrow_type, actual.schema.types)) == list(
        map(_format_arrow_type, expected.schema.types)
    )
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in rows.to_pylist()] for rows in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows, actual.column_names)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_records(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total shuffle write records across its stages."""
    return sum(stage.shuffleWriteRecords() for stage in _get_job_stages(spark, job))


def count_scanned_records(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total records its stages read from tables and files."""
    return sum(stage.inputRecords() for stage in _get_job_stages(spark, job))


def _get_job_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    sc.setJobGroup(group_id := uuid.uuid4().hex, "counting records")
    job()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    # Long sessions evict skipped stages from the status store first; they processed no records.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def _format_arrow_type(kind: pa.DataType) -> str:
    return f"list<{kind.value_type}>" if pa.types.is_list(kind) else str(kind)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
