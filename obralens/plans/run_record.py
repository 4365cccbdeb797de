"""Pipeline run log, stored under the output root: status, duration and table sizes per step."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from obralens.plans.bronze import get_data_columns
from obralens.sources import storage

log = logging.getLogger(__name__)

OK, FAILED = "OK", "FAILED"
TOTAL = "total"

RUN_RECORD_SCHEMA = (
    "run_no int, step string, table_name string, status string, n_rows bigint, n_columns int, "
    "seconds double, ended_at timestamp, error string"
)


class TableSize(NamedTuple):
    """A table's row and column counts, excluding lineage columns."""

    n_rows: int | None
    n_columns: int | None

    @classmethod
    def of(cls, df: DataFrame, n_rows: int | None = None) -> "TableSize":
        """Return the size of `df`, counting its rows unless `n_rows` is given."""
        n_columns = len(get_data_columns(df.drop("f12b_row_no")))
        return cls(df.count() if n_rows is None else n_rows, n_columns)


class RunRecord:
    """Records each step of a run as a small JSON file, even when Spark cannot run jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._folder = spark, _folder(root)
        run_prefixes = (
            name.partition("-")[0] for name in storage.list_folder(spark, self._folder)
        )
        self.run_no = max(map(int, filter(str.isdigit, run_prefixes)), default=0) + 1
        self.seconds: dict[str, float] = {}

    @contextmanager
    def step(self, name: str) -> Iterator[dict[str, TableSize]]:
        """Time and record a step, yielding a dict for the caller to fill with table sizes.

        Exceptions are recorded and re-raised.
        """
        start_time, sizes = time.perf_counter(), {}
        try:
            yield sizes
        except BaseException as error:
            self._add(
                name,
                start_time,
                {},
                status=FAILED,
                error=f"{type(error).__name__}: {error}",
            )
            raise
        self._add(name, start_time, sizes, status=OK)

    def _add(
        self, step: str, start_time: float, sizes: dict[str, TableSize], **outcome: str
    ) -> None:
        self.seconds[step] = seconds = time.perf_counter() - start_time
        log.info("Step %s: %s after %.1f s", step, outcome["status"], seconds)
        for name, size in sizes.items():
            log.info("  %s has %d rows and %d columns", name, *size)
        entry = {"run_no": self.run_no, "step": step, "seconds": seconds, **outcome}
        entry["ended_at"] = datetime.now(UTC).isoformat()
        rows = [
            entry | {"table_name": name} | size._asdict()
            for name, size in sizes.items()
        ]
        lines = "".join(f"{json.dumps(row)}\n" for row in rows or [entry])
        path = f"{self._folder}/{self.run_no:06d}-{step}.json"
        storage.write_file(self._spark, path, [lines.encode()])


def read_run_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the run log under `root`: one `RUN_RECORD_SCHEMA` row per run, attempted step and table."""
    return spark.read.json(_folder(root), RUN_RECORD_SCHEMA, mode="DROPMALFORMED")


def _folder(root: str) -> str:
    return f"{root}/runs"
