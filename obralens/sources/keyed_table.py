"""A versioned Parquet table that supports upserts by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank

from obralens.operators.joins import (
    build_batch_key_filter,
    null_safe_filter_join,
    exclude_keys,
)
from obralens.operators.shaping import union_all, union_with_label
from obralens.sources import storage

_FULL, _CHANGES = "full", "changes"

# A version is compacted only once the later versions add up to this fraction of its size in bytes.
COMPACTION_RATIO = 0.25


class KeyedTable:
    """A merge-on-read table of numbered versions: full snapshots, each followed by change sets.

    An upsert writes only the changed rows. When there are more than `max_changes` change sets, the
    latest are compacted into one, along with each older version that is not much larger, so small
    updates never rewrite a large snapshot. Versions are immutable and become visible only once
    fully written, so an interrupted job leaves the table unchanged. Concurrent writers are not
    supported. Superseded versions are no longer read and are left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 8
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self, with_replaced: bool = False) -> DataFrame:
        """Return the current rows as a DataFrame that is unaffected by later updates.

        Set `with_replaced` if the caller can tolerate superseded rows. The table is then read in a
        single scan, whereas excluding those rows reads each change set three times.
        """
        return self._current(lambda df: df, with_replaced)

    def read_for(self, batch: DataFrame, with_replaced: bool = False) -> DataFrame:
        """Read current rows to join to a materialised batch, pruned to its keys if it is small."""
        return self._current(build_batch_key_filter(batch, self.keys), with_replaced)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        if not self.exists():
            return df
        batch = storage.checkpoint_reliably(df)
        return null_safe_filter_join(
            batch, self.read_for(batch, with_replaced=True), self.keys, "left_anti"
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a full snapshot."""
        self._write(df, _FULL)

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing all existing rows with matching keys. Matching is null-safe."""
        if not self.exists():
            self.replace(df)
            return
        df = storage.checkpoint_reliably(df)
        if not df.isEmpty():
            self._write(df, _CHANGES)
            self._fold_newest()

    def _fold_newest(self) -> None:
        versions = self._live_versions()
        if len(versions) <= self.max_changes:
            return
        sizes = [
            storage.get_size_bytes(self.spark, f"{self.path}/{name}")
            for name in versions
        ]
        start_index = len(versions) - 2
        while (
            start_index
            and sum(sizes[start_index:]) >= COMPACTION_RATIO * sizes[start_index - 1]
        ):
            start_index -= 1
        if not start_index:
            self.replace(self.read())
            return
        change_sets = {
            name: self.spark.read.parquet(f"{self.path}/{name}")
            for name in versions[start_index:]
        }
        self._write(
            self._newest(change_sets),
            f"from-{_parse_version_number(versions[start_index])}-{_CHANGES}",
        )

    def _current(
        self, key_filter: Callable[[DataFrame], DataFrame], with_replaced: bool
    ) -> DataFrame:
        versions = self._live_versions()
        if not versions:
            raise storage.MissingTableError(
                f"No complete table is stored at {self.path}"
            )
        if with_replaced:
            return key_filter(
                self.spark.read.parquet(*(f"{self.path}/{name}" for name in versions))
            )
        snapshot = key_filter(self.spark.read.parquet(f"{self.path}/{versions[0]}"))
        if len(versions) == 1:
            return snapshot
        reader = self.spark.read.schema(snapshot.schema)
        change_sets = {
            name: key_filter(reader.parquet(f"{self.path}/{name}"))
            for name in versions[1:]
        }
        unchanged = exclude_keys(snapshot, union_all(change_sets.values()), self.keys)
        return unchanged.unionByName(self._newest(change_sets))

    def _newest(self, change_sets: dict[str, DataFrame]) -> DataFrame:
        df = union_with_label(change_sets, "_version")
        if len(change_sets) > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            df = df.withColumn("_age", rank().over(newest_first)).where(
                col("_age") == 1
            )
        return df.drop("_version", "_age")

    def _write(self, df: DataFrame, suffix: str) -> None:
        names = self._version_names()
        next_version = _parse_version_number(names[-1]) + 1 if names else 0
        storage.stored(df, f"{self.path}/{next_version:010d}-{suffix}")

    def _version_names(self) -> list[str]:
        names = storage.list_folder(self.spark, self.path)
        return [name for name in names if name.endswith((_FULL, _CHANGES))]

    def _live_versions(self) -> list[str]:
        """List the last committed snapshot and its committed, active change sets, oldest first."""
        live_versions = []
        for name in reversed(self._version_names()):
            is_superseded = live_versions and _parse_version_number(
                name
            ) >= _oldest_covered_version(live_versions[0])
            if not is_superseded and storage.is_complete(
                self.spark, f"{self.path}/{name}"
            ):
                live_versions.insert(0, name)
                if name.endswith(_FULL):
                    break
        return live_versions


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])


def _oldest_covered_version(version: str) -> int:
    """Return the number of the oldest version whose rows are included in `version`."""
    return _parse_version_number(version.rpartition("-from-")[2])
