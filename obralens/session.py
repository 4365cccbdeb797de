"""SparkSession setup, configuration and concurrency helpers."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Settings that can be applied to a running session. Like those below, they do not affect results.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning dozens of columns generates methods above this size, which the JVM never JIT-compiles.
    # With this limit, Spark generates shorter methods and those stages run about twice as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates several hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark renders the plan after every stage, and verbose output is slow for wide DataFrames.
    "spark.sql.ui.explainMode": "simple",
}

# In local mode, all tasks run in the driver JVM.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    # Use a throughput-oriented GC, with enough metaspace for generated classes to avoid a full GC.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("obralens").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return apply_runtime_settings(
        builder.config(map=dict(settings or {})).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_SETTINGS` without overriding explicitly configured values."""
    for key, value in filter_unset_settings(spark, RUNTIME_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Results are returned in the order of `jobs`. Failures are raised only after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, names: Collection[str], job: Callable[[str], T]
) -> dict[str, T]:
    """Run `job` for each name using `run_concurrently` and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, (partial(job, name) for name in names)))
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
