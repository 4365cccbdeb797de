"""Star schema validation before publishing. Only duplicate fact keys fail a run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnull, lit, when

from obralens.functions.measures import percent
from obralens.operators.shaping import stack_rows, union_all, union_with_label
from obralens.plans.star import (
    CALENDAR,
    DATE_KEYS,
    FACT,
    FACT_KEY,
    SURROGATE_KEYS,
    StarTables,
)
from obralens.sources.storage import checkpoint_reliably

log = logging.getLogger(__name__)

REPEATED = "REPEATED"
NULL_KEY = "NULL_KEY"
NO_CALENDAR_DAY = "NO_CALENDAR_DAY"
SIZE = "SIZE"


class DuplicateKeyError(ValueError):
    """Raised when the fact table has more than one row for a project."""


def validate_star(star: StarTables) -> DataFrame:
    """Return check results (`check_name`, `subject`, `n`, `pct`); raise on duplicate fact keys."""
    dimensions = (name for name in star if name != FACT)
    counts = {name: star[name].agg(count("*").alias("n")) for name in dimensions}
    row_counts = union_with_label(counts, "subject").withColumn("check_name", lit(SIZE))
    results = checkpoint_reliably(
        union_all([_run_fact_checks(star[FACT], star[CALENDAR]), row_counts])
    )
    # Safe to collect: there are always 15 rows, regardless of data volume.
    for check, subject, n, _ in results.collect():
        log.info("%s %s: %d", check, subject, n)
        if check == REPEATED and n:
            raise DuplicateKeyError(f"{n} fact rows share their {subject} with another")
    return results


def get_table_row_counts(results: DataFrame) -> dict[str, int]:
    """Return the row counts of the six tables from the `validate_star` results."""
    return dict(
        results.where(col("check_name") == SIZE).select("subject", "n").collect()
    )


def require_unique_key(fact: DataFrame) -> None:
    """Raise `DuplicateKeyError` if any fact key, including null, appears more than once."""
    duplicate = fact.groupBy(FACT_KEY).count().where(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{duplicate['count']} fact rows have the key {duplicate[FACT_KEY]!r}"
        )


def _run_fact_checks(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Run all fact table checks in a single scan."""
    violations = {(NULL_KEY, key): isnull(key) for key in SURROGATE_KEYS}
    for key in DATE_KEYS.values():
        calendar_keys = calendar.select(col("sk_tiempo").alias(f"found_{key}"))
        fact = fact.join(
            broadcast(calendar_keys), col(key) == col(f"found_{key}"), "left"
        )
        violations[NO_CALENDAR_DAY, key] = isnull(f"found_{key}")

    counts_by_key = fact.groupBy(FACT_KEY).agg(
        count("*").alias("n_rows"),
        *(count_if(condition).alias(key) for (_, key), condition in violations.items()),
    )
    n_rows = col("n_rows")
    totals = counts_by_key.agg(
        F.sum(n_rows).alias(FACT),
        F.sum(when(n_rows > 1, n_rows)).alias(FACT_KEY),
        *(F.sum(key).alias(key) for _, key in violations),
    ).fillna(0)

    results = [
        (check, subject, col(subject), percent(col(subject), col(FACT)))
        for check, subject in [(REPEATED, FACT_KEY), *violations]
    ]
    size_result = (SIZE, FACT, col(FACT), None)
    return totals.select(
        stack_rows(["check_name", "subject", "n", "pct"], [*results, size_result])
    )
