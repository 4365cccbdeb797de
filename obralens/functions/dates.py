"""Date and TIMESTAMP_NTZ arithmetic, independent of the system clock and session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    day,
    element_at,
    expr,
    extract,
    lit,
    month,
    sequence,
    to_date,
    trunc,
    year,
)

UNKNOWN_DATE_KEY = -1

# Month names as displayed in the dashboards.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Setiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; a plain `F.lit` would shift it by the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods (not calendar days) from `start` to `end`, truncated toward zero."""
    return extract(lit("DAY"), end - start).cast("bigint")


def to_date_key(timestamp: Column | str) -> Column:
    """Return the integer YYYYMMDD date key, or `UNKNOWN_DATE_KEY` for null input."""
    date_key = year(timestamp) * 10_000 + month(timestamp) * 100 + day(timestamp)
    return coalesce(date_key, lit(UNKNOWN_DATE_KEY)).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def month_name(timestamp: Column | str) -> Column:
    """Return the Spanish name of the timestamp's month."""
    return element_at(lit(list(MONTH_NAMES)), month(timestamp))


def month_range(start: Column | date, end: Column | date) -> Column:
    """Return an array of month start dates from `start` to `end`, inclusive."""
    return sequence(lit(start), lit(end), expr("INTERVAL 1 MONTH"))
