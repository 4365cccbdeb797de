"""Clean raw strings and parse numbers, timestamps and months. Invalid values become null.

These helpers are applied to dozens of columns at once, so each takes a column name and builds a
single SQL expression. That costs one JVM call per expression instead of one per operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, translate, upper

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
_TRIM_CHARS = f'"{WHITESPACE}'
_ASCII_TRIM_CHARS = "".join(filter(str.isascii, _TRIM_CHARS))

# Spark's casts are too permissive ('1d', 'NaN', '2020-1-1T'), so validate the format first.
_NUMBER_PATTERN = "^[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?$"
_TIMESTAMP_PATTERN = (
    "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
)
_MONTH_PATTERN = "^(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])$"


def quoted(name: str) -> str:
    """Quote a column name, which may come from a file header and contain any character."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an array literal from arbitrary strings (e.g. column names), typed even when empty."""
    literals = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return F.expr(f"CAST(array({literals}) AS array<string>)")


def clean_text(name: str) -> Column:
    """Remove double quotes and trim whitespace, returning null if the result is empty."""
    return F.expr(clean_text_sql(quoted(name)))


def clean_text_sql(expr: str) -> str:
    """Return SQL that applies the `clean_text` logic to the SQL expression `expr`."""
    # btrim scans the trim set at both ends of each value, so use a smaller set for ASCII input.
    trim_chars = f"if(length({expr}) = octet_length({expr}), '{_ASCII_TRIM_CHARS}', '{_TRIM_CHARS}')"
    return f"""nullif(replace(btrim({expr}, {trim_chars}), '"'), '')"""


def is_not_blank(name: str) -> Column:
    """Check whether `clean_text` would be non-null, usually from the first character alone."""
    column = quoted(name)
    return F.expr(
        f"({column} >= '#' AND {column} <= '~') OR btrim({column}, '{_TRIM_CHARS}') != ''"
    )


def parse_number(name: str) -> Column:
    """Parse a cleaned string as a finite double."""
    column = quoted(name)
    number_sql = (
        f"CASE WHEN {column} RLIKE '{_NUMBER_PATTERN}' THEN double({column}) END"
    )
    return F.expr(f"nullif(nullif({number_sql}, double('inf')), double('-inf'))")


def parse_timestamp(name: str, max_year: int | None = None) -> Column:
    """Parse cleaned `YYYY-MM-DD[ HH:MM:SS]` as TIMESTAMP_NTZ; null after `max_year`, if given."""
    column = quoted(name)
    is_valid = f"{column} RLIKE '{_TIMESTAMP_PATTERN}'"
    if max_year is not None:
        is_valid += f" AND {column} <= '{max_year:04d}-12-31 23:59:59'"
    return F.expr(f"CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP_NTZ) END")


def parse_month(name: str) -> Column:
    """Parse a cleaned `YYYYMM` string as the first day of that month."""
    column = quoted(name)
    first_day = f"make_date(int(left({column}, 4)), int(substr({column}, 5)), 1)"
    return F.expr(f"CASE WHEN {column} RLIKE '{_MONTH_PATTERN}' THEN {first_day} END")


def normalised_header(spelling: Column) -> Column:
    """Convert a header to a column name: trim, uppercase, use `_` for spaces, drop double quotes."""
    return translate(upper(btrim(spelling, lit(WHITESPACE))), ' "', "_")
