"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is named after the result it computes and declares the files it depends on in a
`-- uses: a, b` line. All other relations are input tables. The as-of time is the default,
2026-06-30.
"""

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all dependencies included as CTEs."""
    sql_by_name = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _resolve_dependencies(dependency)
    return sql_by_name | {name: sql}
