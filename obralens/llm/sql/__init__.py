"""DuckDB SQL reference implementations that the tests use to validate some corpus queries."""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the SQL statements, keyed by query name."""
    paths = (path for path in files(__name__).iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }
