"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obralens.queries import (
    dashboard,
    layers,
    oversight,
    problems,
    quality,
    star,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public queries whose only parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in (layers, star, quality, problems, dashboard, oversight, updates)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
