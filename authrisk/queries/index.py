"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from authrisk.queries import (
    ingestion,
    logins,
    models,
    profiles,
    reports,
    sessions,
    streams,
    threats,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            logins,
            sessions,
            profiles,
            models,
            threats,
            reports,
            streams,
            upkeep,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query `sql/<name>.sql`, prepending the dependencies in its `-- Uses:` line as CTEs."""
    statement = (files(__package__) / "sql" / f"{name}.sql").read_text()
    uses_match = re.search(r"^-- Uses: (.+)$", statement, re.MULTILINE)
    if uses_match is None:
        return statement
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_reference_sql(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
