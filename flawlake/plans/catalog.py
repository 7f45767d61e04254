"""Registry of built-in queries and their equivalent SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from flawlake.plans import (
    exposure,
    intake,
    links,
    loading,
    models,
    records,
    reports,
    search,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        intake,
        loading,
        records,
        search,
        exposure,
        reports,
        links,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = files("flawlake.plans") / "sql"


def has_equivalent_sql(query_name: str) -> bool:
    """Return whether the query has an equivalent DuckDB statement."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def get_equivalent_sql(query_name: str) -> str:
    """Return the query's DuckDB statement, which reads from views named after the datasets.

    Each ``{{fragment}}`` placeholder is expanded to the shared subquery of that name.
    """
    template = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: "(\n" + get_equivalent_sql(f"fragments/{match[1]}") + ")",
        template,
    )
