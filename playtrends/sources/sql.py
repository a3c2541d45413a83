"""Execution of caller-supplied SQL with bound parameters."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, statement: str | Path, /, **bindings: object
) -> DataFrame:
    """Run a Spark SQL statement, given as text or as the path of a ``.sql`` file.

    Use ``:name`` for values and ``IDENTIFIER(:name)`` for tables; a table can be bound to a catalog
    name or a DataFrame. Spark binds parameters as typed literals, which prevents SQL injection,
    and rejects unbound placeholders.
    """
    temp_views = {
        name: f"bound_{uuid.uuid4().hex}"
        for name, value in bindings.items()
        if isinstance(value, DataFrame)
    }
    for name, view in temp_views.items():
        bindings[name].createTempView(view)
    try:
        return spark.sql(load_statement(statement), args={**bindings, **temp_views})
    finally:
        for view in temp_views.values():
            spark.catalog.dropTempView(view)


def load_statement(statement: str | Path) -> str:
    """Return the SQL text, reading it from disk if ``statement`` is the path of a ``.sql`` file."""
    if isinstance(statement, Path) or (
        statement.endswith(".sql") and len(statement.split()) == 1
    ):
        return Path(statement).read_text(encoding="utf-8")
    return statement
