"""Jobs that run user-supplied SQL against input or stored tables and persist the result."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import batched
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from playtrends.functions.dates import date_literal, days_between
from playtrends.operators.partitions import collect_partition_values
from playtrends.sources.inputs import Inputs
from playtrends.sources.schemas import DATE, SchemaError
from playtrends.sources.sql import run_sql, load_statement
from playtrends.sources.tables import Table

logger = logging.getLogger(__name__)

STORED_DAY = "stored_day"
# Number of backfill days processed in parallel in a single job.
DAYS_PER_JOB = 16


def run_sql_with_inputs(
    inputs: Inputs, statement: str | Path, /, **values: object
) -> DataFrame:
    """Call ``run_sql``, also binding each input table the statement references, e.g. ``:plays``.

    ``Table`` values are read and bound as DataFrames.
    """
    sql_text = load_statement(statement)
    referenced_names = [
        name for name in Inputs.names() if re.search(rf":{name}\b", sql_text)
    ]
    input_params = {
        name: getattr(inputs, name) for name in referenced_names if name not in values
    }
    return run_sql(
        inputs.spark, sql_text, **input_params, **_resolve_table_params(values)
    )


def load_sql(
    inputs: Inputs,
    statement: str | Path,
    path: str,
    day: date | None = None,
    *,
    values: Mapping[str, object] | None = None,
    day_column: str = STORED_DAY,
    shard: bool = False,
    append: bool = False,
) -> Table:
    """Write a statement's full result under ``day``, or as the whole table if no day is given.

    A day is stored as a ``day_column`` partition or, with ``shard``, as the date-sharded table
    ``<path>_yyyyMMdd``. ``values`` are bound as query parameters, and ``day`` is bound as ``:day``
    unless ``values`` overrides it.

    Existing rows are overwritten unless ``append`` is set. Raises ``SchemaError`` if the result
    would be stored alongside rows with a different schema. A failed load preserves existing rows.
    """
    if shard and not day:
        raise ValueError("A shard needs a day")
    df = run_sql_with_inputs(
        inputs, statement, **({"day": day} if day else {}) | dict(values or {})
    )
    if day and not shard:
        table = Table.like(
            df := _with_day_column(df, day, day_column), path, day_column
        )
    else:
        table = Table.like(df, get_shard_path(path, day) if shard else path)
    if append:
        table.require_as_stored().append(df)
    elif table.partition_by:
        table.require_as_stored().replace_partitions(df, [day])
    else:
        table.replace(df)
    return table


def get_shard_path(path: str, day: date) -> str:
    """Return the path where ``load_sql`` writes one day's shard of the table at ``path``."""
    return f"{path.rstrip('/')}_{day.isoformat().replace('-', '')}"


def backfill_sql(
    inputs: Inputs,
    statement: str | Path,
    path: str,
    days: tuple[date, date] | str | Path,
    *,
    values: Mapping[str, object] | None = None,
    day_column: str = STORED_DAY,
    schema: StructType | None = None,
) -> list[date]:
    """Overwrite daily partitions at ``path`` with the statement's result for each ``:day``.

    ``days`` is either a ``(start, end)`` range with an exclusive end, or a second statement that
    returns a single date column. ``values`` are bound in both statements. The table uses ``schema``
    if given, otherwise the result's schema. A day with no result rows is cleared. A failed day
    keeps its existing rows and fails the job, which is safe to rerun. Returns the backfilled days.
    """
    values = _resolve_table_params(values or {})
    if isinstance(days, tuple):
        backfill_days = days_between(*days)
    else:
        days_df = run_sql_with_inputs(inputs, days, **values)
        if [field.dataType for field in days_df.schema] != [DATE]:
            raise SchemaError(
                f"Days must be listed in one date column, not {days_df.dtypes}"
            )
        backfill_days = collect_partition_values(days_df.toDF("day").dropna(), "day")

    def query_day(day: date) -> DataFrame:
        return _with_day_column(
            run_sql_with_inputs(inputs, statement, **values, day=day), day, day_column
        )

    table_schema = (
        schema
        or query_day(min(backfill_days, default=date.today())).schema.toNullable()
    )
    table = (
        Table(inputs.spark, path, table_schema, day_column).require_as_stored().ensure()
    )
    for batch in batched(backfill_days, DAYS_PER_JOB):
        logger.info(
            "Storing %d days from %s to %s in %s", len(batch), batch[0], batch[-1], path
        )
        table.replace_partitions(reduce(DataFrame.union, map(query_day, batch)), batch)
    return backfill_days


def _resolve_table_params(values: Mapping[str, object]) -> dict[str, object]:
    return {name: v.read() if isinstance(v, Table) else v for name, v in values.items()}


def _with_day_column(df: DataFrame, day: date, day_column: str) -> DataFrame:
    """Set ``day_column`` to ``day``. If the column exists, any other value in it fails the job."""
    day_expr = date_literal(day)
    if day_column.lower() in map(str.lower, df.columns):
        error_message = f"A row's {day_column} is not {day}; file such rows by a column of another name"
        day_expr = when(col(day_column) == day_expr, day_expr).otherwise(
            raise_error(error_message)
        )
    return df.withColumn(day_column, day_expr)
