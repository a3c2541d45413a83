"""Builders for small, hand-written test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrends.sources import schemas
from playtrends.sources.inputs import Inputs
from playtrends.sources.tables import Table

DAY = date(2020, 3, 15)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``DAY``."""
    return DAY + timedelta(days=offset)


def noon(offset: int) -> datetime:
    """Return 12:00 UTC on ``day(offset)``."""
    return datetime.combine(day(offset), time(12), UTC)


def play(isrc: str | None = "T1", on: int = 0, **columns: object) -> dict:
    """Build a default feed A play record for ``day(on)``, loaded the next day."""
    defaults = dict(
        partition_date=day(on),
        isrc=isrc,
        stream_date=day(on),
        user_id="u1",
        user_country_code="US",
        user_country_name="United States",
        user_dma_number="803",
        user_dma_name="Area 803",
        user_region_code="",
        stream_source="album",
        source_uri="",
        engagement_style="Lean Forward",
        partner_report_datetime=noon(on),
        load_datetime=noon(on + 1),
    )
    return {**defaults, **columns}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def inputs(spark: SparkSession, **tables: Iterable[dict | tuple]) -> Inputs:
    """Build input tables from rows. The catalogue defaults to tracks T1 to T5 by one artist."""
    default_catalogue = {
        "track_resource": [(f"T{n}", 1, n, f"Title {n}") for n in range(1, 6)],
        "artist_name": [(1, "Artist")],
    }
    dataframes = {
        name: create_df(spark, getattr(schemas, name.upper()), rows)
        for name, rows in {**default_catalogue, **tables}.items()
    }
    return Inputs(spark, **dataframes)


def list_data_files(table: Table, partition: object = "*") -> set[Path]:
    """List the Parquet files in one or all partitions. A rewritten file gets a new name."""
    return set(Path(table.path).glob(f"{table.partition_by}={partition}/*.parquet"))


def inject_crash(
    monkeypatch: pytest.MonkeyPatch, method_name: str, table: Table, call: int = 1
) -> None:
    """Make call number ``call`` to a ``table`` method raise ``SimulatedCrash`` without running."""
    original, calls = getattr(Table, method_name), []

    def crashing_method(self: Table, *args: object, **kwargs: object) -> object:
        if self.path == table.path:
            calls.append(args)
            if len(calls) == call:
                raise SimulatedCrash
        return original(self, *args, **kwargs)

    monkeypatch.setattr(Table, method_name, crashing_method)
