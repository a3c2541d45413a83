"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when columns or data types do not match a table's declared schema."""


def columns(**types: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` unless ``actual`` has every expected column with its expected type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))


PLAYS = columns(
    partition_date=DATE,
    isrc=STRING,
    stream_date=DATE,
    user_id=STRING,
    user_country_code=STRING,
    user_country_name=STRING,
    user_dma_number=STRING,
    user_dma_name=STRING,
    user_region_code=STRING,
    stream_source=STRING,
    source_uri=STRING,
    engagement_style=STRING,
    partner_report_datetime=TIMESTAMP,
    load_datetime=TIMESTAMP,
)
PLAYS_POSTAL = columns(
    partition_date=DATE,
    isrc=STRING,
    user_country_code=STRING,
    user_country_name=STRING,
    user_postal_code=STRING,
    stream_source=STRING,
)
RELEASE_PLAYS = columns(
    stream_date=DATE,
    isrc=STRING,
    user_country_code=STRING,
    user_dma_number=STRING,
    user_region_code=STRING,
    stream_source=STRING,
)
TRACK_HISTORY = columns(isrc=STRING, stream_date=DATE)
PRODUCT = columns(isrc=STRING, earliest_resource_release_date=DATE)
TRACK_RESOURCE = columns(
    isrc=STRING, artist_id=LONG, resource_rollup_id=LONG, formatted_title=STRING
)
ARTIST_NAME = columns(artist_id=LONG, default_name=STRING)
COUNTRY_SUBDIVISION = columns(iso=STRING, postcode=STRING, iso2=STRING)
ZIP_TO_DMA = columns(
    country_code=STRING, zip_code=STRING, dma_id=STRING, dma_name=STRING
)
BUCKET_OBJECTS = columns(object_name=STRING, size_bytes=LONG, updated_at=TIMESTAMP)
HISTORY_LINES = columns(object_name=STRING, line_number=LONG, line_text=STRING)
