"""Access to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtrends.sources import schemas


def scan_table(
    spark: SparkSession, path: str, schema: StructType, *, verify: bool = False
) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet file or directory, in their declared order.

    Spark fills missing columns with nulls. With ``verify``, the file footers are read first, and
    ``SchemaError`` is raised if a column has the wrong type or is missing from every file.
    """
    if verify:
        schemas.require_schema(
            spark.read.parquet(path, mergeSchema=True).schema, schema
        )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _input_table(name: str, schema: StructType) -> property:
    return property(
        lambda inputs: inputs._frame(name, schema), doc=f"The ``{name}`` table."
    )


class Inputs:
    """The input tables read by jobs.

    Each is loaded lazily from ``<folder>/<table>.parquet``, either a file or an optionally
    partitioned directory. To use a table stored elsewhere, pass it as a DataFrame::

        Inputs(spark, "/data/lookups", plays=spark.table("partner.plays"))
    """

    plays = _input_table("plays", schemas.PLAYS)
    plays_postal = _input_table("plays_postal", schemas.PLAYS_POSTAL)
    release_plays = _input_table("release_plays", schemas.RELEASE_PLAYS)
    track_history = _input_table("track_history", schemas.TRACK_HISTORY)
    product = _input_table("product", schemas.PRODUCT)
    track_resource = _input_table("track_resource", schemas.TRACK_RESOURCE)
    artist_name = _input_table("artist_name", schemas.ARTIST_NAME)
    country_subdivision = _input_table(
        "country_subdivision", schemas.COUNTRY_SUBDIVISION
    )
    zip_to_dma = _input_table("zip_to_dma", schemas.ZIP_TO_DMA)
    bucket_objects = _input_table("bucket_objects", schemas.BUCKET_OBJECTS)
    history_lines = _input_table("history_lines", schemas.HISTORY_LINES)

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown_tables = [name for name in overrides if name not in self.names()]
        if unknown_tables:
            raise TypeError(f"Unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._frames = overrides

    @staticmethod
    def names() -> list[str]:
        """Return the names of all input tables."""
        return [
            name
            for name, member in vars(Inputs).items()
            if isinstance(member, property)
        ]

    def path(self, name: str) -> str:
        """Return the source path of the table ``name``."""
        if self.folder is None:
            raise LookupError(
                f"Input table {name} was not given, and neither was a folder"
            )
        return f"{self.folder}/{name}.parquet"

    def replace(self, **overrides: DataFrame) -> Inputs:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Inputs(self.spark, self.folder, **{**self._frames, **overrides})

    def _frame(self, name: str, schema: StructType) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.path(name), schema)
        return self._frames[name]
