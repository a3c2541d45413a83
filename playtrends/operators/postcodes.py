"""Lookups that map feed B postcodes to regions and US designated market areas (DMAs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from playtrends.functions.places import region_key
from playtrends.operators.joins import Lookup, join_lookup
from playtrends.operators.rows import deduplicate_lookup, filter_not_null

POSTCODE_KEYS = ("user_country_code", "user_postal_code")


def build_postcode_region_lookup(country_subdivision: DataFrame) -> DataFrame:
    """Return one ``region`` per postcode, ignoring rows with an empty postcode or region."""
    regions = country_subdivision.select("iso", "postcode", "iso2").toDF(
        *POSTCODE_KEYS, "region"
    )
    valid_regions = regions.filter(
        (col("user_postal_code") != "") & (col("region") != "")
    )
    return deduplicate_lookup(
        filter_not_null(valid_regions, *POSTCODE_KEYS), POSTCODE_KEYS, "region"
    )


def build_postcode_dma_lookup(zip_to_dma: DataFrame) -> DataFrame:
    """Return one row per postcode and DMA, with its source row count as ``listed``."""
    renamed = zip_to_dma.withColumnsRenamed(
        dict(zip(("country_code", "zip_code"), POSTCODE_KEYS))
    )
    by_dma = filter_not_null(renamed, *POSTCODE_KEYS).groupBy(
        *POSTCODE_KEYS, "dma_id", "dma_name"
    )
    return by_dma.agg(count("*").alias("listed"))


def build_postcode_location_lookup(
    country_subdivision: DataFrame, zip_to_dma: DataFrame
) -> DataFrame:
    """Combine the region and DMA lookups into each postcode's locations and per-play weights.

    In local markets, a play counts once per ``zip_to_dma`` row for its postcode (``streams``). Only
    one location per postcode contributes to the global markets (``global_streams``).
    """
    joined = build_postcode_dma_lookup(zip_to_dma).join(
        build_postcode_region_lookup(country_subdivision), list(POSTCODE_KEYS), "full"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*POSTCODE_KEYS).orderBy("dma_id", "dma_name")
    )
    return joined.select(
        *POSTCODE_KEYS,
        region_key("dma_id", "region", null_as_empty=True).alias("region_dma_code"),
        coalesce("dma_name", lit("")).alias("dma_name"),
        coalesce("listed", lit(1)).alias("streams"),
        (row_number == 1).cast("long").alias("global_streams"),
    )


def join_postcode_locations(
    plays: DataFrame, locations: DataFrame | Lookup
) -> DataFrame:
    """Left join plays to the output of ``build_postcode_location_lookup``.

    Plays with an unmatched postcode count once and get an empty region.
    """
    joined = join_lookup(plays, locations, POSTCODE_KEYS, "left")
    return joined.fillna(
        {"region_dma_code": "", "dma_name": "", "streams": 1, "global_streams": 1}
    )
