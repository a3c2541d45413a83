"""The two partner feeds, normalised to a common schema so that they share the same chart logic."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from playtrends.functions import listening, places
from playtrends.operators.partitions import scan_partitions
from playtrends.operators.postcodes import (
    join_postcode_locations,
    build_postcode_location_lookup,
)
from playtrends.sources.inputs import Inputs


@dataclass(frozen=True)
class Feed:
    """Feed-specific configuration.

    Attributes:
        name: Label in audit results.
        table: The input table with the feed's plays.
        located_plays: Returns the feed's plays for the given days as ``partition_date``, ``isrc``,
            the four location columns, ``source``, and each row's contribution to its own location
            (``streams``) and to the global markets (``global_streams``).
        base_sources: Sources with a column in the base table, in column order.
        chart_sources: The same sources in the column order of the charts.
        charted_region: Returns the predicate for locations included in the region charts.
        country_climb_sign: Sign of ``rank_change`` when a track moves up the country chart.
    """

    name: str
    table: str
    located_plays: Callable[[Inputs, Collection[date]], DataFrame]
    base_sources: tuple[str, ...]
    chart_sources: tuple[str, ...]
    charted_region: Callable[[], Column]
    country_climb_sign: int = 1


def _located(plays: DataFrame, source: Column) -> DataFrame:
    return plays.select(
        "partition_date",
        "isrc",
        col("user_country_code").alias("country_code"),
        col("user_country_name").alias("country_name"),
        "region_dma_code",
        "dma_name",
        source.alias("source"),
        "streams",
        "global_streams",
    )


def _locate_plays_by_reported_region(
    inputs: Inputs, days: Collection[date]
) -> DataFrame:
    derived_columns = {
        "region_dma_code": places.region_key("user_dma_number", "user_region_code"),
        "dma_name": col("user_dma_name"),
        "streams": lit(1),
        "global_streams": lit(1),
    }
    plays = scan_partitions(inputs.plays, days)
    return _located(plays.withColumns(derived_columns), listening.feed_a_chart_source())


def _locate_plays_by_postcode(inputs: Inputs, days: Collection[date]) -> DataFrame:
    lookup = build_postcode_location_lookup(
        inputs.country_subdivision, inputs.zip_to_dma
    )
    with_locations = join_postcode_locations(
        scan_partitions(inputs.plays_postal, days), lookup
    )
    return _located(with_locations, listening.feed_b_chart_source())


FEED_A = Feed(
    name="A",
    table="plays",
    located_plays=_locate_plays_by_reported_region,
    base_sources=(
        "collection",
        "playlist",
        "undeveloped_playlist",
        "other",
        "artist",
        "album",
        "search",
    ),
    chart_sources=(
        "collection",
        "other",
        "artist",
        "album",
        "search",
        "playlist",
        "undeveloped_playlist",
    ),
    charted_region=places.has_trusted_region,
)

FEED_B = Feed(
    name="B",
    table="plays_postal",
    located_plays=_locate_plays_by_postcode,
    base_sources=(
        "collection",
        "playlist",
        "undeveloped_playlist",
        "other",
        "album",
        "search",
        "radio",
    ),
    chart_sources=(
        "collection",
        "other",
        "radio",
        "album",
        "search",
        "playlist",
        "undeveloped_playlist",
    ),
    charted_region=places.has_region,
    # Consumers of feed B's country chart expect a negative rank_change when a track moves up.
    country_climb_sign=-1,
)

FEEDS = {feed.name: feed for feed in (FEED_A, FEED_B)}
