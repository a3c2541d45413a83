"""Joins to the catalogue tables, none of which has unique keys.

The catalogue grows with the data, so these joins never force a broadcast. Callers join aggregated
counts rather than raw plays, which avoids skew from popular tracks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from playtrends.operators.rows import deduplicate_lookup, filter_not_null

CATALOG_ID_COLUMNS = ("artist_id", "resource_rollup_id")
IDENTITY_KEY = ("isrc", *CATALOG_ID_COLUMNS, "track_artist")
IDENTITY = (*IDENTITY_KEY, "track_title")

# Salt the join, as one artist (e.g. "Various Artists") may be credited on much of the catalogue.
_ARTIST_SALT_BUCKETS = 8


def build_track_identities(
    track_resource: DataFrame, artist_name: DataFrame
) -> DataFrame:
    """Build one row per track, artist, song and artist name, with titles deduplicated.

    Credits missing a title or artist name are dropped because they cannot be shown on a chart.
    """
    titles = deduplicate_lookup(
        track_resource, ["isrc", *CATALOG_ID_COLUMNS], "formatted_title"
    )
    names = filter_not_null(artist_name, "default_name").select(
        "artist_id", "default_name"
    )
    salted_titles = titles.withColumn(
        "salt", pmod(F.hash("isrc"), lit(_ARTIST_SALT_BUCKETS))
    )
    replicated_names = names.distinct().withColumn(
        "salt", explode(lit(list(range(_ARTIST_SALT_BUCKETS))))
    )
    # Spark's size estimate ignores the explode, so a broadcast could far exceed the threshold.
    credits = salted_titles.join(replicated_names.hint("merge"), ["artist_id", "salt"])
    return credits.select(
        "isrc", *CATALOG_ID_COLUMNS, "default_name", "formatted_title"
    ).toDF(*IDENTITY)


def join_catalog(
    counts: DataFrame, track_resource: DataFrame, artist_name: DataFrame
) -> DataFrame:
    """Join a track's full counts to each of its identities, dropping unmatched tracks.

    A sort-merge join can spill to disk and does not reshuffle counts already partitioned by track.
    Without the hint, Spark underestimates counts exploded per market and may broadcast them.
    """
    return counts.join(
        build_track_identities(track_resource, artist_name).hint("merge"), "isrc"
    )


def join_catalog_ids(
    counts: DataFrame, track_resource: DataFrame, *id_cols: str
) -> DataFrame:
    """Join a track's counts to each of its distinct ``id_cols`` combinations in the catalogue."""
    return counts.join(track_resource.select("isrc", *id_cols).distinct(), "isrc")


def filter_recent_releases(
    tracks: DataFrame, product: DataFrame, since: date
) -> DataFrame:
    """Filter to tracks that appear on a product released on or after ``since``."""
    recent_products = product.filter(col("earliest_resource_release_date") >= since)
    return tracks.join(recent_products.select("isrc").distinct(), "isrc", "left_semi")
