"""Column expressions that classify plays by stream source and engagement style."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

# Raw stream_source and engagement_style values used by the feeds.
OTHERS_PLAYLIST = "others_playlist"
LEAN_FORWARD = "Lean Forward"
LEAN_BACK = "Lean Back"


def classify_source() -> Column:
    """Return feed A's ``stream_source``, reclassifying ``others_playlist`` by ``source_uri``.

    A non-empty URI maps to ``playlist`` and an empty URI to ``undeveloped_playlist``. Rows with a
    null URI or any other source keep their original value.
    """
    source = col("stream_source")
    uri = col("source_uri")
    playlist_type = when(uri == "", "undeveloped_playlist").when(
        uri.isNotNull(), "playlist"
    )
    return coalesce(when(source == OTHERS_PLAYLIST, playlist_type), source)


def feed_a_chart_source() -> Column:
    """Return the source category of a play for feed A's charts.

    Both playlist columns count only other users' playlists, so a raw ``playlist`` maps to null.
    """
    return when(col("stream_source") != "playlist", classify_source())


def feed_b_chart_source() -> Column:
    """Return the source category of a play for feed B's charts. The feed has no playlist URIs."""
    source = col("stream_source")
    return when(source == OTHERS_PLAYLIST, "undeveloped_playlist").otherwise(source)


def streams_by_source(sources: Sequence[str]) -> dict[str, Column]:
    """Build ``streams_<source>`` columns: ``streams`` where ``source`` matches, otherwise 0."""
    return {
        f"streams_{name}": expr(f"if(source = '{name}', streams, 0)")
        for name in sources
    }


def is_lean_forward() -> Column:
    """Check whether the listener actively chose the play; null if the engagement style is null."""
    return col("engagement_style") == LEAN_FORWARD


def is_lean_back() -> Column:
    """Check whether the play is marked as passive; null if the engagement style is null."""
    return col("engagement_style") == LEAN_BACK


def lean_back_remainder(total_column: str, lean_forward_column: str) -> Column:
    """Compute lean-back plays as total minus lean-forward, so unknown styles count as lean-back."""
    return col(total_column) - col(lean_forward_column)
