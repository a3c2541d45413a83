"""Recording families: connected components of tracks linked by shared song IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, zeroifnull

from playtrends.operators.components import connected_components
from playtrends.operators.joins import join_lookup
from playtrends.operators.rows import count_plays, filter_not_null
from playtrends.session import checkpointed


def build_recording_families(track_resource: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each catalog track with its family's minimum ``isrc`` and track, song and play counts.

    Graph nodes are songs, and each track adds edges from its smallest song ID to its other IDs.
    Most tracks have one song and add no edge, regardless of how many tracks share that song.
    """
    track_songs = filter_not_null(track_resource, "isrc").select(
        "isrc", "resource_rollup_id"
    )
    track_nodes = track_songs.groupBy("isrc").agg(
        F.min("resource_rollup_id").alias("node")
    )
    edges = (
        track_songs.distinct()
        .join(track_nodes, "isrc")
        .select("node", "resource_rollup_id")
    )
    roots = connected_components(edges)

    track_streams = track_nodes.join(count_plays(plays, "isrc"), "isrc", "left").fillna(
        0, ["streams"]
    )
    with_roots = join_lookup(track_streams, roots, ["node"], "left")
    members = checkpointed(
        with_roots.withColumn("root", coalesce("root", "node")).drop("node")
    )
    totals = (
        filter_not_null(members, "root")
        .groupBy("root")
        .agg(
            F.min("isrc").alias("family_isrc"),
            count("*").alias("family_tracks"),
            F.sum("streams").alias("family_streams"),
        )
    )
    non_root_counts = roots.groupBy("root").count()
    families = totals.join(non_root_counts, "root", "left").withColumn(
        "family_songs", zeroifnull("count") + 1
    )
    # A track with no song ID has no match in the join and becomes a single-track family.
    return join_lookup(members, families, ["root"], "left").select(
        "isrc",
        coalesce("family_isrc", "isrc").alias("family_isrc"),
        coalesce("family_tracks", lit(1)).alias("family_tracks"),
        zeroifnull("family_songs").alias("family_songs"),
        coalesce("family_streams", "streams").alias("family_streams"),
    )
