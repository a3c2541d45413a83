"""Compare and cluster new releases by their play curves over the first four weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, expr, lit, sqrt, transform

from playtrends.operators.ages import AGE_COLUMN
from playtrends.operators.neighbours import find_nearest_neighbours
from playtrends.operators.partitions import scan_partition_range
from playtrends.plans.lifecycle import count_streams_by_age
from playtrends.session import checkpointed

LAUNCH_AGES = range(28)
WEEKLY_SHARE_COLUMNS = ("share_1", "share_2", "share_3", "share_4")

_CLUSTERING_ATTEMPTS = 10


def build_launch_curves(
    plays_df: DataFrame,
    first_dates_df: DataFrame,
    start_date: date,
    end_date: date,
    min_streams: int = 20,
) -> DataFrame:
    """Build 28-day cumulative play curves for tracks first played in the given date range.

    Tracks with fewer than ``min_streams`` plays in those 28 days are too sparse and are excluded.
    """
    releases_df = scan_partition_range(
        first_dates_df, start_date, end_date, "first_stream_date"
    )
    launch_plays_df = scan_partition_range(
        plays_df, start_date, end_date + timedelta(days=LAUNCH_AGES[-1]), "stream_date"
    )
    daily_df = count_streams_by_age(launch_plays_df, releases_df, ages=LAUNCH_AGES)
    cumulative_sums = (
        expr(f"sum(if({AGE_COLUMN} <= {age}, streams, 0))") for age in LAUNCH_AGES
    )
    curves_df = daily_df.groupBy("isrc").agg(
        F.sum("streams").alias("streams"),
        array(*cumulative_sums).alias("streams_to_date"),
    )
    return curves_df.filter(col("streams") >= min_streams)


def find_similar_releases(curves_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each release's ``k`` nearest neighbours by normalized cumulative play curve."""
    normalized_curve = transform(
        "streams_to_date", lambda running_total: running_total / col("streams")
    )
    vectors_df = curves_df.select(
        col("isrc").alias("id"), normalized_curve.alias("vector")
    )
    return find_nearest_neighbours(vectors_df, k).toDF(
        "isrc", "neighbour_rank", "similar_isrc", "distance"
    )


def cluster_release_curves(curves_df: DataFrame, k: int = 4) -> DataFrame:
    """Group releases into up to ``k`` clusters using k-means on their weekly play shares."""
    week_end_totals = [
        lit(0),
        *(col("streams_to_date")[age] for age in LAUNCH_AGES[6::7]),
    ]
    weekly_shares = [
        ((end - start) / col("streams")).alias(name)
        for name, start, end in zip(
            WEEKLY_SHARE_COLUMNS, week_end_totals, week_end_totals[1:]
        )
    ]
    assembler = VectorAssembler(
        inputCols=list(WEEKLY_SHARE_COLUMNS), outputCol="features"
    )
    features_df = checkpointed(
        assembler.transform(curves_df.select("isrc", *weekly_shares))
    )

    k = features_df.select(*WEEKLY_SHARE_COLUMNS).distinct().limit(k).count()
    if k > 1:
        clustered_df = _fit_clusters(features_df, k).transform(features_df)
    else:
        clustered_df = features_df.withColumn("cluster_id", lit(0))
    centroid = array(*map(avg, WEEKLY_SHARE_COLUMNS))
    centroids_df = clustered_df.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_distance = sum(
        (col(name) - col("centre")[i]) ** 2
        for i, name in enumerate(WEEKLY_SHARE_COLUMNS)
    )
    return clustered_df.join(broadcast(centroids_df), "cluster_id").select(
        "isrc",
        *WEEKLY_SHARE_COLUMNS,
        col("cluster_id").cast("long"),
        sqrt(squared_distance).alias("distance"),
    )


def _fit_clusters(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with different initial centroids if any cluster is empty."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(k=k, seed=attempt, initSteps=2 + attempt, maxIter=300, tol=5e-4)
        model = kmeans.setPredictionCol("cluster_id").fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"Found no {k} non-empty clusters in {_CLUSTERING_ATTEMPTS} attempts"
    )
