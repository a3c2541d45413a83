"""The first-year archive: daily play and listener counts for each track's first year."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when
from pyspark.sql.types import StructType

from playtrends.functions.dates import age_partition_key, utc_date
from playtrends.functions.listening import classify_source, lean_back_remainder
from playtrends.operators import partitions
from playtrends.operators.ages import (
    AGE_COLUMN,
    get_first_stream_dates,
    join_first_year,
    summarise_first_year,
)
from playtrends.operators.catalog import (
    CATALOG_ID_COLUMNS,
    join_catalog_ids,
    filter_recent_releases,
)
from playtrends.operators.listeners import (
    FINEST_GRAIN_KEYS,
    LISTENER_COUNTS,
    aggregate_engagement,
    listener_reach,
)
from playtrends.operators.rows import filter_not_null
from playtrends.session import estimate_task_count
from playtrends.sources.inputs import Inputs
from playtrends.sources.schemas import DATE, LONG, STRING, TIMESTAMP, columns

# Start date of the feed. Earlier stream dates are placeholders or data errors.
ARCHIVE_START = date(2013, 9, 1)
# A full build covers tracks released on or after this date.
RECENT_RELEASES_SINCE = date(2015, 9, 1)
# Maximum number of stale days per daily refresh; the rest are deferred to the next run.
MAX_STALE_DAYS = 1000


def _archive_schema(*long_columns: str) -> StructType:
    return columns(
        isrc=STRING,
        first_stream_date=DATE,
        stream_date=DATE,
        day_since_first_stream=LONG,
        user_country_code=STRING,
        user_country_name=STRING,
        stream_source=STRING,
        **dict.fromkeys(long_columns, LONG),
        load_datetime=TIMESTAMP,
    )


_ENGAGEMENT_COLUMNS = (
    "total_stream_count",
    "lean_back_stream_count",
    "lean_forward_stream_count",
)

FIRST_DATES_SCHEMA = columns(isrc=STRING, first_stream_date=DATE)
LISTENER_ARCHIVE_SCHEMA = _archive_schema(
    "stream_count",
    "lean_forward_stream_count",
    "lean_back_stream_count",
    *LISTENER_COUNTS,
)
ENGAGEMENT_ARCHIVE_SCHEMA = _archive_schema(*_ENGAGEMENT_COLUMNS)
CATALOG_ARCHIVE_SCHEMA = _archive_schema(*CATALOG_ID_COLUMNS, *_ENGAGEMENT_COLUMNS)


def first_dates(inputs: Inputs, released_since: date | None = None) -> DataFrame:
    """Return each track's first stream date, optionally filtered by a minimum release date."""
    first_stream_dates = get_first_stream_dates(inputs.track_history)
    if released_since is None:
        return first_stream_dates
    return filter_recent_releases(first_stream_dates, inputs.product, released_since)


def get_first_dates_from_plays(plays: DataFrame) -> DataFrame:
    """Return each track's earliest stream date in ``plays`` on or after ``ARCHIVE_START``."""
    valid_plays = partitions.scan_partition_range(
        plays, ARCHIVE_START, day_column="stream_date"
    )
    return get_first_stream_dates(valid_plays.filter(col("isrc").isNotNull()))


def get_corrected_first_dates(inputs: Inputs) -> DataFrame:
    """Return each track's earliest stream date across the track history and the plays."""
    first_play_dates = get_first_dates_from_plays(inputs.plays).toDF(
        "isrc", "stream_date"
    )
    combined = inputs.track_history.select(*first_play_dates.columns).union(
        first_play_dates
    )
    return get_first_stream_dates(filter_not_null(combined, *first_play_dates.columns))


def get_effective_first_dates(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the later of each ``stored`` first stream date and the latest one used in ``archive``.

    Null stored dates stay null.
    """
    archive_dates = archive.groupBy("isrc").agg(
        F.max("first_stream_date").alias("aged_by")
    )
    has_stored_date = col("first_stream_date").isNotNull()
    effective_date = when(has_stored_date, greatest("first_stream_date", "aged_by"))
    return stored.join(archive_dates, "isrc", "left").select(
        "isrc", effective_date.alias("first_stream_date")
    )


def merge_first_dates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the upsert of ``incoming`` into ``stored``, keeping the earlier date per track.

    The result includes each track's ``previous_date`` and ``merge_action``.
    """
    previous_dates = stored.select(
        "isrc", col("first_stream_date").alias("previous_date")
    )
    joined = previous_dates.withColumn("_stored", lit(True)).join(
        incoming, "isrc", "full"
    )
    earliest_date = least("previous_date", "first_stream_date")
    action = (
        when(col("_stored").isNull(), "inserted")
        .when(earliest_date.eqNullSafe(col("previous_date")), "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        "isrc",
        earliest_date.alias("first_stream_date"),
        "previous_date",
        action.alias("merge_action"),
    )


def build_listener_archive(
    plays: DataFrame,
    first_dates: DataFrame,
    run_time: datetime,
    *,
    reduced: bool = False,
    tasks: int | None = None,
    tasks_per_day: int | None = None,
) -> DataFrame:
    """Aggregate plays, engagement and exact listeners by track, day, country and classified source.

    With ``reduced``, ``users_isrc_day`` is not computed but is kept as a null column so that both
    variants share one schema. See ``listener_reach`` for ``tasks`` and ``tasks_per_day``.
    """
    classified = plays.withColumn("stream_source", classify_source())
    tasks = tasks or estimate_task_count(plays.sparkSession, plays.count())
    compute_reach = partial(listener_reach, tasks=tasks, tasks_per_day=tasks_per_day)
    archive = summarise_first_year(
        classified, first_dates, compute_reach, tasks
    ).withColumn(
        "lean_back_stream_count",
        lean_back_remainder("stream_count", "lean_forward_stream_count"),
    )
    if reduced:
        archive = archive.withColumn("users_isrc_day", lit(None).cast(LONG))
    return partitions.with_load_timestamp(archive, run_time).select(
        *LISTENER_ARCHIVE_SCHEMA.names
    )


def build_engagement_archive(
    plays: DataFrame, first_dates: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the archive without listener counts, using ``stream_source`` as the feed reports it."""
    counts = aggregate_engagement(plays, [*FINEST_GRAIN_KEYS, "user_country_name"])
    archive = join_first_year(counts, first_dates)
    return partitions.with_load_timestamp(archive, run_time).select(
        *ENGAGEMENT_ARCHIVE_SCHEMA.names
    )


def build_catalog_archive(
    plays: DataFrame,
    first_dates: DataFrame,
    track_resource: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Aggregate engagement by classified source, attributed in full to each artist and song."""
    classified = plays.withColumn("stream_source", classify_source())
    counts = build_engagement_archive(classified, first_dates, run_time)
    return join_catalog_ids(counts, track_resource, *CATALOG_ID_COLUMNS).select(
        *CATALOG_ARCHIVE_SCHEMA.names
    )


def build_play_date_index(plays: DataFrame) -> DataFrame:
    """Return the latest load time per partition date, stream date and partner report date.

    The index can replace ``plays`` in ``find_stale_partitions``. It also maps each stream date to
    the partitions that contain it, including late-arriving data.
    """
    grouped = plays.groupBy(
        "partition_date", "stream_date", utc_date("partner_report_datetime")
    )
    return grouped.agg(
        *(F.max(c).alias(c) for c in ("partner_report_datetime", "load_datetime"))
    )


def find_stale_partitions(
    plays: DataFrame,
    archive: DataFrame,
    since: date = ARCHIVE_START,
    limit: int | None = MAX_STALE_DAYS,
) -> DataFrame:
    """Find partner report dates missing from ``archive`` or built before their latest plays loaded.

    Row counts are reported but not compared: the source has raw plays and the archive aggregates.
    """
    source_stats = partitions.compute_partition_stats(
        plays, utc_date("partner_report_datetime")
    )
    target_stats = partitions.compute_partition_stats(archive, col("stream_date"))
    stale = partitions.find_missing_or_stale_partitions(
        source_stats.filter(col("day") >= since), target_stats
    )
    if limit is not None:
        stale = partitions.get_latest_days(stale, limit)
    return stale.withColumnsRenamed(
        {
            "day": "partner_load_date",
            "last_load": "created_date",
            "row_count": "record_count",
            "target_day": "our_load_date",
            "target_last_load": "our_created_date",
            "target_row_count": "our_record_count",
        }
    )


def summarise_by_age(archive: DataFrame) -> DataFrame:
    """Return row, track and play counts for each track age."""
    per_track = archive.groupBy(AGE_COLUMN, "isrc").agg(
        count("*").alias("row_count"), F.sum("stream_count").alias("stream_count")
    )
    return per_track.groupBy(AGE_COLUMN).agg(
        age_partition_key(AGE_COLUMN).alias("age_key"),
        F.sum("row_count").alias("row_count"),
        count("isrc").alias("tracks"),
        F.sum("stream_count").alias("stream_count"),
    )
