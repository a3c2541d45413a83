"""Compute each track's first stream date and its age in days since that date."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff

from playtrends.operators.joins import Lookup, join_salted
from playtrends.operators.rows import filter_not_null
from playtrends.session import checkpointed, get_shuffle_partitions

AGE_COLUMN = "day_since_first_stream"

# The archive retains plays up to this age, including those before the first known stream date.
MAX_ARCHIVED_AGE = 365
# Age range, in days, used to align and compare releases.
FIRST_YEAR_AGES = range(365)

# A join buffers each row fewer times than an aggregation does, and fewer tasks write fewer files.
_SUMMARY_TASKS_PER_JOIN_TASK = 4


def get_first_stream_dates(history: DataFrame) -> DataFrame:
    """Return the earliest ``stream_date`` per ``isrc`` as ``first_stream_date``."""
    return history.groupBy("isrc").agg(F.min("stream_date").alias("first_stream_date"))


def with_track_age(df: DataFrame) -> DataFrame:
    """Add the track age: the number of days from ``first_stream_date`` to ``stream_date``."""
    return df.withColumn(
        AGE_COLUMN, datediff("stream_date", "first_stream_date").cast("long")
    )


def filter_by_age(df: DataFrame, age_range: range | None = None) -> DataFrame:
    """Filter to track ages in ``age_range``, or to ages up to ``MAX_ARCHIVED_AGE`` by default."""
    if age_range is None:
        return df.filter(col(AGE_COLUMN) <= MAX_ARCHIVED_AGE)
    return df.filter(col(AGE_COLUMN).between(age_range.start, age_range.stop - 1))


def join_first_year(
    counts: DataFrame, first_dates: DataFrame, age_range: range | None = None
) -> DataFrame:
    """Add first stream date and age to daily counts, then apply ``filter_by_age``.

    Tracks missing from ``first_dates`` are dropped.
    """
    return filter_by_age(with_track_age(counts.join(first_dates, "isrc")), age_range)


def summarise_first_year(
    plays: DataFrame,
    first_dates: DataFrame,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    tasks: int = 1,
) -> DataFrame:
    """Aggregate by track and day and apply ``join_first_year``, in whichever order is cheaper.

    If ``first_dates`` can be broadcast, plays of older tracks are filtered out before any shuffle
    and ``aggregate_fn`` receives ``first_stream_date`` as a pass-through column. Otherwise the join
    runs after the aggregation, which removes the skew by track. Either way plays are scanned once.

    When ``tasks`` is large, that join uses more than the session's shuffle partition count.
    """
    lookup = Lookup.of(first_dates)
    valid_plays = filter_not_null(plays, "isrc", "stream_date")
    if lookup.small:
        first_year_plays = join_first_year(valid_plays, broadcast(lookup.rows))
        return with_track_age(aggregate_fn(first_year_plays, ["first_stream_date"]))
    summary = aggregate_fn(valid_plays, [])
    join_tasks = tasks // _SUMMARY_TASKS_PER_JOIN_TASK
    if join_tasks > get_shuffle_partitions(plays.sparkSession):
        summary = summary.repartition(join_tasks, "isrc")
    return join_first_year(summary, lookup.rows.hint("merge"))


def get_first_year_listens(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Return each track's first-year listens with listener and track age. May contain duplicates."""
    lookup = Lookup.of(first_dates)
    required_cols = ("isrc", "stream_date", "user_id")
    listens = filter_not_null(plays, *required_cols).select(*required_cols)
    if lookup.small:
        return join_first_year(listens, broadcast(lookup.rows), FIRST_YEAR_AGES)
    joined = join_salted(
        checkpointed(listens.distinct()), lookup.rows, "isrc", by="user_id"
    )
    return filter_by_age(with_track_age(joined), FIRST_YEAR_AGES)
