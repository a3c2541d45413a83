"""Date, timestamp and partition value helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    unix_micros,
)

PartitionValue = date | int | None

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_DAY = 86_400_000_000


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def shift_days(days: Collection[date], offsets: Collection[int]) -> set[date]:
    """Shift each date by each offset, dropping out-of-range results caused by sentinel dates."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC, treating naive datetimes as UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal with microsecond precision."""
    return lit(as_utc(timestamp))


def date_literal(day: date) -> Column:
    """Return a date literal that supports sentinel dates such as year 1, where ``lit`` fails."""
    return lit(day.isoformat()).cast("date")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = unix_micros(column)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def build_partition_filter(column: str, values: Collection[PartitionValue]) -> Column:
    """Build a predicate that matches ``column`` against ``values`` and allows partition pruning.

    ``None`` matches null. Contiguous values become a range predicate, which keeps query plans small
    for long backfills.
    """
    sorted_values = sorted({value for value in values if value is not None})
    ordinals = [
        value.toordinal() if isinstance(value, date) else value
        for value in sorted_values
    ]
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in sorted_values
    ]
    if not sorted_values:
        predicate = lit(False)
    elif ordinals[-1] - ordinals[0] == len(sorted_values) - 1:
        predicate = expr(
            f"`{column}` >= {literals[0]} AND `{column}` <= {literals[-1]}"
        )
    else:
        predicate = expr(f"`{column}` IN ({', '.join(literals)})")
    return predicate | col(column).isNull() if None in values else predicate


def date_shard_suffix(column: str) -> Column:
    """Format a date as the ``yyyyMMdd`` suffix of a date-sharded table."""
    return date_format(column, "yyyyMMdd")


def age_partition_key(column: str) -> Column:
    """Encode track age as a ``1NNN0101`` pseudo-date for consumers that only partition by date."""
    return format_string("1%03d0101", column)


def age_in_weeks(column: str = "day_since_first_stream") -> Column:
    """Convert a track age in days to a zero-based week number."""
    return floor(col(column) / 7)
