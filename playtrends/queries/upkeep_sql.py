"""SQL equivalents of the maintenance queries."""

from __future__ import annotations

from playtrends.queries.archive_sql import plays_with_age_sql
from playtrends.queries.velocity_sql import TRENDING_COUNTRIES

HIGH_WATERMARK = """
    SELECT since_date, (
        SELECT coalesce(max(load_datetime), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM plays
        WHERE since_date IS NULL OR partition_date >= since_date
    ) AS last_load
    FROM (VALUES (NULL), (DATE '2017-12-14'), (DATE '2018-01-31')) asked(since_date)
"""

PARTIAL_LOAD_CHECK = """
    SELECT partition_date, count(*) AS newer_rows, min(load_datetime) AS first_newer_load,
           max(load_datetime) AS last_newer_load
    FROM plays WHERE load_datetime > TIMESTAMPTZ '2017-12-15 16:00:00+00' GROUP BY ALL
"""

WRITE_DATE_SHARDS = """
    SELECT strftime(partition_date, 'plays_%Y%m%d') AS shard_name, partition_date,
           count(*) AS row_count, count(DISTINCT isrc) AS tracks
    FROM plays GROUP BY ALL
"""

RUN_SQL_TEMPLATE = f"""
    SELECT partition_date AS run_day, user_country_code, count(*) AS streams,
           count(DISTINCT isrc) AS tracks
    FROM ({plays_with_age_sql()})
    WHERE partition_date = DATE '2017-12-14' AND day_since_first_stream <= 365 GROUP BY ALL
"""

SQL_LOAD_NAMED_DAY = """
    SELECT unnest(['partition', 'shard']) AS layout, * FROM (
        SELECT least(partition_date, DATE '2017-12-14') AS stored_day, isrc, stream_date,
               count(*) AS streams
        FROM plays WHERE partition_date BETWEEN DATE '2017-12-13' AND DATE '2017-12-15'
        GROUP BY partition_date, isrc, stream_date
    )
"""

EXPORT_NDJSON = TRENDING_COUNTRIES
