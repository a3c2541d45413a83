"""SQL equivalents of the intermediate pipeline queries."""

from __future__ import annotations

from playtrends.queries import velocity_sql as velocity
from playtrends.queries.archive_sql import (
    CLASSIFIED_SOURCE,
    REPORTED_DAY,
    plays_with_age_sql,
    listener_reach_sql,
)
from playtrends.queries.charts_sql import BOTH_WEEKS, THIS_WEEK, WEEKLY_STREAMS

CHART_SOURCE = f"if(stream_source = 'playlist', NULL, {CLASSIFIED_SOURCE})"
POSTAL_CHART_SOURCE = (
    "if(stream_source = 'others_playlist', 'undeveloped_playlist', stream_source)"
)


def weekly_counts_sql(located_plays_sql: str, extra_keys: str = "") -> str:
    """Build SQL that counts plays by week, track, location and ``extra_keys``."""
    return f"""
        SELECT if({THIS_WEEK}, 'TW', 'LW') AS week, isrc, {velocity.LOCATION_COLUMNS}, {extra_keys}
               count(*) AS streams
        FROM ({located_plays_sql}) WHERE {BOTH_WEEKS} GROUP BY ALL
    """


CLASSIFY_SOURCE = f"""
    SELECT stream_source, {CLASSIFIED_SOURCE} AS archive_source, {CHART_SOURCE} AS chart_source,
           count(*) AS streams
    FROM plays GROUP BY ALL
"""

SOURCE_COUNTS = weekly_counts_sql(velocity.LOCATED_PLAYS, f"{CHART_SOURCE} AS source,")

SOURCE_COUNTS_POSTAL = weekly_counts_sql(
    velocity.LOCATED_POSTAL_PLAYS, f"{POSTAL_CHART_SOURCE} AS source,"
)

JOIN_POSTCODES = f"""
    SELECT user_country_code, user_postal_code, region_dma_code, dma_name, count(*) AS streams
    FROM ({velocity.LOCATED_POSTAL_PLAYS}) GROUP BY ALL
"""

MARKET_ROLLUP = weekly_counts_sql(velocity.MARKET_PLAYS)

JOIN_CATALOG = f"""
    SELECT {velocity.IDENTITY}, count(*) AS streams
    FROM plays JOIN ({velocity.TRACK_IDENTITIES}) USING (isrc) GROUP BY ALL
"""

WEEKLY_STREAMS_BY_COUNTRY = f"""
    SELECT user_country_code, isrc, {WEEKLY_STREAMS} FROM plays WHERE {BOTH_WEEKS} GROUP BY ALL
"""

PERIOD_PIVOT = f"SELECT *, streams_tw - streams_lw AS streams_change FROM ({WEEKLY_STREAMS_BY_COUNTRY})"

CHART_ENTRIES = f"""
    SELECT report_date, country_code,
           (sum(streams) FILTER (week = 'TW'))::BIGINT AS streams_tw,
           (sum(streams) FILTER (week = 'LW'))::BIGINT AS streams_lw
    FROM ({velocity.VELOCITY_BASE}) GROUP BY report_date, {velocity.IDENTITY}, {velocity.COUNTRY_COLUMNS}
"""

VELOCITY_SCORE = f"""
    SELECT *, count(*) AS entries
    FROM ({velocity.velocity_score_sql(CHART_ENTRIES, "country_code")}) GROUP BY ALL
"""

TRACK_AGE = f"""
    SELECT isrc, stream_date, first_stream_date, day_since_first_stream, count(*) AS streams
    FROM ({plays_with_age_sql()}) WHERE day_since_first_stream <= 365 GROUP BY ALL
"""

LISTENER_REACH = listener_reach_sql("SELECT * FROM plays")

PARTITION_STATS = f"""
    SELECT {REPORTED_DAY} AS day, max(load_datetime) AS last_load, count(*) AS row_count
    FROM plays GROUP BY ALL
"""

BACKFILL_RANGE = """
    SELECT partition_date, isrc, count(user_id) AS total_stream_count,
           count(*) FILTER (engagement_style = 'Lean Back') AS lean_back_stream_count,
           count(*) FILTER (engagement_style = 'Lean Forward') AS lean_forward_stream_count
    FROM plays WHERE partition_date BETWEEN DATE '2013-09-01' AND DATE '2017-12-21' GROUP BY ALL
"""
