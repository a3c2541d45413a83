"""Reference SQL for the first-year archive."""

from __future__ import annotations

CLASSIFIED_SOURCE = """
    if(stream_source = 'others_playlist' AND source_uri IS NOT NULL,
       if(source_uri = '', 'undeveloped_playlist', 'playlist'), stream_source)
"""

FIRST_STREAM_DATES = """
    SELECT isrc, min(stream_date) AS first_stream_date FROM track_history GROUP BY ALL
"""

FIRST_STREAM_DATES_RECENT = f"""
    SELECT * FROM ({FIRST_STREAM_DATES}) WHERE isrc IN (
        SELECT isrc FROM product WHERE earliest_resource_release_date >= DATE '2015-09-01'
    )
"""

FIRST_DATES_UPSERT = f"""
    SELECT isrc, least(previous_date, seen) AS first_stream_date, previous_date,
           CASE WHEN previous_date IS NULL THEN 'inserted'
                WHEN seen < previous_date THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM (
        SELECT isrc, first_stream_date AS previous_date FROM ({FIRST_STREAM_DATES})
        WHERE isrc IS NOT NULL AND first_stream_date IS NOT NULL
    ) FULL JOIN (
        SELECT isrc, min(stream_date) AS seen FROM plays
        WHERE isrc IS NOT NULL AND stream_date >= DATE '2013-09-01' GROUP BY ALL
    ) USING (isrc)
"""


def plays_with_age_sql(first_dates: str = FIRST_STREAM_DATES) -> str:
    """Return SQL that joins plays to ``first_dates`` and adds the track age in days."""
    return f"""
        SELECT *, stream_date - first_stream_date AS day_since_first_stream
        FROM plays JOIN ({first_dates}) USING (isrc)
    """


def classified_plays_sql(plays: str) -> str:
    """Return SQL that reclassifies ``others_playlist`` plays by their source URI."""
    return f"SELECT * REPLACE ({CLASSIFIED_SOURCE} AS stream_source) FROM ({plays})"


def listener_reach_sql(plays: str, passthrough_columns: str = "") -> str:
    """Return SQL for play counts and distinct listeners at four grains, using windows over raw plays."""
    return f"""
        SELECT DISTINCT isrc, stream_date, user_country_code, stream_source, {passthrough_columns}
            min(user_country_name) OVER cell AS user_country_name,
            count(*) OVER cell AS stream_count,
            count(*) FILTER (chosen) OVER cell AS lean_forward_stream_count,
            count(DISTINCT user_id) OVER cell AS users,
            count(DISTINCT user_id) OVER source AS users_isrc_day_sos,
            count(DISTINCT user_id) FILTER (chosen) OVER track_day AS users_isrc_day_lf,
            count(DISTINCT user_id) OVER track_day AS users_isrc_day
        FROM (SELECT *, engagement_style = 'Lean Forward' AS chosen FROM ({plays}))
        WINDOW track_day AS (PARTITION BY isrc, stream_date),
               source AS (PARTITION BY isrc, stream_date, stream_source),
               cell AS (PARTITION BY isrc, stream_date, stream_source, user_country_code)
    """


def listeners(
    first_dates: str = FIRST_STREAM_DATES, run_time: str = "2017-12-22 16:00:00"
) -> str:
    """Return SQL for the listener archive, with track ages based on ``first_dates``."""
    first_year_plays = f"{classified_plays_sql(plays_with_age_sql(first_dates))} WHERE day_since_first_stream <= 365"
    return f"""
        SELECT *, stream_count - lean_forward_stream_count AS lean_back_stream_count,
               TIMESTAMPTZ '{run_time}+00' AS load_datetime
        FROM ({listener_reach_sql(first_year_plays, "first_stream_date, day_since_first_stream,")})
    """


def engagement_sql(plays_with_age: str, credits: str = "") -> str:
    """Return SQL for the engagement archive, with ``credits`` as extra grouping columns."""
    return f"""
        SELECT isrc, first_stream_date, stream_date, day_since_first_stream, user_country_code,
               user_country_name, stream_source, {credits} count(user_id) AS total_stream_count,
               count(*) FILTER (engagement_style = 'Lean Back') AS lean_back_stream_count,
               count(*) FILTER (engagement_style = 'Lean Forward') AS lean_forward_stream_count,
               TIMESTAMPTZ '2017-12-22 16:00:00+00' AS load_datetime
        FROM ({plays_with_age}) WHERE day_since_first_stream <= 365 GROUP BY ALL
    """


ARCHIVE_LISTENERS = listeners()

ARCHIVE_ENGAGEMENT = engagement_sql(plays_with_age_sql())

ARCHIVE_BY_CATALOG = engagement_sql(
    f"""
    SELECT * FROM ({classified_plays_sql(plays_with_age_sql())})
    JOIN (SELECT DISTINCT isrc, artist_id, resource_rollup_id FROM track_resource) USING (isrc)
    """,
    credits="artist_id, resource_rollup_id,",
)

ARCHIVE_REDUCED = f"""
    SELECT * REPLACE (if(stream_date < DATE '2017-12-14', users_isrc_day, NULL) AS users_isrc_day)
    FROM ({ARCHIVE_LISTENERS})
"""

ARCHIVE_BY_AGE = f"""
    SELECT day_since_first_stream, printf('1%03d0101', day_since_first_stream) AS age_key,
           count(*) AS row_count, count(DISTINCT isrc) AS tracks,
           sum(stream_count)::BIGINT AS stream_count
    FROM ({ARCHIVE_LISTENERS}) WHERE day_since_first_stream BETWEEN 0 AND 364 GROUP BY ALL
"""

ARCHIVE_FULL_BUILD = f"""
    SELECT * FROM ({listeners(FIRST_STREAM_DATES_RECENT)})
    WHERE stream_date BETWEEN DATE '2013-09-01' AND DATE '2017-12-21'
      AND day_since_first_stream BETWEEN 0 AND 364
"""

ARCHIVE_AGE_REPAIR = f"""
    SELECT archive.* EXCLUDE (load_datetime), merge_action <> 'unchanged' AS repaired
    FROM ({listeners(FIRST_DATES_UPSERT)}) archive JOIN ({FIRST_DATES_UPSERT}) USING (isrc)
"""

REPORTED_DAY = "make_timestamp(epoch_us(partner_report_datetime))::DATE"

BACKLOG_CATCH_UP = f"""
    WITH backlog AS (
        SELECT day AS stream_date,
               (row_number() OVER (ORDER BY day DESC) + 29) // 30 AS round_number
        FROM (SELECT DISTINCT {REPORTED_DAY} AS day FROM plays) WHERE day >= DATE '2013-09-01'
    )
    SELECT stream_date, round_number, count(isrc) AS row_count,
           coalesce(sum(stream_count), 0)::BIGINT AS stream_count
    FROM backlog LEFT JOIN ({ARCHIVE_LISTENERS}) USING (stream_date) GROUP BY ALL
"""
