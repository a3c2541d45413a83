"""SQL equivalents of the lifecycle queries."""

from __future__ import annotations

from playtrends.queries.archive_sql import plays_with_age_sql, classified_plays_sql

FIRST_YEAR_PLAYS = f"""
    SELECT *, day_since_first_stream // 7 AS life_week FROM ({plays_with_age_sql()})
    WHERE day_since_first_stream BETWEEN 0 AND 364
"""

STREAMS_BY_AGE = f"""
    SELECT isrc, day_since_first_stream, count(*) AS streams FROM ({FIRST_YEAR_PLAYS}) GROUP BY ALL
"""

FIRST_YEAR_CURVES = f"""
    WITH days AS (SELECT isrc, day_since_first_stream AS age, streams FROM ({STREAMS_BY_AGE}))
    SELECT isrc, a.age AS day_since_first_stream, a.streams,
           (sum(b.streams) FILTER (a.age - b.age BETWEEN 0 AND 6))::BIGINT AS streams_7d,
           (sum(b.streams) FILTER (b.age <= a.age))::BIGINT AS streams_to_date,
           bool_and(b.streams < a.streams OR b.streams = a.streams AND b.age >= a.age) AS is_peak
    FROM days a JOIN days b USING (isrc) GROUP BY isrc, a.age, a.streams
"""

RELEASE_BENCHMARKS = f"""
    SELECT *, count(*) OVER same_week AS peers, median(streams) OVER same_week AS peer_median,
           (rank() OVER (same_week ORDER BY streams) - 1) / peers AS share_below,
           streams / peer_median AS times_median
    FROM (SELECT isrc, life_week, count(*) AS streams FROM ({FIRST_YEAR_PLAYS}) GROUP BY ALL)
    WINDOW same_week AS (PARTITION BY life_week)
"""

SOURCE_MIX_BY_AGE = f"""
    SELECT life_week, user_country_code, stream_source, count(*) AS streams,
           count(DISTINCT isrc) AS tracks,
           streams / sum(streams) OVER (PARTITION BY life_week, user_country_code) AS source_share,
           count(*) FILTER (engagement_style = 'Lean Forward') / streams AS lean_forward_share
    FROM ({classified_plays_sql(FIRST_YEAR_PLAYS)}) GROUP BY life_week, user_country_code, stream_source
"""

MARKET_SPREAD = f"""
    SELECT *, streams / sum(streams) OVER (PARTITION BY isrc) AS country_share,
           rank() OVER (PARTITION BY isrc ORDER BY first_age) AS arrival_rank
    FROM (
        SELECT isrc, user_country_code, count(*) AS streams,
               min(day_since_first_stream) AS first_age,
               list_sort(list(day_since_first_stream))[(count(*) + 1) // 2] AS half_age
        FROM ({FIRST_YEAR_PLAYS}) WHERE user_country_code IS NOT NULL GROUP BY ALL
    )
"""

DECAY_CURVE_FIT = f"""
    SELECT isrc, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           if(min(y) = max(y), NULL, corr(y, x) ^ 2) AS r_squared
    FROM (SELECT *, ln(1 + day_since_first_stream) AS x, ln(streams) AS y FROM ({STREAMS_BY_AGE}))
    GROUP BY ALL HAVING points >= 7
"""

CUMULATIVE_LISTENERS = f"""
    SELECT DISTINCT isrc, day_since_first_stream,
           count(DISTINCT user_id) OVER (PARTITION BY isrc, day_since_first_stream) AS listeners,
           count(DISTINCT user_id) OVER ages AS listeners_to_date,
           listeners_to_date - count(DISTINCT user_id)
               OVER (ages RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS new_listeners,
           listeners - new_listeners AS returning_listeners
    FROM ({FIRST_YEAR_PLAYS}) WHERE user_id IS NOT NULL
    WINDOW ages AS (PARTITION BY isrc ORDER BY day_since_first_stream)
"""

LISTENER_RETENTION = f"""
    WITH visits AS (
        SELECT isrc, user_id, life_week,
               min(life_week) OVER (PARTITION BY isrc, user_id) AS cohort_week
        FROM ({FIRST_YEAR_PLAYS}) WHERE user_id IS NOT NULL
    )
    SELECT isrc, cohort_week, life_week - cohort_week AS weeks_later, cohort_size,
           count(DISTINCT user_id) AS active_listeners, active_listeners / cohort_size AS retention
    FROM visits
    JOIN (SELECT isrc, cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL)
        USING (isrc, cohort_week)
    GROUP BY isrc, cohort_week, weeks_later, cohort_size
"""

PLAYLIST_TO_COLLECTION = """
    SELECT isrc, count(*) AS introduced, count(*) FILTER (collected - met <= 14) AS converted,
           converted / introduced AS conversion_rate,
           avg(collected - met) FILTER (collected - met <= 14) AS mean_days
    FROM (
        SELECT isrc, user_id,
               min(stream_date) FILTER (stream_source = 'others_playlist') AS met,
               min(stream_date) FILTER (stream_source = 'collection') AS collected
        FROM plays WHERE isrc IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
    ) WHERE met IS NOT NULL AND (collected IS NULL OR collected > met) GROUP BY isrc
"""

PLAYLIST_IMPACT = """
    WITH placements AS (
        SELECT source_uri, isrc, first_seen,
               count(*) FILTER (partition_date < first_seen + 7) AS playlist_streams
        FROM (
            SELECT *, min(partition_date) OVER (PARTITION BY source_uri, isrc) AS first_seen
            FROM plays WHERE stream_source = 'others_playlist' AND source_uri <> ''
        ) GROUP BY ALL
    )
    SELECT source_uri, isrc, first_seen, playlist_streams,
           sum(if(first_seen - partition_date BETWEEN 1 AND 7, n, 0))::BIGINT AS streams_before,
           sum(if(partition_date - first_seen BETWEEN 0 AND 6, n, 0))::BIGINT AS streams_after,
           streams_after / nullif(streams_before, 0) AS lift
    FROM placements
    JOIN (SELECT isrc, partition_date, count(*) AS n FROM plays GROUP BY ALL) USING (isrc)
    GROUP BY source_uri, isrc, first_seen, playlist_streams
"""

RECORDING_FAMILIES = """
    WITH RECURSIVE songs AS (
        SELECT DISTINCT isrc, resource_rollup_id AS song FROM track_resource WHERE isrc IS NOT NULL
    ),
    reachable AS (
        SELECT isrc AS track, isrc AS member FROM songs
        UNION
        SELECT track, other.isrc
        FROM reachable JOIN songs own ON own.isrc = member JOIN songs other USING (song)
    )
    SELECT track AS isrc, family_isrc, family_tracks, family_songs, family_streams
    FROM (
        SELECT track, min(member) AS family_isrc, count(*) AS family_tracks,
               coalesce(sum(n), 0)::BIGINT AS family_streams
        FROM reachable
        LEFT JOIN (SELECT isrc AS member, count(*) AS n FROM plays GROUP BY ALL) USING (member)
        GROUP BY ALL
    ) JOIN (
        SELECT track, count(DISTINCT song) AS family_songs
        FROM reachable JOIN songs ON isrc = member GROUP BY ALL
    ) USING (track)
"""
