"""Reference SQL for the queries in ``charts``."""

from __future__ import annotations

from playtrends.queries.velocity_sql import SOURCES, VELOCITY_DAILY, ranked_chart_sql

BOTH_WEEKS = "partition_date BETWEEN DATE '2017-12-01' AND DATE '2017-12-14'"
THIS_WEEK = "partition_date >= DATE '2017-12-08'"
WEEKLY_STREAMS = f"""
    nullif(count(*) FILTER ({THIS_WEEK}), 0) AS streams_tw,
    nullif(count(*) FILTER (NOT {THIS_WEEK}), 0) AS streams_lw
"""


def plays_by_market_sql(plays: str, date_predicate: str = BOTH_WEEKS) -> str:
    """Return SQL that filters plays by non-null ISRC and ``date_predicate``, then explodes them by market."""
    return f"""
        SELECT *, unnest(list_distinct(
            ['XX', user_country_code, if(user_country_code <> 'US', 'EX-US', NULL)]
        )) AS country_code
        FROM {plays} WHERE isrc IS NOT NULL AND ({date_predicate})
    """


TRENDING_ARTISTS = ranked_chart_sql(
    f"""
    SELECT country_code, artist_id, track_artist, {WEEKLY_STREAMS}
    FROM ({plays_by_market_sql("plays")})
    JOIN (SELECT DISTINCT isrc, artist_id FROM track_resource) USING (isrc)
    JOIN (SELECT artist_id, min(default_name) AS track_artist FROM artist_name GROUP BY ALL)
        USING (artist_id)
    WHERE track_artist IS NOT NULL GROUP BY ALL
    """,
    "country_code",
)

TRENDING_SONGS = ranked_chart_sql(
    f"""
    SELECT country_code, resource_rollup_id, count(DISTINCT isrc) AS versions, {WEEKLY_STREAMS}
    FROM ({plays_by_market_sql("plays")})
    JOIN (SELECT DISTINCT isrc, resource_rollup_id FROM track_resource) USING (isrc)
    WHERE resource_rollup_id IS NOT NULL GROUP BY ALL
    """,
    "country_code",
)

COMBINED_PLAYS = """(
    SELECT partition_date, isrc, user_country_code, 0 AS postal FROM plays
    UNION ALL SELECT partition_date, isrc, user_country_code, 1 FROM plays_postal
)"""

TRENDING_COMBINED_FEEDS = ranked_chart_sql(
    f"""
    SELECT country_code, isrc, avg(postal) FILTER ({THIS_WEEK}) AS postal_share, {WEEKLY_STREAMS}
    FROM ({plays_by_market_sql(COMBINED_PLAYS)}) GROUP BY ALL
    """,
    "country_code",
)

SHORT_PERIODS = """
    partition_date BETWEEN DATE '2017-12-12' AND DATE '2017-12-14'
    OR partition_date BETWEEN DATE '2017-12-05' AND DATE '2017-12-07'
"""

TRENDING_SHORT_PERIOD = ranked_chart_sql(
    f"""
    SELECT country_code, isrc, {WEEKLY_STREAMS}
    FROM ({plays_by_market_sql("plays", SHORT_PERIODS)}) GROUP BY ALL
    """,
    "country_code",
    top_n=20,
    rank_cap=50,
)

TRACK_TOP_MARKETS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY chart, isrc
        ORDER BY round(rank_adj_score, 6) DESC, country_code, region_dma_code
    ) AS market_position
    FROM (
        SELECT chart, isrc, country_code, region_dma_code, max(rank_adj_score) AS rank_adj_score
        FROM ({VELOCITY_DAILY}) WHERE country_code NOT IN ('XX', 'EX-US') GROUP BY ALL
    )
    WHERE round(rank_adj_score, 6) > 0 QUALIFY market_position <= 5
"""

MARKET_GROWTH = f"""
    WITH used AS (
        SELECT partition_date, user_country_code AS country_code,
               user_dma_number || user_region_code AS region_dma_code
        FROM plays WHERE user_country_code IS NOT NULL AND {BOTH_WEEKS}
    ),
    counts AS (
        SELECT place_level, country_code, region_dma_code,
               count(*) FILTER ({THIS_WEEK}) AS streams_tw,
               count(*) FILTER (NOT {THIS_WEEK}) AS streams_lw
        FROM (
            SELECT 'region' AS place_level, * FROM used WHERE region_dma_code <> ''
            UNION ALL SELECT 'country', * REPLACE (NULL AS region_dma_code) FROM used
        ) GROUP BY ALL
    )
    SELECT *, (streams_tw - streams_lw) / nullif(streams_lw, 0) AS growth,
           rank() OVER (PARTITION BY place_level ORDER BY streams_tw - streams_lw DESC) AS gain_rank
    FROM counts
"""

NAMED_SOURCE = f"""
    CASE {" ".join(f"WHEN {predicate} THEN '{name}'" for name, predicate in SOURCES.items())} END
"""

CHANGE_DRIVERS = f"""
    WITH used AS (
        SELECT isrc, user_country_code, {NAMED_SOURCE} AS source, if({THIS_WEEK}, 1, -1) AS step
        FROM plays WHERE isrc IS NOT NULL AND user_country_code IS NOT NULL AND {BOTH_WEEKS}
    ),
    totals AS (
        SELECT isrc, user_country_code, sum(step)::BIGINT AS streams_change FROM used
        GROUP BY ALL HAVING count(DISTINCT step) = 2 AND streams_change <> 0
    ),
    strongest AS (
        SELECT isrc, user_country_code, driver, driver_change
        FROM (
            SELECT isrc, user_country_code, source AS driver, sum(step)::BIGINT AS driver_change
            FROM used WHERE source IS NOT NULL GROUP BY ALL
        ) JOIN totals USING (isrc, user_country_code)
        WHERE driver_change * streams_change > 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY isrc, user_country_code ORDER BY abs(driver_change) DESC, driver
        )
    )
    SELECT *, driver_change / streams_change AS driver_share
    FROM totals LEFT JOIN strongest USING (isrc, user_country_code)
"""

FEED_RANK_COMPARISON = f"""
    WITH ranks AS (
        SELECT postal, user_country_code, isrc, count(*) AS streams,
               rank() OVER (PARTITION BY postal, user_country_code ORDER BY count(*) DESC) AS rank
        FROM {COMBINED_PLAYS}
        WHERE isrc IS NOT NULL AND user_country_code IS NOT NULL AND {BOTH_WEEKS} AND {THIS_WEEK}
        GROUP BY postal, user_country_code, isrc
    )
    SELECT user_country_code, isrc, a.streams AS streams_a, b.streams AS streams_b,
           a.rank AS rank_a, b.rank AS rank_b, a.rank - b.rank AS rank_gap
    FROM (SELECT * FROM ranks WHERE postal = 0) a
    FULL JOIN (SELECT * FROM ranks WHERE postal = 1) b USING (user_country_code, isrc)
    WHERE a.rank <= 2000 OR b.rank <= 2000
"""

CHART_RUNS = """
    WITH charted AS (
        SELECT user_country_code, isrc, day,
               rank() OVER (PARTITION BY user_country_code, day ORDER BY count(*) DESC) AS rank
        FROM (SELECT *, partition_date + unnest(range(7))::INT AS day FROM plays)
        WHERE isrc IS NOT NULL AND user_country_code IS NOT NULL
          AND day <= (SELECT max(partition_date) FROM plays)
        GROUP BY user_country_code, isrc, day QUALIFY rank <= 2000
    ),
    entries AS (
        SELECT *, lag(day) OVER track IS DISTINCT FROM day - 1 AS enters FROM charted
        WINDOW track AS (PARTITION BY user_country_code, isrc ORDER BY day)
    ),
    lengths AS (
        SELECT *, day - max(day) FILTER (enters) OVER track + 1 AS run_so_far FROM entries
        WINDOW track AS (PARTITION BY user_country_code, isrc ORDER BY day)
    )
    SELECT user_country_code, isrc, min(day) AS first_charted, max(day) AS last_charted,
           count(*) AS days_charted, min(rank) AS peak_rank,
           first(day ORDER BY rank, day) AS peak_date, count(*) FILTER (enters) AS runs,
           max(run_so_far) AS longest_run
    FROM lengths GROUP BY ALL
"""

WEEKLY_LISTENER_REACH = f"""
    SELECT country_code, isrc,
           count(DISTINCT user_id) FILTER ({THIS_WEEK}) AS listeners_tw,
           count(DISTINCT user_id) FILTER (NOT {THIS_WEEK}) AS listeners_lw,
           listeners_tw + listeners_lw - count(DISTINCT user_id) AS listeners_both,
           count(*) FILTER ({THIS_WEEK}) / nullif(listeners_tw, 0) AS plays_per_listener
    FROM ({plays_by_market_sql("plays")}) WHERE user_id IS NOT NULL GROUP BY country_code, isrc
"""
