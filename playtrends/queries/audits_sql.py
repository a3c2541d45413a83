"""Reference SQL for the data quality audits."""

from __future__ import annotations

from playtrends.queries import velocity_sql as velocity
from playtrends.queries.archive_sql import FIRST_STREAM_DATES
from playtrends.queries.velocity_sql import loaded_as_of_sql, union_labelled_sql


def partition_readiness_sql(table: str) -> str:
    """Return SQL that counts the rows of ``table`` for each expected partition date."""
    return f"""
        SELECT day AS partition_date, count(t.partition_date) AS row_count, row_count > 0 AS ready
        FROM (SELECT range::DATE AS day
              FROM range(DATE '2013-09-01', DATE '2017-12-22', INTERVAL 1 DAY))
        LEFT JOIN {table} t ON t.partition_date = day GROUP BY day
    """


def key_conflicts_sql(table: str, **key_columns: str) -> str:
    """Return SQL that finds duplicate lookup keys; ``key_columns`` maps output aliases to table columns."""
    return f"""
        SELECT {", ".join(f"{column} AS {alias}" for alias, column in key_columns.items())},
               count(*) AS row_count, count(DISTINCT {table}) AS variants
        FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_columns.values())}
        GROUP BY ALL HAVING row_count > 1
    """


def region_coverage_sql(plays: str, region_predicate: str) -> str:
    """Return SQL for the count and share of ``plays`` matching ``region_predicate``, by country."""
    return f"""
        SELECT user_country_code, count(*) AS streams, count(*) FILTER (placed) AS placed_streams,
               placed_streams / streams AS placed_share
        FROM (SELECT user_country_code, {region_predicate} AS placed FROM {plays}) GROUP BY user_country_code
    """


def stage_counts_sql(**stages: str) -> str:
    """Return SQL that counts the rows in each stage."""
    count_queries = {
        name: f"SELECT count(*) AS row_count FROM ({sql})"
        for name, sql in stages.items()
    }
    return f"SELECT DATE '2017-12-14' AS report_date, * FROM ({union_labelled_sql('stage', **count_queries)})"


def rank_ties_sql(combined_charts: str) -> str:
    """Return SQL that finds ties in last week's ranks for the US and its DMA 803."""
    return f"""
        SELECT chart, rank_lw, streams_lw, count(*) AS tied_rows FROM ({combined_charts})
        WHERE country_code = 'US' AND (chart = 'countries' OR region_dma_code = '803')
        GROUP BY ALL HAVING tied_rows > 1
    """


PARTITION_READINESS = union_labelled_sql(
    "feed",
    A=partition_readiness_sql("plays"),
    B=partition_readiness_sql("plays_postal"),
)

PARTITION_LOAD_PROFILE = """
    SELECT partition_date, count(*) AS row_count, count(DISTINCT load_datetime) AS loads,
           max(load_datetime) AS last_load,
           count(*) FILTER (make_timestamp(epoch_us(load_datetime))::DATE - partition_date > 1)
               AS late_rows,
           count(*) FILTER (stream_date <> partition_date) AS other_day_rows,
           count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (load_datetime)))) AS repeated_rows
    FROM plays GROUP BY partition_date
"""

CATALOG_COVERAGE_GAPS = f"""
    SELECT isrc, CASE
        WHEN NOT EXISTS (SELECT 1 FROM track_resource r WHERE r.isrc = p.isrc) THEN 'not_in_catalog'
        WHEN (SELECT count(formatted_title) FROM track_resource r WHERE r.isrc = p.isrc) = 0
            THEN 'no_title'
        ELSE 'no_artist'
    END AS reason, streams_a, streams_b
    FROM (
        SELECT isrc, count(*) FILTER (feed = 'A') AS streams_a,
               count(*) FILTER (feed = 'B') AS streams_b
        FROM ({union_labelled_sql("feed", A="SELECT isrc FROM plays", B="SELECT isrc FROM plays_postal")})
        GROUP BY ALL
    ) p ANTI JOIN ({velocity.TRACK_IDENTITIES}) USING (isrc)
"""

LOOKUP_KEY_CONFLICTS = union_labelled_sql(
    "lookup_table",
    track_resource=key_conflicts_sql("track_resource", isrc="isrc"),
    product=key_conflicts_sql("product", isrc="isrc"),
    artist_name=key_conflicts_sql("artist_name", artist_id="artist_id"),
    country_subdivision=key_conflicts_sql(
        "country_subdivision", country_code="iso", postcode="postcode"
    ),
    zip_to_dma=key_conflicts_sql(
        "zip_to_dma", country_code="country_code", postcode="zip_code"
    ),
)

KNOWN_POSTCODE = """
    EXISTS (SELECT 1 FROM zip_to_dma WHERE country_code = user_country_code
            AND zip_code = user_postal_code AND dma_id <> '')
    OR EXISTS (SELECT 1 FROM country_subdivision WHERE iso = user_country_code
               AND postcode = user_postal_code AND postcode <> '' AND iso2 <> '')
"""

REGION_COVERAGE = union_labelled_sql(
    "feed",
    A=region_coverage_sql(
        f"({velocity.LOCATED_PLAYS})", velocity.VALID_REGION_PREDICATE
    ),
    B=region_coverage_sql("plays_postal", KNOWN_POSTCODE),
)

STAGE_ROW_COUNTS = union_labelled_sql(
    "feed",
    A=stage_counts_sql(
        base=velocity.VELOCITY_BASE,
        countries=velocity.TRENDING_COUNTRIES,
        regions=velocity.TRENDING_REGIONS,
    ),
    B=stage_counts_sql(
        base=velocity.VELOCITY_BASE_POSTAL,
        countries=velocity.TRENDING_COUNTRIES_POSTAL,
        regions=velocity.TRENDING_REGIONS_POSTAL,
    ),
)

FOUR_DAY_BASE = velocity.base(velocity.MARKET_PLAYS, velocity.SOURCES, "2017-12-13", 4)
FOUR_DAY_POSTAL_BASE = velocity.base(
    velocity.MARKET_POSTAL_PLAYS, velocity.POSTAL_SOURCES, "2017-12-13", 4
)
FOUR_DAY_CHARTS = union_labelled_sql(
    "chart_table",
    trending_countries=velocity.country_chart_sql(FOUR_DAY_BASE, velocity.SOURCES),
    trending_regions=velocity.region_chart_sql(
        FOUR_DAY_BASE, velocity.SOURCES, velocity.VALID_REGION_PREDICATE
    ),
    trending_countries_postal=velocity.country_chart_sql(
        FOUR_DAY_POSTAL_BASE, velocity.POSTAL_SOURCES
    ),
    trending_regions_postal=velocity.region_chart_sql(
        FOUR_DAY_POSTAL_BASE, velocity.POSTAL_SOURCES, "region_dma_code <> ''"
    ),
)

DAILY_ROW_COUNTS = f"""
    SELECT chart_table, report_date, count(*) AS row_count FROM ({FOUR_DAY_CHARTS})
    WHERE report_date >= DATE '2017-12-14' GROUP BY ALL
"""

RANK_TIE_AUDIT = union_labelled_sql(
    "feed",
    A=rank_ties_sql(velocity.VELOCITY_DAILY),
    B=rank_ties_sql(velocity.VELOCITY_DAILY_POSTAL),
)

CHART_VERSIONS = union_labelled_sql(
    "version",
    published=loaded_as_of_sql("2017-12-15 15:30:00", velocity.TRENDING_COUNTRIES),
    current=velocity.TRENDING_COUNTRIES,
)

CHART_RESTATEMENT = f"""
    SELECT isrc, artist_id, resource_rollup_id, track_artist, country_code, country_name,
           CASE string_agg(version) WHEN 'current' THEN 'added' WHEN 'published' THEN 'removed'
                ELSE 'changed' END AS change_type,
           max(streams_tw) FILTER (version = 'published') AS published_streams,
           max(rank_tw) FILTER (version = 'published') AS published_rank,
           max(streams_tw) FILTER (version = 'current') AS current_streams,
           max(rank_tw) FILTER (version = 'current') AS current_rank
    FROM ({CHART_VERSIONS}) GROUP BY ALL
    HAVING published_streams IS DISTINCT FROM current_streams
        OR published_rank IS DISTINCT FROM current_rank
"""

MARKET_TOTAL_RECONCILIATION = f"""
    SELECT feed, isrc, artist_id, resource_rollup_id, track_artist, week,
           sum(if(country_code = 'XX', streams, 0))::BIGINT AS global_streams,
           sum(if(country_code IN ('XX', 'EX-US'), 0, streams))::BIGINT AS local_streams,
           sum(if(country_code = 'EX-US', streams, 0))::BIGINT AS ex_us_streams,
           sum(if(country_code NOT IN ('XX', 'EX-US', 'US'), streams, 0))::BIGINT
               AS local_ex_us_streams
    FROM ({union_labelled_sql("feed", A=velocity.VELOCITY_BASE, B=velocity.VELOCITY_BASE_POSTAL)})
    GROUP BY ALL HAVING global_streams <> local_streams OR ex_us_streams <> local_ex_us_streams
"""

ARCHIVE_RECONCILIATION = f"""
    SELECT stream_date, count(*) AS streams, count(*) FILTER (age IS NULL) AS no_age,
           count(*) FILTER (age > 365) AS too_old, count(*) FILTER (age <= 365) AS archived,
           count(*) FILTER (age BETWEEN 0 AND 364) AS archived_by_age
    FROM (
        SELECT stream_date, stream_date - first_stream_date AS age
        FROM plays LEFT JOIN ({FIRST_STREAM_DATES}) USING (isrc)
    ) GROUP BY ALL
"""
