"""SQL equivalents of the daily track chart queries."""

from __future__ import annotations

from collections.abc import Mapping

# Filter predicate for each source count column, in chart column order.
SOURCES = {
    "collection": "stream_source = 'collection'",
    "other": "stream_source = 'other'",
    "artist": "stream_source = 'artist'",
    "album": "stream_source = 'album'",
    "search": "stream_source = 'search'",
    "playlist": "stream_source = 'others_playlist' AND source_uri <> ''",
    "undeveloped_playlist": "stream_source = 'others_playlist' AND source_uri = ''",
}
POSTAL_SOURCES = {
    **{
        name: f"stream_source = '{name}'"
        for name in ("collection", "other", "radio", "album", "search", "playlist")
    },
    "undeveloped_playlist": "stream_source = 'others_playlist'",
}

IDENTITY = "isrc, artist_id, resource_rollup_id, track_artist, track_title"
COUNTRY_COLUMNS = "country_code, country_name"
LOCATION_COLUMNS = f"{COUNTRY_COLUMNS}, region_dma_code, dma_name"
RANK_COLUMNS = "streams_tw, streams_lw, rank_tw, rank_lw, rank_change, rank_adj_score"
CHART_SUMMARY = f"report_date, {IDENTITY}, {COUNTRY_COLUMNS}, {RANK_COLUMNS}"

VALID_REGION_PREDICATE = """
    CASE
        WHEN country_code = 'US' THEN regexp_matches(region_dma_code, '^[0-9]')
        WHEN country_code IN ('AR', 'AU', 'BE', 'BR', 'DE', 'DK', 'ES', 'FI', 'FR', 'GB', 'IT',
                              'MX', 'NL', 'NO', 'SE')
            THEN starts_with(region_dma_code, country_code)
    END
"""

TRACK_IDENTITIES = """
    SELECT isrc, artist_id, resource_rollup_id, default_name AS track_artist,
           min(formatted_title) AS track_title
    FROM track_resource JOIN artist_name USING (artist_id)
    WHERE default_name IS NOT NULL AND formatted_title IS NOT NULL
    GROUP BY ALL
"""

LOCATED_PLAYS = """
    SELECT *, user_country_code AS country_code, user_country_name AS country_name,
           user_dma_number || user_region_code AS region_dma_code, user_dma_name AS dma_name
    FROM plays
"""

LOCATED_POSTAL_PLAYS = """
    SELECT p.*, user_country_code AS country_code, user_country_name AS country_name,
           coalesce(dma_id, '') || coalesce(region, '') AS region_dma_code,
           coalesce(z.dma_name, '') AS dma_name
    FROM plays_postal p
    LEFT JOIN (
        SELECT iso, postcode, min(iso2) AS region FROM country_subdivision
        WHERE postcode <> '' AND iso2 <> '' GROUP BY ALL
    ) ON iso = user_country_code AND postcode = user_postal_code
    LEFT JOIN zip_to_dma z ON z.country_code = user_country_code AND zip_code = user_postal_code
"""


def source_counts_sql(sources: Mapping[str, str]) -> str:
    """Build SQL aggregate expressions for the total and per-source play counts."""
    count_exprs = (
        f"count(*) FILTER ({predicate}) AS streams_{name}"
        for name, predicate in sources.items()
    )
    return f"count(*) AS streams, {', '.join(count_exprs)}"


def with_global_markets_sql(table: str, located_plays_sql: str) -> str:
    """Build SQL that unions the located plays with a copy of ``table`` for each global market."""
    return f"""
        SELECT * FROM ({located_plays_sql})
        UNION ALL SELECT *, 'XX', 'Global', '', '' FROM {table}
        UNION ALL SELECT *, 'EX-US', 'Global Ex-U.S.', '', '' FROM {table}
        WHERE user_country_code <> 'US'
    """


MARKET_PLAYS = with_global_markets_sql("plays", LOCATED_PLAYS)
MARKET_POSTAL_PLAYS = with_global_markets_sql("plays_postal", LOCATED_POSTAL_PLAYS)


def base(
    located_plays_sql: str,
    sources: Mapping[str, str],
    start_date: str = "2017-12-14",
    days: int = 1,
) -> str:
    """Build the base table SQL for ``days`` report dates starting at ``start_date``."""
    return f"""
        SELECT report_date, {IDENTITY}, {LOCATION_COLUMNS},
               if(report_date - partition_date < 7, 'TW', 'LW') AS week, {source_counts_sql(sources)}
        FROM ({located_plays_sql})
        JOIN (SELECT DATE '{start_date}' + range::INT AS report_date FROM range({days}))
            ON report_date - partition_date BETWEEN 0 AND 13
        JOIN ({TRACK_IDENTITIES}) USING (isrc)
        GROUP BY ALL
    """


def velocity_score_sql(pivoted_sql: str, market_keys: str, rank_cap: int = 5000) -> str:
    """Build SQL that ranks and scores every row within its market using window functions.

    ``pivoted_sql`` must provide ``streams_tw`` and ``streams_lw``.
    """
    return f"""
        WITH positions AS (
            SELECT *,
                   rank() OVER (market ORDER BY streams_tw DESC NULLS LAST) AS rank_tw,
                   rank() OVER (market ORDER BY streams_lw DESC NULLS LAST) AS rank_lw,
                   asinh(least(rank_lw, {rank_cap}) - least(rank_tw, {rank_cap})) AS move
            FROM ({pivoted_sql}) WINDOW market AS (PARTITION BY {market_keys})
        ),
        scores AS (
            SELECT *,
                   if(min(move) OVER market = max(move) OVER market, NULL,
                      (move - avg(move) OVER market) / stddev_samp(move) OVER market
                      / asinh(least(rank_tw, rank_lw))) AS score
            FROM positions WINDOW market AS (PARTITION BY {market_keys})
        )
        SELECT * EXCLUDE (move, score),
               if(score > 0 AND (streams_tw < streams_lw OR rank_tw > rank_lw), 0, score)
                   AS rank_adj_score
        FROM scores
    """


def ranked_chart_sql(
    pivoted_sql: str, market_keys: str, top_n: int = 2000, rank_cap: int = 5000
) -> str:
    """Build SQL for the ``top_n`` ranks per market, with a null ``rank_lw`` for new entries."""
    return f"""
        SELECT *, rank_lw - rank_tw AS rank_change FROM (
            SELECT * REPLACE (if(streams_lw IS NULL, NULL, rank_lw) AS rank_lw)
            FROM ({velocity_score_sql(pivoted_sql, market_keys, rank_cap)}) WHERE rank_tw <= {top_n}
        )
    """


def chart(
    base_sql: str, sources: Mapping[str, str], location_columns: str, market_keys: str
) -> str:
    """Build the full chart SQL from ``base_sql``, including ranks and derived metrics."""
    measures = ["streams", *(f"streams_{name}" for name in sources)]
    pivot_exprs = ", ".join(
        f"(sum({m}) FILTER (week = 'TW'))::BIGINT AS {m}_tw, "
        f"(sum({m}) FILTER (week = 'LW'))::BIGINT AS {m}_lw"
        for m in measures
    )
    pivoted_sql = f"SELECT report_date, {IDENTITY}, {location_columns}, {pivot_exprs} FROM ({base_sql}) GROUP BY ALL"
    derived_exprs = [
        *(f"{m}_tw - {m}_lw AS {m}_change" for m in measures),
        *(
            f"{m}_change / nullif(streams_change, 0) AS {m}_change_perc"
            for m in measures[1:]
        ),
        *(
            f"streams_{name}_tw / streams_tw AS {name}_perc"
            for name in ("collection", "playlist")
        ),
    ]
    return f"SELECT *, {', '.join(derived_exprs)} FROM ({ranked_chart_sql(pivoted_sql, f'report_date, {market_keys}')})"


def country_chart_sql(base_sql: str, sources: Mapping[str, str]) -> str:
    """Build the country chart SQL from ``base_sql``."""
    return chart(base_sql, sources, COUNTRY_COLUMNS, "country_code")


def region_chart_sql(
    base_sql: str, sources: Mapping[str, str], region_predicate: str
) -> str:
    """Build the region chart SQL from the ``base_sql`` rows that match ``region_predicate``."""
    regional_sql = f"SELECT * FROM ({base_sql}) WHERE {region_predicate}"
    return chart(
        regional_sql, sources, LOCATION_COLUMNS, "country_code, region_dma_code"
    )


def union_labelled_sql(label_column: str, **statements: str) -> str:
    """Build SQL that unions ``statements``, with each statement's name in ``label_column``."""
    selects = (
        f"SELECT '{name}' AS {label_column}, * FROM ({sql})"
        for name, sql in statements.items()
    )
    return " UNION ALL BY NAME ".join(selects)


def loaded_as_of_sql(as_of: str, statement: str) -> str:
    """Restrict ``statement`` to plays loaded by ``as_of`` (UTC) or with a null load time."""
    return f"""
        WITH everything AS (SELECT * FROM plays)
        SELECT * FROM (
            WITH plays AS (
                SELECT * FROM everything
                WHERE load_datetime IS NULL OR load_datetime <= TIMESTAMPTZ '{as_of}+00'
            )
            SELECT * FROM ({statement})
        )
    """


VELOCITY_BASE = base(MARKET_PLAYS, SOURCES)
VELOCITY_BASE_POSTAL = base(MARKET_POSTAL_PLAYS, POSTAL_SOURCES)

TRENDING_COUNTRIES = country_chart_sql(VELOCITY_BASE, SOURCES)
TRENDING_REGIONS = region_chart_sql(VELOCITY_BASE, SOURCES, VALID_REGION_PREDICATE)
TRENDING_COUNTRIES_POSTAL = f"""
    SELECT * REPLACE (rank_tw - rank_lw AS rank_change)
    FROM ({country_chart_sql(VELOCITY_BASE_POSTAL, POSTAL_SOURCES)})
"""
TRENDING_REGIONS_POSTAL = region_chart_sql(
    VELOCITY_BASE_POSTAL, POSTAL_SOURCES, "region_dma_code <> ''"
)

VELOCITY_DAILY = union_labelled_sql(
    "chart", countries=TRENDING_COUNTRIES, regions=TRENDING_REGIONS
)
VELOCITY_DAILY_POSTAL = union_labelled_sql(
    "chart", countries=TRENDING_COUNTRIES_POSTAL, regions=TRENDING_REGIONS_POSTAL
)
VELOCITY_BACKFILL = f"""
    SELECT {CHART_SUMMARY} FROM ({country_chart_sql(base(MARKET_PLAYS, SOURCES, days=7), SOURCES)})
"""

AUDITED_CHART_PUBLISH = f"""
    WITH staged AS ({base(MARKET_PLAYS, SOURCES, "2017-10-27", 7)}),
    countries AS ({country_chart_sql("FROM staged", SOURCES)}),
    regions AS ({region_chart_sql("FROM staged", SOURCES, VALID_REGION_PREDICATE)})
    SELECT *, CASE WHEN missing_days > 0 THEN 'input_gap'
                   WHEN least(base_rows, country_rows, region_rows) = 0 THEN 'empty_stage'
                   ELSE 'published' END AS status,
           if(status = 'published', base_rows + country_rows + region_rows, 0) AS published_rows
    FROM (
        SELECT day AS report_date,
               (SELECT 14 - count(DISTINCT partition_date) FROM plays
                WHERE day - partition_date BETWEEN 0 AND 13) AS missing_days,
               (SELECT count(*) FROM staged s WHERE s.report_date = day) AS base_rows,
               (SELECT count(*) FROM countries c WHERE c.report_date = day) AS country_rows,
               (SELECT count(*) FROM regions r WHERE r.report_date = day) AS region_rows
        FROM (SELECT DATE '2017-10-27' + range::INT AS day FROM range(7))
    )
"""
