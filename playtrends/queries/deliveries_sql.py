"""SQL equivalents of the delivery queries."""

from __future__ import annotations

FOLDER = """
    if(len(string_split(object_name, '/')) > 2,
       split_part(object_name, '/', 1) || '/' || split_part(object_name, '/', 2) || '/', NULL)
"""

OBJECTS_UPDATED_AFTER = """
    SELECT * FROM bucket_objects
    WHERE starts_with(object_name, 'deliveries/')
      AND updated_at > TIMESTAMPTZ '2017-12-15 16:00:00+00'
"""

DELIVERY_COMPLETENESS = f"""
    SELECT {FOLDER} AS folder, count(*) AS objects,
           count(*) FILTER (size_bytes = 0) AS empty_objects,
           sum(size_bytes)::BIGINT AS total_bytes, max(updated_at) AS last_updated,
           count(*) > 20 AS ready
    FROM bucket_objects WHERE folder IS NOT NULL GROUP BY ALL
"""

DELIVERY_SHARD_GAPS = """
    WITH shards AS (
        SELECT object_name[:-16] AS file_stem, size_bytes,
               try_cast(object_name[-14:-10] AS BIGINT) AS number,
               try_cast(object_name[-5:] AS BIGINT) AS declared_shards
        FROM bucket_objects WHERE regexp_matches(object_name, '-[0-9]{5}-of-[0-9]{5}$')
    ),
    files AS (
        SELECT file_stem, declared_shards, list(number) AS found,
               count(*) FILTER (size_bytes = 0) AS empty_shards
        FROM shards WHERE number < declared_shards GROUP BY ALL
    )
    SELECT file_stem, declared_shards, len(found) AS present_shards, empty_shards,
           len(missing) AS missing_shards, missing[1] AS first_missing, missing = [] AS complete
    FROM (SELECT *, [n FOR n IN range(declared_shards) IF n NOT IN found] AS missing FROM files)
"""

HISTORY_DELIVERY_LOAD = f"""
    WITH fields AS (
        SELECT *, {FOLDER} AS folder, string_split(line_text, ',') AS parts, parts[1] AS track,
               try_strptime(parts[2], '%Y-%m-%d')::DATE AS day
        FROM history_lines
    ),
    judged AS (
        SELECT *, CASE
            WHEN NOT EXISTS (
                SELECT 1 FROM ({DELIVERY_COMPLETENESS}) d WHERE d.folder = fields.folder AND ready
            ) THEN 'waiting'
            WHEN line_text IN ('', 'isrc,stream_date') THEN 'skipped'
            WHEN len(parts) <> 2 OR track = '' OR day IS NULL OR day < DATE '0001-01-01'
                OR NOT regexp_full_match(parts[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN 'rejected'
            WHEN EXISTS (SELECT 1 FROM track_history WHERE isrc = track AND stream_date = day)
                THEN 'known'
            ELSE 'new'
        END AS status FROM fields
    )
    SELECT object_name, line_number, status,
           if(status IN ('known', 'new'), track, NULL) AS isrc,
           if(status IN ('known', 'new'), day, NULL) AS stream_date
    FROM judged
"""

PLAY_VALIDATION = """
    SELECT partition_date, CASE
        WHEN NOT regexp_full_match(coalesce(isrc, ''), '[A-Z0-9]{12}') THEN 'bad_isrc'
        WHEN stream_date IS NULL OR stream_date < DATE '2013-09-01' OR stream_date > partition_date
            THEN 'bad_date'
        WHEN NOT regexp_full_match(coalesce(user_country_code, ''), '[A-Z]{2}') THEN 'bad_country'
        WHEN load_datetime IS NULL THEN 'no_load_time'
        ELSE 'ok'
    END AS status, count(*) AS row_count
    FROM plays GROUP BY ALL
"""
