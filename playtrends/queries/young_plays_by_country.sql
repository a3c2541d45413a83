-- Plays and tracks per country among one day's plays of tracks up to a given age (Spark SQL).
WITH first_dates AS (
    SELECT isrc, min(stream_date) AS first_stream_date
    FROM IDENTIFIER(:track_history)
    GROUP BY isrc
),
counts AS (
    SELECT isrc, stream_date, user_country_code, count(*) AS streams
    FROM IDENTIFIER(:plays)
    WHERE partition_date = :day
    GROUP BY isrc, stream_date, user_country_code
)
SELECT :day AS run_day, user_country_code, sum(streams) AS streams, count(DISTINCT isrc) AS tracks
FROM counts JOIN first_dates USING (isrc)
WHERE datediff(stream_date, first_stream_date) <= :max_age
GROUP BY user_country_code
