-- The plays filed under one day, by track and by the day on which they happened.
SELECT isrc, stream_date, count(*) AS streams
FROM IDENTIFIER(:plays)
WHERE partition_date = :day
GROUP BY isrc, stream_date
