-- Per staged batch: latest loaded_at, rows, distinct keys, keys already in the fact, pickup date range.
SELECT s.load_batch_id,
       MAX(s.loaded_at) AS loaded_at,
       CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(COUNT(DISTINCT s.trip_key) AS BIGINT) AS distinct_keys,
       CAST(COUNT(DISTINCT CASE WHEN f.trip_key IS NOT NULL THEN s.trip_key END) AS BIGINT) AS keys_in_fact,
       MIN(s.pickup_date) AS min_pickup_date,
       MAX(s.pickup_date) AS max_pickup_date
FROM trip_staging s
LEFT JOIN (SELECT DISTINCT trip_key FROM trip_fact) f ON f.trip_key = s.trip_key
GROUP BY s.load_batch_id
