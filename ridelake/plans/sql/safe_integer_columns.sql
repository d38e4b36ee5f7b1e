-- For each integer column of the 25 latest trips: the greatest magnitude and whether it exceeds 2^53 - 1.
WITH latest AS (
    SELECT * FROM trip_fact ORDER BY pickup_datetime DESC, trip_key LIMIT 25
), m AS (
    SELECT 1 AS pos, 'trip_key' AS column_name,
           GREATEST(ABS(CAST(MIN(trip_key) AS DECIMAL(20, 0))), ABS(CAST(MAX(trip_key) AS DECIMAL(20, 0)))) AS max_abs
    FROM latest
    UNION ALL
    SELECT 2, 'pu_location_id',
           GREATEST(ABS(CAST(MIN(pu_location_id) AS DECIMAL(20, 0))), ABS(CAST(MAX(pu_location_id) AS DECIMAL(20, 0))))
    FROM latest
    UNION ALL
    SELECT 3, 'do_location_id',
           GREATEST(ABS(CAST(MIN(do_location_id) AS DECIMAL(20, 0))), ABS(CAST(MAX(do_location_id) AS DECIMAL(20, 0))))
    FROM latest
    UNION ALL
    SELECT 4, 'pickup_hour',
           GREATEST(ABS(CAST(MIN(pickup_hour) AS DECIMAL(20, 0))), ABS(CAST(MAX(pickup_hour) AS DECIMAL(20, 0))))
    FROM latest
)
SELECT column_name, CAST(max_abs AS DECIMAL(20, 0)) AS max_abs,
       COALESCE(max_abs > 9007199254740991, FALSE) AS as_text
FROM m
ORDER BY pos
