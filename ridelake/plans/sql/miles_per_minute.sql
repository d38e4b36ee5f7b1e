-- Mean miles per minute per pickup hour over rows with non-zero duration, accumulated in units of 10^-9.
SELECT CAST(pickup_hour AS SMALLINT) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CAST(FLOOR(r * 1e9 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / NULLIF(COUNT(r) * 1e9, 0)
           AS avg_miles_per_minute
FROM (
    SELECT pickup_hour,
           CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_duration_minutes AS DOUBLE), 0) AS r
    FROM trip_fact
)
GROUP BY pickup_hour
ORDER BY pickup_hour
