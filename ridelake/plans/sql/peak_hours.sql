-- Pickup hours by trip volume, busiest first.
SELECT CAST(pickup_hour AS SMALLINT) AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips
FROM trip_fact
GROUP BY pickup_hour
ORDER BY trips DESC, pickup_hour
