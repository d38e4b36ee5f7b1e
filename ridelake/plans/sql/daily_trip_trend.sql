-- Trips per pickup date.
SELECT pickup_date, CAST(COUNT(*) AS BIGINT) AS trips
FROM trip_fact
GROUP BY pickup_date
ORDER BY pickup_date
