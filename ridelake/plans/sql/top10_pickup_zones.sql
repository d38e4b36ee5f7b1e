-- The ten pickup zones with the most trips, ties by smaller zone.
SELECT CAST(pu_location_id AS SMALLINT) AS pu_location_id, CAST(COUNT(*) AS BIGINT) AS trips
FROM trip_fact
GROUP BY pu_location_id
ORDER BY trips DESC, pu_location_id
LIMIT 10
