-- The ten pickup zones with the greatest total driver pay, ties by smaller zone.
SELECT CAST(pu_location_id AS SMALLINT) AS pu_location_id,
       CAST(SUM(COALESCE(driver_pay, 0)) AS DECIMAL(20, 2)) AS total_driver_pay,
       CAST(COUNT(*) AS BIGINT) AS trips
FROM trip_fact
GROUP BY pu_location_id
ORDER BY total_driver_pay DESC, pu_location_id
LIMIT 10
