-- The 20 busiest directed zone pairs with mean distance, duration and pay.
SELECT CAST(pu_location_id AS SMALLINT) AS pu_location_id,
       CAST(do_location_id AS SMALLINT) AS do_location_id,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(trip_miles) AS DOUBLE) / NULLIF(COUNT(trip_miles), 0) AS avg_trip_miles,
       CAST(SUM(trip_duration_minutes) AS DOUBLE) / NULLIF(COUNT(trip_duration_minutes), 0) AS avg_duration_min,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay
FROM trip_fact
GROUP BY pu_location_id, do_location_id
ORDER BY trips DESC, pu_location_id, do_location_id
LIMIT 20
