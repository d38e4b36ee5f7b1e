-- Per pickup hour: trips and mean distance, duration, pay and tip.
SELECT CAST(pickup_hour AS SMALLINT) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(trip_miles) AS DOUBLE) / NULLIF(COUNT(trip_miles), 0) AS avg_trip_miles,
       CAST(SUM(trip_duration_minutes) AS DOUBLE) / NULLIF(COUNT(trip_duration_minutes), 0) AS avg_duration_min,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay,
       CAST(SUM(tips) AS DOUBLE) / NULLIF(COUNT(tips), 0) AS avg_tip
FROM trip_fact
GROUP BY pickup_hour
ORDER BY pickup_hour
