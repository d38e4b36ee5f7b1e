-- Trips, mean driver pay and mean tip per pickup zone and pickup hour.
SELECT CAST(pu_location_id AS SMALLINT) AS pu_location_id,
       CAST(pickup_hour AS SMALLINT) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay,
       CAST(SUM(tips) AS DOUBLE) / NULLIF(COUNT(tips), 0) AS avg_tip
FROM trip_fact
GROUP BY pu_location_id, pickup_hour
ORDER BY pu_location_id, pickup_hour
