-- Mean driver pay and mean tip per pickup hour.
SELECT CAST(pickup_hour AS SMALLINT) AS pickup_hour,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay,
       CAST(SUM(tips) AS DOUBLE) / NULLIF(COUNT(tips), 0) AS avg_tip
FROM trip_fact
GROUP BY pickup_hour
ORDER BY pickup_hour
