-- Per pickup date: trips and mean duration, pay and tip.
SELECT pickup_date,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(trip_duration_minutes) AS DOUBLE) / NULLIF(COUNT(trip_duration_minutes), 0) AS avg_duration_min,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay,
       CAST(SUM(tips) AS DOUBLE) / NULLIF(COUNT(tips), 0) AS avg_tip
FROM trip_fact
GROUP BY pickup_date
ORDER BY pickup_date
