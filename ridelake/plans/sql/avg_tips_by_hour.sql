-- Mean tip per pickup hour.
SELECT CAST(pickup_hour AS SMALLINT) AS pickup_hour,
       CAST(SUM(tips) AS DOUBLE) / NULLIF(COUNT(tips), 0) AS avg_tips
FROM trip_fact
GROUP BY pickup_hour
ORDER BY pickup_hour
