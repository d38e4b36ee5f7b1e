-- The 15 busiest pickup zones, re-ranked by total driver pay.
SELECT * FROM (
    SELECT CAST(pu_location_id AS SMALLINT) AS pu_location_id,
           CAST(COUNT(*) AS BIGINT) AS trips,
           CAST(SUM(COALESCE(driver_pay, 0)) AS DECIMAL(20, 2)) AS total_driver_pay,
           CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay
    FROM trip_fact
    GROUP BY pu_location_id
    ORDER BY trips DESC, pu_location_id
    LIMIT 15
)
ORDER BY total_driver_pay DESC, pu_location_id
