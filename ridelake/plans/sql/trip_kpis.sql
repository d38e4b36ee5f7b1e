-- Headline KPIs over all trips; pay per mile is a mean of ratios accumulated in units of 10^-9.
SELECT CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(trip_miles) AS DOUBLE) / NULLIF(COUNT(trip_miles), 0) AS avg_trip_miles,
       CAST(SUM(trip_duration_minutes) AS DOUBLE) / NULLIF(COUNT(trip_duration_minutes), 0) AS avg_duration_min,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay,
       CAST(SUM(tips) AS DOUBLE) / NULLIF(COUNT(tips), 0) AS avg_tip,
       CAST(SUM(COALESCE(driver_pay, 0)) AS DECIMAL(20, 2)) AS total_driver_pay,
       CAST(SUM(COALESCE(tips, 0)) AS DECIMAL(20, 2)) AS total_tips,
       CAST(SUM(CASE WHEN COALESCE(tips, 0) > 0 THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(COUNT(*), 0) AS tip_rate,
       CAST(SUM(CAST(FLOOR(r * 1e9 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / NULLIF(COUNT(r) * 1e9, 0)
           AS avg_pay_per_mile
FROM (
    SELECT *, CAST(driver_pay AS DOUBLE) / NULLIF(CAST(trip_miles AS DOUBLE), 0) AS r
    FROM trip_fact
)
