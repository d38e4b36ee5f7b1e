-- Clean the raw file, keep one row per distinct eight-value trip, and rank the 15 busiest pickup zones.
WITH raw AS (
    SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END AS miles,
           CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips,
           CASE WHEN isnan(driver_pay) THEN NULL ELSE driver_pay END AS pay,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60.0 AS minutes
    FROM trip_records
), kept AS (
    SELECT DISTINCT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           miles, tips, pay
    FROM raw
    WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND miles IS NOT NULL
      AND miles > 0 AND miles <= 200 AND minutes > 0 AND minutes <= 1440
      AND (tips IS NULL OR tips >= 0) AND (pay IS NULL OR pay >= 0)
), rounded AS (
    SELECT PULocationID, CAST(round_even(pay * 100, 0) / 100 AS DECIMAL(10, 2)) AS driver_pay FROM kept
)
SELECT CAST(PULocationID AS SMALLINT) AS pu_location_id,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(COALESCE(driver_pay, 0)) AS DECIMAL(20, 2)) AS total_driver_pay,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay
FROM rounded
GROUP BY PULocationID
ORDER BY trips DESC, pu_location_id
LIMIT 15
