-- Daily metrics over the cleaned raw trips, each distinct eight-value trip counted once.
WITH raw AS (
    SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END AS miles,
           CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips,
           CASE WHEN isnan(driver_pay) THEN NULL ELSE driver_pay END AS pay,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60.0 AS minutes
    FROM trip_records
), kept AS (
    SELECT DISTINCT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           miles, tips, pay, minutes
    FROM raw
    WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND miles IS NOT NULL
      AND miles > 0 AND miles <= 200 AND minutes > 0 AND minutes <= 1440
      AND (tips IS NULL OR tips >= 0) AND (pay IS NULL OR pay >= 0)
), rounded AS (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
           CAST(round_even(minutes * 100, 0) / 100 AS DECIMAL(10, 2)) AS trip_duration_minutes,
           CAST(round_even(pay * 100, 0) / 100 AS DECIMAL(10, 2)) AS driver_pay,
           CAST(round_even(tips * 100, 0) / 100 AS DECIMAL(10, 2)) AS tips
    FROM kept
)
SELECT pickup_date,
       CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(trip_duration_minutes) AS DOUBLE) / NULLIF(COUNT(trip_duration_minutes), 0) AS avg_duration_min,
       CAST(SUM(driver_pay) AS DOUBLE) / NULLIF(COUNT(driver_pay), 0) AS avg_driver_pay,
       CAST(SUM(tips) AS DOUBLE) / NULLIF(COUNT(tips), 0) AS avg_tip
FROM rounded
GROUP BY pickup_date
ORDER BY pickup_date
