-- Fact contract checks over cleaned trips; repeated keys are rows minus distinct eight-value trips.
WITH raw AS (
    SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END AS miles,
           CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips,
           CASE WHEN isnan(driver_pay) THEN NULL ELSE driver_pay END AS pay,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60.0 AS minutes
    FROM trip_records
), kept AS (
    SELECT *, round_even(miles * 100, 0) / 100 AS r_miles, round_even(tips * 100, 0) / 100 AS r_tips,
           round_even(pay * 100, 0) / 100 AS r_pay
    FROM raw
    WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND miles IS NOT NULL
      AND miles > 0 AND miles <= 200 AND minutes > 0 AND minutes <= 1440
      AND (tips IS NULL OR tips >= 0) AND (pay IS NULL OR pay >= 0)
), counted AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS "rows",
           CAST(0 AS BIGINT) AS null_required,
           CAST(COUNT(*) FILTER (WHERE length(hvfhs_license_num) > 10) AS BIGINT) AS licence_too_long,
           CAST(COUNT(*) FILTER (WHERE abs(r_miles) >= 1e6 OR COALESCE(abs(r_tips) >= 1e8, FALSE)
                                   OR COALESCE(abs(r_pay) >= 1e8, FALSE)) AS BIGINT) AS amount_out_of_range,
           CAST(COUNT(*) FILTER (WHERE PULocationID NOT BETWEEN -32768 AND 32767
                                   OR DOLocationID NOT BETWEEN -32768 AND 32767) AS BIGINT) AS zone_out_of_range,
           CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT hvfhs_license_num, pickup_datetime,
                dropoff_datetime, PULocationID, DOLocationID, miles, tips, pay FROM kept)) AS BIGINT) AS repeated_keys
    FROM kept
)
SELECT *, (null_required = 0 AND licence_too_long = 0 AND amount_out_of_range = 0 AND zone_out_of_range = 0)
    AS passes
FROM counted
