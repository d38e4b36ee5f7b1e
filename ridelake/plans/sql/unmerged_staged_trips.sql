-- Staged keys the fact lacks, with the values of the earliest batch that staged each key.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_key ORDER BY loaded_at, load_batch_id) AS rn
    FROM trip_staging
    WHERE trip_key IS NOT NULL
)
SELECT trip_key, hvfhs_license_num, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_miles, tips, driver_pay, trip_duration_minutes, pickup_date, pickup_hour
FROM ranked
WHERE rn = 1 AND trip_key NOT IN (SELECT trip_key FROM trip_fact)
