-- The 20 fact rows with the smallest trip key.
SELECT trip_key, hvfhs_license_num, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_miles, tips, driver_pay, trip_duration_minutes, pickup_date, pickup_hour, ingested_at
FROM trip_fact
ORDER BY trip_key
LIMIT 20
