-- The typed monthly file and the older layout as the eight trip columns.
SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       trip_miles, tips, driver_pay
FROM trip_records
UNION ALL
SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime,
       CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
       trip_miles, CAST(NULL AS DOUBLE), driver_pay
FROM trip_archive
