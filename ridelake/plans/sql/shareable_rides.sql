-- Trips of one route whose pickups follow each other within ten minutes form runs; every odd trip of a run takes the next.
WITH gaps AS (
    SELECT *, CASE WHEN pickup_datetime - lag(pickup_datetime) OVER route <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS breaks
    FROM trip_fact
    WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
    WINDOW route AS (PARTITION BY hvfhs_license_num, pu_location_id, do_location_id ORDER BY pickup_datetime, trip_key)
), runs AS (
    SELECT *, sum(breaks) OVER (PARTITION BY hvfhs_license_num, pu_location_id, do_location_id ORDER BY pickup_datetime, trip_key) AS run
    FROM gaps
), placed AS (
    SELECT *, row_number() OVER mates AS place, lead(trip_key) OVER mates AS mate, lead(pickup_datetime) OVER mates AS mate_pickup
    FROM runs
    WINDOW mates AS (PARTITION BY hvfhs_license_num, pu_location_id, do_location_id, run ORDER BY pickup_datetime, trip_key)
)
SELECT trip_key AS first_trip_key, mate AS second_trip_key, hvfhs_license_num, pu_location_id, do_location_id,
       (epoch_us(mate_pickup) - epoch_us(pickup_datetime)) / 1000000.0::DOUBLE / 60 AS gap_minutes
FROM placed
WHERE place % 2 = 1 AND mate IS NOT NULL
