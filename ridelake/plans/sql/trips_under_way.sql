-- Running totals over the start and end of every trip, cut at midnight, per pickup zone and for all zones.
WITH trips AS (
    SELECT pu_location_id, pickup_datetime AS a, dropoff_datetime AS b
    FROM trip_fact
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 1440 MINUTE
), parts AS (
    SELECT pu_location_id, CAST(a AS DATE) AS service_date, a AS begin_at, least(b, CAST(CAST(a AS DATE) + 1 AS TIMESTAMP)) AS end_at FROM trips
    UNION ALL
    SELECT pu_location_id, CAST(b AS DATE), CAST(CAST(b AS DATE) AS TIMESTAMP), b FROM trips WHERE CAST(b AS DATE) > CAST(a AS DATE)
), zoned AS (
    SELECT pu_location_id, false AS total, service_date, begin_at, end_at FROM parts WHERE begin_at < end_at
    UNION ALL
    SELECT NULL, true, service_date, begin_at, end_at FROM parts WHERE begin_at < end_at
), changes AS (
    SELECT pu_location_id, total, service_date, moment, sum(step) AS step
    FROM (SELECT pu_location_id, total, service_date, begin_at AS moment, 1 AS step FROM zoned
          UNION ALL SELECT pu_location_id, total, service_date, end_at, -1 FROM zoned) AS steps
    GROUP BY pu_location_id, total, service_date, moment
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY total, pu_location_id, service_date ORDER BY moment) AS level FROM changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY total, pu_location_id, service_date ORDER BY level DESC, moment) AS place FROM levels
)
SELECT pu_location_id, service_date, CAST(level AS BIGINT) AS peak_trips, moment AS peak_at FROM ranked WHERE place = 1
