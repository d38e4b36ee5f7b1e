-- Links between trips that differ slightly, followed until no smaller trip key can be reached.
WITH RECURSIVE links AS (
    SELECT a.trip_key AS a, b.trip_key AS b
    FROM trip_fact AS a
    JOIN trip_fact AS b USING (hvfhs_license_num, pu_location_id, do_location_id)
    WHERE a.trip_key <> b.trip_key
      AND b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 60 SECOND AND a.pickup_datetime + INTERVAL 60 SECOND
      AND b.dropoff_datetime BETWEEN a.dropoff_datetime - INTERVAL 60 SECOND AND a.dropoff_datetime + INTERVAL 60 SECOND
      AND abs(a.trip_miles - b.trip_miles) <= 0.01
), reached AS (
    SELECT a AS trip_key, a AS other FROM links
    UNION
    SELECT reached.trip_key, links.b FROM reached JOIN links ON reached.other = links.a
), grouped AS (
    SELECT trip_key, min(other) AS group_key FROM reached GROUP BY trip_key
)
SELECT trip_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_trips FROM grouped
