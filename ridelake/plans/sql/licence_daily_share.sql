-- Per pickup date and licence: trips and their share of the day's trips, in percent.
WITH per_licence AS (
    SELECT pickup_date, hvfhs_license_num, CAST(COUNT(*) AS BIGINT) AS trips
    FROM trip_fact
    GROUP BY pickup_date, hvfhs_license_num
)
SELECT pickup_date, hvfhs_license_num, trips,
       CAST(trips AS DOUBLE) / CAST(SUM(trips) OVER (PARTITION BY pickup_date) AS DOUBLE) * 100.0 AS share_pct
FROM per_licence
ORDER BY pickup_date, hvfhs_license_num
