-- The effective default filter: the fact's date bounds, hours 0 to 23 and every licence, ascending.
SELECT MIN(pickup_date) AS start_date, MAX(pickup_date) AS end_date,
       CAST(0 AS INTEGER) AS hour_lo, CAST(23 AS INTEGER) AS hour_hi,
       (SELECT COALESCE(list(hvfhs_license_num ORDER BY hvfhs_license_num), []::VARCHAR[])
        FROM (SELECT DISTINCT hvfhs_license_num FROM trip_fact WHERE hvfhs_license_num IS NOT NULL)) AS licences
FROM trip_fact
