-- Distinct non-null licence codes, ascending by code point.
SELECT DISTINCT hvfhs_license_num
FROM trip_fact
WHERE hvfhs_license_num IS NOT NULL
ORDER BY hvfhs_license_num
