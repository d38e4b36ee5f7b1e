-- Raw rows rejected by each cleaning rule, by the first rule they fail.
WITH raw AS (
    SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END AS miles,
           CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips,
           CASE WHEN isnan(driver_pay) THEN NULL ELSE driver_pay END AS pay,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 / 60.0 AS minutes
    FROM trip_records
), ruled AS (
    SELECT CASE
        WHEN hvfhs_license_num IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
             OR PULocationID IS NULL OR DOLocationID IS NULL OR miles IS NULL THEN 'required'
        WHEN NOT (miles > 0 AND miles <= 200) THEN 'distance'
        WHEN NOT (minutes > 0 AND minutes <= 1440) THEN 'duration'
        WHEN tips < 0 THEN 'tips'
        WHEN pay < 0 THEN 'pay'
    END AS rule
    FROM raw
), rules AS (
    SELECT * FROM (VALUES (1, 'required'), (2, 'distance'), (3, 'duration'), (4, 'tips'), (5, 'pay')) t(pos, rule)
)
SELECT rules.rule, CAST(COUNT(ruled.rule) AS BIGINT) AS rejected
FROM rules LEFT JOIN ruled ON ruled.rule = rules.rule
GROUP BY rules.pos, rules.rule
ORDER BY rules.pos
