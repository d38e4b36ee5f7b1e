-- The first 15 raw rows of the trip file as stored.
SELECT * FROM trip_records LIMIT 15
