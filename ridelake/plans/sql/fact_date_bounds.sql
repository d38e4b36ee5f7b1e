SELECT MIN(pickup_date) AS min_date, MAX(pickup_date) AS max_date FROM trip_fact
