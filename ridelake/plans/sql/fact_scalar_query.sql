-- The scalar form of the default query: the fact table's row count as one integer.
SELECT CAST(COUNT(*) AS BIGINT) AS value FROM trip_fact
