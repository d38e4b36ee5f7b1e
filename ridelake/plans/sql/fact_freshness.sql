SELECT MAX(ingested_at) AS latest_ingested_at FROM trip_fact
