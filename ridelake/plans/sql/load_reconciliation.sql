-- Raw source rows against fact rows.
SELECT s.n AS source_rows, f.n AS fact_rows,
       GREATEST(s.n - f.n, 0) AS rows_filtered_out,
       COALESCE(CAST(f.n AS DOUBLE) / NULLIF(CAST(s.n AS DOUBLE), 0) * 100.0, 0.0) AS load_yield_pct
FROM (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM trip_records) s,
     (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM trip_fact) f
