WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY (status = 'LOADED') DESC, loaded_at DESC, rows_loaded DESC) = 1
              AND status = 'LOADED' AS is_current
    FROM trip_load_log
),
stored AS (SELECT regexp_extract(_source_file, '([^/]*)$', 1) AS source_file, count(*) AS n FROM trip_records GROUP BY 1)
SELECT r.source_period, r.source_file, r.ingestion_id, r.loaded_at, r.status, r.rows_loaded AS recorded_rows, r.is_current,
       CASE WHEN r.is_current THEN coalesce(s.n, 0) END AS stored_rows,
       CASE WHEN r.is_current THEN r.rows_loaded = coalesce(s.n, 0) END AS matches
FROM ranked r LEFT JOIN stored s USING (source_file)
