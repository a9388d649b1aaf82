WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY (status = 'LOADED') DESC, loaded_at DESC, rows_in_file DESC) = 1
              AND status = 'LOADED' AS is_current
    FROM incident_load_log
),
stored AS (SELECT _source_file AS source_file, count(*) AS n FROM incident_bronze GROUP BY 1)
SELECT r.source_period, r.source_file, r.ingestion_id, r.loaded_at, r.status, r.rows_in_file AS recorded_rows, r.is_current,
       CASE WHEN r.is_current THEN coalesce(s.n, 0) END AS stored_rows,
       CASE WHEN r.is_current THEN r.rows_in_file = coalesce(s.n, 0) END AS matches
FROM ranked r LEFT JOIN stored s USING (source_file)
