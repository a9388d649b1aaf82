WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, rows_in_file DESC) AS rn
        FROM incident_load_log WHERE status = 'LOADED') x WHERE rn = 1
),
counts AS (SELECT _source_file AS source_file, count(*) AS bronze_rows FROM incident_bronze GROUP BY 1)
SELECT l.source_file, l.source_period, l.rows_in_file, coalesce(c.bronze_rows, 0) AS bronze_rows
FROM latest l LEFT JOIN counts c ON c.source_file = l.source_file
WHERE l.rows_in_file <> coalesce(c.bronze_rows, 0)
