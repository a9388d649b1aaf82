WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, rows_loaded DESC) AS rn
                   FROM trip_load_log WHERE status = 'LOADED') x WHERE rn = 1
),
raw AS (SELECT regexp_extract(_source_file, '([^/]*)$', 1) AS source_file, count(*) AS raw_rows FROM trip_records GROUP BY 1)
SELECT l.source_file, l.rows_loaded, coalesce(r.raw_rows, 0) AS raw_rows
FROM latest l LEFT JOIN raw r ON r.source_file = l.source_file WHERE l.rows_loaded <> coalesce(r.raw_rows, 0)
