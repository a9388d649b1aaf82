SELECT regexp_extract(_source_file, '([^/]*)$', 1) AS source_file, count(DISTINCT _ingestion_id) AS ingestion_count
FROM trip_records GROUP BY 1 HAVING count(DISTINCT _ingestion_id) > 1
