SELECT count(*) AS total_rows, count(DISTINCT regexp_extract(_source_file, '([^/]*)$', 1)) AS distinct_files FROM trip_records
