SELECT * EXCLUDE (_source_file, _source_period, _loaded_at, _ingestion_id),
       regexp_extract(_source_file, '([^/]*)$', 1) AS _source_file, _source_period, _loaded_at, _ingestion_id
FROM trip_records
