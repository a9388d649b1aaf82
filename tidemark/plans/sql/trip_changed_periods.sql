SELECT _source_period AS source_period, max(_loaded_at) AS latest_loaded_at FROM trip_records
GROUP BY 1 HAVING max(_loaded_at) > TIMESTAMPTZ '2025-12-01 00:00:00+00'
