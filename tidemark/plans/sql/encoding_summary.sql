SELECT _source_encoding AS source_encoding, count(DISTINCT _source_period) AS meses FROM incident_bronze GROUP BY 1
