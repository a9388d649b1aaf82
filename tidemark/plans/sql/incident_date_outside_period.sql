SELECT emergencia_key, fecha, source_period FROM ({_incident_fact}) f
WHERE CAST(date_trunc('month', fecha) AS DATE) <> source_period
