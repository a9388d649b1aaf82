WITH p AS ({_canton_daily_panel}), f AS ({_incident_fact}),
v AS (
    SELECT (SELECT count(*) FROM ({_canton_attributes}) x) * (SELECT date_diff('day', min(fecha), max(fecha)) + 1 FROM f) AS expected_rows,
           (SELECT count(*) FROM p) AS rows, (SELECT count(*) FROM (SELECT DISTINCT canton_codigo, fecha_key FROM p) k) AS keys,
           (SELECT sum(cantidad) FROM f) AS fact_volume, (SELECT sum(n_emergencias) FROM p) AS volume,
           (SELECT count(*) FROM p WHERE canton_codigo IS NULL OR fecha_key IS NULL) AS null_keys
)
SELECT 'filas = cantones x dias' AS check_name, CAST(expected_rows AS BIGINT) AS esperado, CAST(rows AS BIGINT) AS obtenido, expected_rows = rows AS ok FROM v
UNION ALL SELECT 'llave canton-dia unica', rows, keys, rows = keys FROM v
UNION ALL SELECT 'suma n_emergencias = filas de fct_emergencias', CAST(fact_volume AS BIGINT), CAST(volume AS BIGINT), fact_volume = volume FROM v
UNION ALL SELECT 'llaves sin nulos', 0, null_keys, null_keys = 0 FROM v
