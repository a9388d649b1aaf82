WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo, _source_period FROM incident_bronze) x)
SELECT count(*) AS filas, count(*) - (SELECT n FROM d) AS filas_repetidas,
       round(100.0 * (count(*) - (SELECT n FROM d)) / count(*), 1) AS pct_repetidas
FROM incident_bronze
