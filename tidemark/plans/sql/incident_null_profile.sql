SELECT round(100.0 * count(*) FILTER (WHERE fecha IS NULL) / count(*), 3) AS pct_fecha_nula,
       round(100.0 * count(*) FILTER (WHERE provincia IS NULL) / count(*), 3) AS pct_provincia_nula,
       round(100.0 * count(*) FILTER (WHERE canton IS NULL) / count(*), 3) AS pct_canton_nulo,
       round(100.0 * count(*) FILTER (WHERE cod_parroquia IS NULL) / count(*), 3) AS pct_parroquia_nula,
       round(100.0 * count(*) FILTER (WHERE servicio IS NULL) / count(*), 3) AS pct_servicio_nulo,
       round(100.0 * count(*) FILTER (WHERE subtipo IS NULL) / count(*), 3) AS pct_subtipo_nulo
FROM incident_bronze
