WITH f AS ({_incident_fact}), c AS ({_canton_attributes}),
names AS (SELECT provincia_codigo, max(provincia_nombre) AS provincia_nombre FROM c WHERE provincia_nombre IS NOT NULL GROUP BY 1)
SELECT f.source_period, substr(f.canton_codigo, 1, 2) AS provincia_codigo, n.provincia_nombre, f.servicio_id,
       CAST(sum(f.cantidad) AS BIGINT) AS eventos
FROM f LEFT JOIN names n ON n.provincia_codigo = substr(f.canton_codigo, 1, 2)
GROUP BY 1, 2, 3, 4
