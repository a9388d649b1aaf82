WITH silver AS ({_incident_silver}),
names AS (
    SELECT parroquia_codigo, parroquia_nombre FROM (
        SELECT parroquia_codigo, parroquia_nombre, row_number() OVER (
            PARTITION BY parroquia_codigo ORDER BY count(*) DESC, parroquia_nombre ASC NULLS LAST) AS rn
        FROM silver GROUP BY parroquia_codigo, parroquia_nombre) x WHERE rn = 1
),
cantons AS ({_canton_attributes})
SELECT n.parroquia_codigo, n.parroquia_nombre, substr(n.parroquia_codigo, 1, 4) AS canton_codigo, c.canton_nombre,
       substr(n.parroquia_codigo, 1, 2) AS provincia_codigo, c.provincia_nombre,
       contains(n.parroquia_nombre, 'CABECERA CANTONAL') AS es_cabecera_cantonal
FROM names n LEFT JOIN cantons c ON c.canton_codigo = substr(n.parroquia_codigo, 1, 4)
