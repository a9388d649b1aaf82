WITH names AS (
    SELECT DISTINCT canton_codigo, canton_nombre FROM ({_incident_classified}) c
    WHERE rejection_reason IS NULL AND canton_nombre IS NOT NULL
)
SELECT canton_codigo, count(*) AS variantes, string_agg(canton_nombre, ' | ' ORDER BY canton_nombre) AS nombres
FROM names GROUP BY 1 HAVING count(*) > 1
