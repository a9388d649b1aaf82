WITH silver AS (SELECT * FROM ({_incident_classified}) c WHERE rejection_reason IS NULL),
counts AS (SELECT canton_codigo, servicio_id, subtipo, count(*) AS eventos FROM silver GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY canton_codigo ORDER BY eventos DESC, subtipo, servicio_id) AS INTEGER) AS rank
    FROM counts
)
SELECT canton_codigo, rank, servicio_id, subtipo, eventos FROM ranked WHERE rank <= 3
