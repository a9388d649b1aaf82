SELECT servicio_original, count(*) AS filas FROM ({_incident_classified}) c
WHERE rejection_reason IS NULL AND servicio_id = 0 GROUP BY 1
