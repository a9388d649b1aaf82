SELECT rejection_reason, count(*) AS filas,
       round(100.0 * count(*) / (SELECT count(*) FROM incident_bronze), 3) AS pct_bronze
FROM ({_incident_classified}) c WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason
