WITH c AS ({_incident_classified}),
f AS ({_incident_fact}),
cantons AS (SELECT count(*) AS n FROM ({_canton_attributes}) x),
span AS (SELECT CASE WHEN max(fecha) IS NULL THEN 0 ELSE date_diff('day', min(fecha), max(fecha)) + 1 END AS days FROM f)
SELECT (SELECT count(*) FROM incident_bronze) AS bronze_rows,
       (SELECT count(*) FROM c WHERE rejection_reason IS NULL) AS silver_rows,
       (SELECT count(*) FROM c WHERE rejection_reason IS NOT NULL) AS rejected_rows,
       (SELECT count(*) FROM f) AS fact_rows,
       (SELECT n FROM cantons) * (SELECT days FROM span) AS panel_rows
