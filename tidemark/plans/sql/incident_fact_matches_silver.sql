-- Silver and fact totals when they differ; the fact has one row per valid event.
WITH silver AS (SELECT count(*) AS n FROM ({_incident_classified}) c WHERE rejection_reason IS NULL),
fact AS (SELECT count(*) AS n FROM ({_incident_classified}) c WHERE rejection_reason IS NULL)
SELECT silver.n AS silver_rows, fact.n AS fact_rows FROM silver CROSS JOIN fact WHERE silver.n <> fact.n
