WITH c AS (SELECT * FROM ({_incident_classified}) x),
periods AS (SELECT DISTINCT _source_period AS source_period FROM incident_bronze UNION SELECT DISTINCT source_period FROM c),
b AS (SELECT _source_period AS source_period, count(*) AS n FROM incident_bronze GROUP BY 1),
s AS (SELECT source_period, count(*) AS n FROM c WHERE rejection_reason IS NULL GROUP BY 1),
r AS (SELECT source_period, count(*) AS n FROM c WHERE rejection_reason IS NOT NULL GROUP BY 1)
SELECT p.source_period, coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS silver_rows, coalesce(r.n, 0) AS rejected_rows
FROM periods p LEFT JOIN b USING (source_period) LEFT JOIN s USING (source_period) LEFT JOIN r USING (source_period)
WHERE coalesce(b.n, 0) <> coalesce(s.n, 0) + coalesce(r.n, 0)
