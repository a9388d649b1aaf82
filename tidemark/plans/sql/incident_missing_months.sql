WITH f AS ({_incident_fact}),
months AS (SELECT CAST(m AS DATE) AS missing_period
           FROM range((SELECT min(source_period) FROM f), (SELECT max(source_period) FROM f) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m))
SELECT missing_period FROM months WHERE missing_period NOT IN (SELECT source_period FROM f)
