WITH f AS ({_incident_fact}),
days AS (SELECT CAST(d AS DATE) AS fecha FROM range((SELECT min(fecha) FROM f), (SELECT max(fecha) FROM f) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
flagged AS (SELECT fecha, fecha IN (SELECT fecha FROM public_holidays) AS hol FROM days),
counts AS (SELECT count(*) FILTER (WHERE hol) AS dh, count(*) FILTER (WHERE NOT hol) AS dn FROM flagged),
per AS (
    SELECT f.servicio_id, count(*) FILTER (WHERE g.hol) AS nh, count(*) FILTER (WHERE NOT g.hol) AS nn
    FROM f JOIN flagged g USING (fecha) GROUP BY 1
)
SELECT s.servicio_id, c.dh AS dias_feriado,
       CASE WHEN c.dh > 0 THEN coalesce(p.nh, 0) / c.dh END AS mean_feriado,
       CASE WHEN c.dn > 0 THEN coalesce(p.nn, 0) / c.dn END AS mean_normal,
       CASE WHEN c.dn > 0 AND coalesce(p.nn, 0) > 0 AND c.dh > 0 THEN (coalesce(p.nh, 0) / c.dh) / (coalesce(p.nn, 0) / c.dn) END AS ratio
FROM emergency_services s CROSS JOIN counts c LEFT JOIN per p ON p.servicio_id = s.servicio_id
