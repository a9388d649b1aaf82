-- Monthly coverage over silver incidents (shared part).
WITH silver AS (SELECT * FROM ({_incident_classified}) c WHERE rejection_reason IS NULL),
grid AS (
    SELECT m.source_period, s.servicio_id, s.servicio_nombre, coalesce(n.n, 0) AS n
    FROM (SELECT DISTINCT source_period FROM silver) m CROSS JOIN emergency_services s
    LEFT JOIN (SELECT source_period, servicio_id, count(*) AS n FROM silver GROUP BY 1, 2) n
        ON n.source_period = m.source_period AND n.servicio_id = s.servicio_id
),
med AS (SELECT *, median(n) OVER (PARTITION BY servicio_id) AS service_median FROM grid),
totals AS (SELECT source_period, sum(n) AS total FROM grid GROUP BY 1),
mt AS (SELECT median(total) AS median_total FROM totals),
major AS (
    SELECT source_period, min(n / service_median) AS ratio_min,
           string_agg(CASE WHEN n / service_median < 0.3 THEN servicio_nombre END, ', ' ORDER BY servicio_nombre) AS low
    FROM med WHERE service_median >= 1000 GROUP BY 1
)
SELECT t.source_period, CAST(t.total AS BIGINT) AS total_emergencias,
       round(t.total / mt.median_total, 3) AS ratio_total, round(j.ratio_min, 3) AS ratio_min_servicio,
       nullif(j.low, '') AS servicios_bajo_umbral,
       coalesce(t.total / mt.median_total < 0.8 OR j.ratio_min < 0.3, false) AS cobertura_sospechosa
FROM totals t CROSS JOIN mt LEFT JOIN major j ON j.source_period = t.source_period
