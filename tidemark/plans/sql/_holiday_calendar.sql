-- The incident calendar with holiday and coverage flags (shared part).
WITH days AS (SELECT CAST(d AS DATE) AS fecha FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
names AS (SELECT fecha, string_agg(nombre_feriado, ' / ' ORDER BY nombre_feriado) AS nombre_feriado FROM public_holidays GROUP BY 1),
cov AS ({_incident_coverage})
SELECT CAST(year(d.fecha) * 10000 + month(d.fecha) * 100 + day(d.fecha) AS INTEGER) AS fecha_key, d.fecha,
       CAST(year(d.fecha) AS INTEGER) AS anio, CAST(quarter(d.fecha) AS INTEGER) AS trimestre, CAST(month(d.fecha) AS INTEGER) AS mes,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(d.fecha)] AS nombre_mes,
       CAST(date_trunc('month', d.fecha) AS DATE) AS inicio_mes, CAST(day(d.fecha) AS INTEGER) AS dia_mes,
       CAST(isodow(d.fecha) AS INTEGER) AS dia_semana,
       ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(d.fecha)] AS nombre_dia,
       CAST(weekofyear(d.fecha) AS INTEGER) AS semana_iso, isodow(d.fecha) IN (6, 7) AS es_fin_de_semana,
       n.nombre_feriado IS NOT NULL AS es_feriado, n.nombre_feriado,
       (d.fecha + INTERVAL 1 DAY) IN (SELECT fecha FROM public_holidays) AND d.fecha < DATE '2026-12-31' AS es_vispera_feriado,
       (d.fecha - INTERVAL 1 DAY) IN (SELECT fecha FROM public_holidays) AND d.fecha > DATE '2023-01-01' AS es_post_feriado,
       coalesce(c.cobertura_sospechosa, false) AS mes_cobertura_sospechosa
FROM days d LEFT JOIN names n USING (fecha)
LEFT JOIN cov c ON c.source_period = CAST(date_trunc('month', d.fecha) AS DATE)
