-- Dense canton x day panel with volumes per service, calendar, population and features (shared part).
WITH f AS ({_incident_fact}), c AS ({_canton_attributes}), cal AS ({_holiday_calendar}),
days AS (SELECT CAST(d AS DATE) AS fecha FROM range((SELECT min(fecha) FROM f), (SELECT max(fecha) FROM f) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
counts AS (
    SELECT canton_codigo, fecha,
           count(*) FILTER (WHERE servicio_id = 0) AS n0, count(*) FILTER (WHERE servicio_id = 1) AS n1,
           count(*) FILTER (WHERE servicio_id = 2) AS n2, count(*) FILTER (WHERE servicio_id = 3) AS n3,
           count(*) FILTER (WHERE servicio_id = 4) AS n4, count(*) FILTER (WHERE servicio_id = 5) AS n5,
           count(*) FILTER (WHERE servicio_id = 6) AS n6, count(*) FILTER (WHERE servicio_id = 7) AS n7
    FROM f GROUP BY 1, 2
),
dense AS (
    SELECT g.canton_codigo, g.fecha,
           coalesce(k.n0, 0) AS n_sin_clasificar, coalesce(k.n1, 0) AS n_orden_publico, coalesce(k.n2, 0) AS n_movilidad_vias,
           coalesce(k.n3, 0) AS n_atencion_sanitaria, coalesce(k.n4, 0) AS n_incendios_rescate, coalesce(k.n5, 0) AS n_apoyo_militar,
           coalesce(k.n6, 0) AS n_riesgos_montana, coalesce(k.n7, 0) AS n_servicios_urbanos,
           coalesce(k.n0 + k.n1 + k.n2 + k.n3 + k.n4 + k.n5 + k.n6 + k.n7, 0) AS n_emergencias
    FROM (SELECT c.canton_codigo, d.fecha FROM c CROSS JOIN days d) g LEFT JOIN counts k USING (canton_codigo, fecha)
),
joined AS (
    SELECT d.*, c.canton_nombre, c.provincia_codigo, c.provincia_nombre, c.es_zona_no_delimitada,
           cal.anio, cal.mes, cal.dia_semana, cal.nombre_dia, cal.semana_iso, cal.es_fin_de_semana, cal.es_feriado,
           cal.nombre_feriado, cal.es_vispera_feriado, cal.es_post_feriado, cal.mes_cobertura_sospechosa,
           CAST(CASE year(d.fecha) WHEN 2022 THEN c.poblacion_2022 WHEN 2023 THEN c.poblacion_2023 WHEN 2024 THEN c.poblacion_2024
                WHEN 2025 THEN c.poblacion_2025 WHEN 2026 THEN c.poblacion_2026 END AS INTEGER) AS poblacion
    FROM dense d JOIN c USING (canton_codigo) LEFT JOIN cal USING (fecha)
)
SELECT canton_codigo, fecha, CAST(year(fecha) * 10000 + month(fecha) * 100 + day(fecha) AS INTEGER) AS fecha_key,
       canton_nombre, provincia_codigo, provincia_nombre,
       n_sin_clasificar, n_orden_publico, n_movilidad_vias, n_atencion_sanitaria, n_incendios_rescate, n_apoyo_militar,
       n_riesgos_montana, n_servicios_urbanos, n_emergencias,
       anio, mes, dia_semana, nombre_dia, semana_iso, es_fin_de_semana, es_feriado, nombre_feriado, es_vispera_feriado,
       es_post_feriado, mes_cobertura_sospechosa, es_zona_no_delimitada, poblacion,
       CASE WHEN poblacion > 0 THEN round(n_emergencias * 100000.0 / poblacion, 3) END AS tasa_100k,
       lag(n_emergencias, 1) OVER w AS n_lag_1, lag(n_emergencias, 7) OVER w AS n_lag_7,
       lag(n_emergencias, 14) OVER w AS n_lag_14, lag(n_emergencias, 28) OVER w AS n_lag_28,
       CASE WHEN count(n_emergencias) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
            THEN round(avg(n_emergencias) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 3) END AS n_media_7d,
       CASE WHEN count(n_emergencias) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
            THEN round(avg(n_emergencias) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 3) END AS n_media_28d,
       lead(n_emergencias, 3) OVER w AS n_t_mas_3, lead(n_emergencias, 7) OVER w AS n_t_mas_7
FROM joined
WINDOW w AS (PARTITION BY canton_codigo ORDER BY fecha)
