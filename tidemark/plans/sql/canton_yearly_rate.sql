WITH f AS ({_incident_fact}), c AS ({_canton_attributes}),
counts AS (SELECT canton_codigo, CAST(year(fecha) AS INTEGER) AS anio, count(*) AS eventos FROM f GROUP BY 1, 2)
SELECT k.canton_codigo, k.anio, k.eventos,
       CAST(CASE k.anio WHEN 2022 THEN c.poblacion_2022 WHEN 2023 THEN c.poblacion_2023 WHEN 2024 THEN c.poblacion_2024
                        WHEN 2025 THEN c.poblacion_2025 WHEN 2026 THEN c.poblacion_2026 END AS INTEGER) AS poblacion,
       CASE WHEN (CASE k.anio WHEN 2022 THEN c.poblacion_2022 WHEN 2023 THEN c.poblacion_2023 WHEN 2024 THEN c.poblacion_2024
                        WHEN 2025 THEN c.poblacion_2025 WHEN 2026 THEN c.poblacion_2026 END) > 0
            THEN round(k.eventos * 100000.0 / (CASE k.anio WHEN 2022 THEN c.poblacion_2022 WHEN 2023 THEN c.poblacion_2023
                 WHEN 2024 THEN c.poblacion_2024 WHEN 2025 THEN c.poblacion_2025 WHEN 2026 THEN c.poblacion_2026 END), 3) END AS tasa_100k
FROM counts k LEFT JOIN c USING (canton_codigo)
