-- Cantons seen in events or the census. A code's name is its commonest spelling; 2-digit codes are provinces, 4-digit ones cantons.
WITH events AS ({_incident_silver}),
spellings AS (
    SELECT place.code, place.name, count(*) AS uses
    FROM (SELECT unnest([{'code': provincia_codigo, 'name': provincia_nombre}, {'code': canton_codigo, 'name': canton_nombre}]) AS place FROM events)
    GROUP BY ALL
),
labels AS (SELECT code, first(name ORDER BY uses DESC, name NULLS LAST) AS name FROM spellings GROUP BY code),
people AS (SELECT canton_codigo AS code, max(canton_nombre_inec) AS official, map_from_entries(list((anio, poblacion))) AS by_year FROM canton_population GROUP BY ALL)
SELECT code AS canton_codigo,
       coalesce(labels.name, nullif(upper(trim(regexp_replace(translate(official, 'áéíóúüÁÉÍÓÚÜ', 'aeiouuAEIOUU'), '\s+', ' ', 'g'))), '')) AS canton_nombre,
       official AS canton_nombre_inec, code[:2] AS provincia_codigo,
       (SELECT name FROM labels p WHERE p.code = coalesce(labels.code, people.code)[:2]) AS provincia_nombre,
       code[:2] = '90' AS es_zona_no_delimitada, labels.code IS NOT NULL AS tiene_emergencias,
       by_year[2022] AS poblacion_2022, by_year[2023] AS poblacion_2023, by_year[2024] AS poblacion_2024,
       by_year[2025] AS poblacion_2025, by_year[2026] AS poblacion_2026
FROM labels FULL JOIN people USING (code)
WHERE length(code) = 4
