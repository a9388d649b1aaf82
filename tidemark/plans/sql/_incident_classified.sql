-- Every bronze incident row standardised, with its rejection reason (shared part).
SELECT
    md5(b._source_file || '|' || CAST(b._source_row_number AS VARCHAR)) AS emergencia_key,
    b.f AS fecha,
    substr(b.code, 1, 2) AS provincia_codigo,
    nullif(upper(trim(regexp_replace(translate(b.provincia, 'áéíóúüÁÉÍÓÚÜ', 'aeiouuAEIOUU'), '\s+', ' ', 'g'))), '') AS provincia_nombre,
    substr(b.code, 1, 4) AS canton_codigo,
    nullif(upper(trim(regexp_replace(translate(b.canton, 'áéíóúüÁÉÍÓÚÜ', 'aeiouuAEIOUU'), '\s+', ' ', 'g'))), '') AS canton_nombre,
    b.code AS parroquia_codigo,
    nullif(upper(trim(regexp_replace(translate(b.parroquia, 'áéíóúüÁÉÍÓÚÜ', 'aeiouuAEIOUU'), '\s+', ' ', 'g'))), '') AS parroquia_nombre,
    CAST(coalesce(s.servicio_id, 0) AS INTEGER) AS servicio_id,
    trim(b.servicio) AS servicio_original,
    coalesce(nullif(upper(trim(regexp_replace(translate(b.subtipo, 'áéíóúüÁÉÍÓÚÜ', 'aeiouuAEIOUU'), '\s+', ' ', 'g'))), ''), 'NO ESPECIFICADO') AS subtipo,
    b._source_file AS source_file,
    b._source_period AS source_period,
    b._source_row_number AS source_row_number,
    b._source_encoding AS source_encoding,
    b._loaded_at AS bronze_loaded_at,
    CASE
        WHEN b.f IS NULL THEN 'fecha_invalida'
        WHEN CAST(date_trunc('month', b.f) AS DATE) <> b._source_period THEN 'fecha_fuera_de_periodo'
        WHEN length(b.code) <> 6 THEN 'ubicacion_faltante'
    END AS rejection_reason
FROM (
    SELECT p.*,
        CASE WHEN p.dmy IS NOT NULL AND p.dmy[2] BETWEEN 1 AND 12 AND p.dmy[3] >= 1
                  AND p.dmy[1] BETWEEN 1 AND day(last_day(make_date(p.dmy[3], p.dmy[2], 1)))
             THEN make_date(p.dmy[3], p.dmy[2], p.dmy[1]) END AS f
    FROM (
        SELECT r.*,
            CASE WHEN regexp_matches(trim(r.fecha), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                     THEN [CAST(split_part(trim(r.fecha), '/', 1) AS INTEGER), CAST(split_part(trim(r.fecha), '/', 2) AS INTEGER),
                           CAST(split_part(trim(r.fecha), '/', 3) AS INTEGER)]
                 WHEN regexp_matches(trim(r.fecha), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN [CAST(split_part(trim(r.fecha), '-', 3) AS INTEGER), CAST(split_part(trim(r.fecha), '-', 2) AS INTEGER),
                           CAST(split_part(trim(r.fecha), '-', 1) AS INTEGER)]
            END AS dmy,
            CASE WHEN length(regexp_replace(coalesce(r.cod_parroquia, ''), '[^0-9]', '', 'g')) = 5
                 THEN '0' || regexp_replace(coalesce(r.cod_parroquia, ''), '[^0-9]', '', 'g')
                 ELSE regexp_replace(coalesce(r.cod_parroquia, ''), '[^0-9]', '', 'g') END AS code
        FROM incident_bronze r
    ) p
) b
LEFT JOIN emergency_services s
    ON s.servicio_clave = nullif(upper(trim(regexp_replace(translate(b.servicio, 'áéíóúüÁÉÍÓÚÜ', 'aeiouuAEIOUU'), '\s+', ' ', 'g'))), '')
