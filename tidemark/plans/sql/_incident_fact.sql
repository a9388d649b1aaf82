SELECT emergencia_key, CAST(year(fecha) * 10000 + month(fecha) * 100 + day(fecha) AS INTEGER) AS fecha_key,
       parroquia_codigo, canton_codigo, servicio_id,
       md5(CAST(servicio_id AS VARCHAR) || '|' || subtipo) AS tipo_emergencia_key,
       fecha, source_period, source_row_number, CAST(1 AS INTEGER) AS cantidad
FROM ({_incident_silver}) x
