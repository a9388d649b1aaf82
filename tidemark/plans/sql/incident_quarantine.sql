SELECT emergencia_key, rejection_reason, fecha, parroquia_codigo, provincia_nombre, canton_nombre, servicio_original,
       subtipo, source_file, source_period, source_row_number, bronze_loaded_at
FROM ({_incident_classified}) c WHERE rejection_reason IS NOT NULL
