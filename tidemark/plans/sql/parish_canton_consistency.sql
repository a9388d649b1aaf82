SELECT emergencia_key, parroquia_codigo, canton_codigo FROM ({_incident_fact}) f
WHERE substr(parroquia_codigo, 1, 4) <> canton_codigo
