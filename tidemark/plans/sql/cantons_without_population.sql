SELECT canton_codigo, canton_nombre FROM ({_canton_attributes}) c
WHERE tiene_emergencias AND poblacion_2025 IS NULL AND NOT es_zona_no_delimitada
