SELECT md5(CAST(p.servicio_id AS VARCHAR) || '|' || p.subtipo) AS tipo_emergencia_key, p.servicio_id, s.servicio_nombre, p.subtipo
FROM (SELECT DISTINCT servicio_id, subtipo FROM ({_incident_silver}) x) p
LEFT JOIN emergency_services s ON s.servicio_id = p.servicio_id
