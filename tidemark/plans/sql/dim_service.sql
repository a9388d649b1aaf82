SELECT servicio_id, servicio_nombre, servicio_slug FROM emergency_services
