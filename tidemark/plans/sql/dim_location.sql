SELECT CAST("LocationID" AS INTEGER) AS location_id,
       CASE WHEN "Borough" IS NULL OR "Borough" IN ('N/A', 'Unknown') THEN 'Desconocido' ELSE "Borough" END AS borough,
       CASE WHEN "Zone" IS NULL OR "Zone" = 'N/A' THEN 'Desconocido' ELSE "Zone" END AS zone_name,
       CASE WHEN service_zone IS NULL OR service_zone = 'N/A' THEN 'Desconocido' ELSE service_zone END AS service_zone,
       contains(lower("Zone"), 'airport') AS is_airport,
       "LocationID" IN (264, 265) AS is_unknown_or_outside_nyc
FROM taxi_zones
