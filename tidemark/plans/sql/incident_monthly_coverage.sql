SELECT * FROM ({_incident_coverage}) x
