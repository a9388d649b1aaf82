SELECT * FROM ({_incident_fact}) f
