SELECT * FROM ({_incident_classified}) c
