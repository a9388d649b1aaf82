-- Valid incident events (the run stamp is left out).
SELECT * EXCLUDE (rejection_reason) FROM ({_incident_classified}) c WHERE rejection_reason IS NULL
