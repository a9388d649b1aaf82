SELECT code_set, CAST(code AS INTEGER) AS code, name,
       CASE WHEN code_set = 'payment_type' THEN code IN (1, 2) END AS is_paid_trip,
       CASE WHEN code_set = 'rate_code' THEN code IN (2, 3) END AS is_airport_rate
FROM trip_codes
