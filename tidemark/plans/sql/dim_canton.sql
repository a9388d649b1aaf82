SELECT * FROM ({_canton_attributes}) x
