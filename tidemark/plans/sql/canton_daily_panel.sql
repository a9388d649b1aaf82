SELECT * FROM ({_canton_daily_panel}) p
