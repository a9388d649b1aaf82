SELECT * FROM ({_holiday_calendar}) x
