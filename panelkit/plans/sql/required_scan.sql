-- Monthly temperature as landed (no NULL in Entity, year or Day).
SELECT Entity, Code, year, Day, temperature_2m, temperature_2m_annual FROM monthly_temperature
