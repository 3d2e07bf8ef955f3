-- Monthly temperature detail: every cleaned row, renamed, date kept.
SELECT nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS name, nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS country_code, year,
       CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS surface_temp_c, Day AS day
FROM monthly_temperature
