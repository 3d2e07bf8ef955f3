-- Disease detail: every cleaned export row, location renamed to name with panel spelling.
SELECT nullif(trim(measure_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure_name, location_id,
       CASE nullif(trim(location_name, ' ' || chr(9) || chr(13) || chr(10)), '') WHEN 'United States of America' THEN 'United States'
            WHEN 'Viet Nam' THEN 'Vietnam' ELSE nullif(trim(location_name, ' ' || chr(9) || chr(13) || chr(10)), '') END AS name,
       nullif(trim(sex_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS sex_name, nullif(trim(age_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS age_name,
       nullif(trim(cause_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS cause_name, nullif(trim(metric_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS metric_name,
       year, CASE WHEN isnan(val) THEN NULL ELSE val END AS val,
       CASE WHEN isnan(upper) THEN NULL ELSE upper END AS upper,
       CASE WHEN isnan(lower) THEN NULL ELSE lower END AS lower
FROM disease_deaths
