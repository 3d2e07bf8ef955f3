-- Disease deaths per entity and year over distinct cleaned export rows, export names aliased.
WITH d AS (
  SELECT DISTINCT nullif(trim(measure_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure_name, location_id,
         nullif(trim(location_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS location_name, nullif(trim(sex_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS sex_name,
         nullif(trim(age_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS age_name, nullif(trim(cause_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS cause_name,
         nullif(trim(metric_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS metric_name, year,
         CASE WHEN isnan(val) THEN NULL ELSE val END AS val,
         CASE WHEN isnan(upper) THEN NULL ELSE upper END AS upper,
         CASE WHEN isnan(lower) THEN NULL ELSE lower END AS lower
  FROM disease_deaths)
SELECT CASE location_name WHEN 'United States of America' THEN 'United States'
                          WHEN 'Viet Nam' THEN 'Vietnam' ELSE location_name END AS name,
       year, sum(val) AS disease_death_val, count(*) AS n_rows
FROM d GROUP BY ALL
