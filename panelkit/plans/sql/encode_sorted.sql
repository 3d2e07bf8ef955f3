-- Codes of name and country_code in the health-economy table: rank among sorted distinct values, -1 for NULL.
WITH health AS (
WITH r AS (
  SELECT DISTINCT nullif(trim(dataset, ' ' || chr(9) || chr(13) || chr(10)), '') AS dataset, nullif(trim(measure, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure,
         nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS Entity, nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS Code, Year,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_rows),
d AS (
  SELECT DISTINCT nullif(trim(measure_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure_name, location_id,
         nullif(trim(location_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS location_name, nullif(trim(sex_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS sex_name,
         nullif(trim(age_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS age_name, nullif(trim(cause_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS cause_name,
         nullif(trim(metric_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS metric_name, year,
         CASE WHEN isnan(val) THEN NULL ELSE val END AS val,
         CASE WHEN isnan(upper) THEN NULL ELSE upper END AS upper,
         CASE WHEN isnan(lower) THEN NULL ELSE lower END AS lower
  FROM disease_deaths),
dt AS (
  SELECT CASE location_name WHEN 'United States of America' THEN 'United States'
                            WHEN 'Viet Nam' THEN 'Vietnam' ELSE location_name END AS name,
         year, sum(val) AS disease_death_val
  FROM d GROUP BY ALL),
ppp AS (SELECT Entity, Code, Year, value FROM r WHERE dataset = 'gdp_ppp_per_capita'),
crime AS (SELECT Entity, Year, value FROM r WHERE dataset = 'crime_rate'),
nom AS (SELECT Entity, Year, value FROM r WHERE dataset = 'gdp_nominal_per_capita'),
infl AS (SELECT Entity, Year, value FROM r WHERE dataset = 'inflation_rate'),
disaster AS (SELECT Entity, Year, value FROM r WHERE dataset = 'natural_disaster_death'),
net AS (SELECT Entity, Year, value FROM r WHERE dataset = 'internet_penetration_rate')
SELECT ppp.Entity AS name, ppp.Code AS country_code, ppp.Year AS year, ppp.value AS gdp_ppp_per_capita,
       crime.value AS crime_rate_per_100000, nom.value AS nominal_gdp_ppp_per_capita,
       infl.value AS inflation_rate_cpi_based, disaster.value AS natural_disaster_deaths,
       net.value AS internet_user_score, dt.disease_death_val
FROM ppp
LEFT JOIN crime ON crime.Entity = ppp.Entity AND crime.Year = ppp.Year
LEFT JOIN nom ON nom.Entity = ppp.Entity AND nom.Year = ppp.Year
LEFT JOIN infl ON infl.Entity = ppp.Entity AND infl.Year = ppp.Year
LEFT JOIN disaster ON disaster.Entity = ppp.Entity AND disaster.Year = ppp.Year
LEFT JOIN net ON net.Entity = ppp.Entity AND net.Year = ppp.Year
LEFT JOIN dt ON dt.name = ppp.Entity AND dt.year = ppp.Year

),
names AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT name AS v FROM health WHERE name IS NOT NULL)),
codes AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT country_code AS v FROM health WHERE country_code IS NOT NULL))
SELECT health.year, coalesce(names.c, -1) AS name_code, coalesce(codes.c, -1) AS country_code_code
FROM health LEFT JOIN names ON names.v = health.name LEFT JOIN codes ON codes.v = health.country_code
