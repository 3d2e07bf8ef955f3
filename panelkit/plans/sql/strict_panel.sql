-- Notebook panel: arrivals with nine indicators, mean temperature, static attributes and one row per distinct disease row; gaps become 0.
WITH r AS (
  SELECT DISTINCT dataset, nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS Entity,
         nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS Code, Year,
         nullif(trim(measure, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_rows),
m AS (
  SELECT Entity, Code, year AS Year, avg(t) AS temperature_2m FROM (
    SELECT DISTINCT nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS Entity, nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS Code,
           year, Day, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t,
           CASE WHEN isnan(temperature_2m_annual) THEN NULL ELSE temperature_2m_annual END AS a
    FROM monthly_temperature) GROUP BY ALL),
d AS (
  SELECT CASE location_name WHEN 'United States of America' THEN 'United States' WHEN 'Viet Nam' THEN 'Vietnam' ELSE location_name END AS Entity,
         year AS Year, val FROM (
    SELECT DISTINCT measure_name, location_id, nullif(trim(location_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS location_name,
           sex_name, age_name, cause_name, metric_name, year, CASE WHEN isnan(val) THEN NULL ELSE val END AS val,
           CASE WHEN isnan(upper) THEN NULL ELSE upper END AS upper, CASE WHEN isnan(lower) THEN NULL ELSE lower END AS lower
    FROM disease_deaths)),
h AS (SELECT trim(Country, ' ' || chr(9) || chr(13) || chr(10)) AS Entity, total_sites FROM heritage_sites),
p AS (SELECT trim(Location, ' ' || chr(9) || chr(13) || chr(10)) AS Entity, Population FROM population),
s AS (SELECT trim(Country, ' ' || chr(9) || chr(13) || chr(10)) AS Entity, score_2024 FROM stability),
i AS (SELECT Country AS Entity, * EXCLUDE (Country) FROM infrastructure)
SELECT Entity, Year, Code, coalesce(a.value, 0) AS in_tour_arrivals_ovn_vis_tourists, coalesce(m.temperature_2m, 0) AS temperature_2m,
       coalesce(co2.value, 0) AS "Annual CO₂ emissions", coalesce(ghe.value, 0) AS "Annual greenhouse gas emissions in CO₂ equivalents",
       coalesce(energy.value, 0) AS primary_energy_consumption__twh, coalesce(rain.value, 0) AS total_precipitation,
       coalesce(ppp.value, 0) AS ny_gdp_pcap_pp_kd, coalesce(gdp.value, 0) AS ny_gdp_pcap_kd, coalesce(infl.value, 0) AS inflation_rate,
       coalesce(crime.value, 0) AS crime_rate, coalesce(spend.value, 0) AS intl_tourist_spending, coalesce(h.total_sites, 0) AS number_of_UNESCO_WHS,
       coalesce(p.Population, 0) AS Population, coalesce(s.score_2024, 0) AS political_stability,
       coalesce(i."Overall Infrastructure Score", 0), coalesce(i."Basic Infrastructure Score", 0), coalesce(i."Technological Infrastructure Score", 0),
       coalesce(i."Scientific Infrastructure Score", 0), coalesce(i."Health and Environment Score", 0), coalesce(i."Education Score", 0),
       coalesce(d.val, 0) AS disease_death, coalesce(ppp.value / nullif(gdp.value, 0), 0) AS purchasing_power_index
FROM (FROM r WHERE dataset = 'international_tourist_trips') a
JOIN m USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'annual_co2') co2 USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'annual_ghe') ghe USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'energy_consumption') energy USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'average_precipitation') rain USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'gdp_ppp_per_capita') ppp USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'gdp_nominal_per_capita') gdp USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'inflation_rate') infl USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'crime_rate') crime USING (Entity, Code, Year)
JOIN (FROM r WHERE dataset = 'intl_tourist_spending') spend USING (Entity, Code, Year)
LEFT JOIN h USING (Entity) JOIN p USING (Entity) JOIN s USING (Entity) JOIN i USING (Entity) JOIN d USING (Entity, Year)
