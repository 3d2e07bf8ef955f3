-- Tourism table: spending spine left-joined with arrivals (the target).
WITH r AS (
  SELECT DISTINCT nullif(trim(dataset, ' ' || chr(9) || chr(13) || chr(10)), '') AS dataset, nullif(trim(measure, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure,
         nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS Entity, nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS Code, Year,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_rows),
spend AS (SELECT Entity, Code, Year, value FROM r WHERE dataset = 'intl_tourist_spending'),
trips AS (SELECT Entity, Year, value FROM r WHERE dataset = 'international_tourist_trips')
SELECT spend.Entity AS name, spend.Code AS country_code, spend.Year AS year,
       spend.value AS intl_tourist_spending, trips.value AS in_tour_arrivals_ovn_vis_tourists
FROM spend LEFT JOIN trips ON trips.Entity = spend.Entity AND trips.Year = spend.Year
