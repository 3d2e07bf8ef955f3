-- Naive forecast quality: last year's arrivals as the forecast of this year's.
WITH r AS (
  SELECT DISTINCT nullif(trim(dataset, ' ' || chr(9) || chr(13) || chr(10)), '') AS dataset, nullif(trim(measure, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure, nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS Entity,
         nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS Code, Year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_rows),
spend AS (SELECT Entity, Code, Year, value FROM r WHERE dataset = 'intl_tourist_spending'),
trips AS (SELECT Entity, Year, value FROM r WHERE dataset = 'international_tourist_trips'),
tourism AS (
  SELECT spend.Entity AS name, spend.Year AS year, trips.value AS y
  FROM spend LEFT JOIN trips ON trips.Entity = spend.Entity AND trips.Year = spend.Year),
obs AS (SELECT name, year, y FROM tourism WHERE y IS NOT NULL),
pairs AS (SELECT o.name, o.y, p.y AS p FROM obs o JOIN obs p ON p.name = o.name AND p.year = o.year - 1)
SELECT count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
       CASE WHEN var_pop(y) * count(y) = 0 THEN NULL
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(y)) END AS r2,
       avg(CASE WHEN y <> 0 THEN abs(y - p) / y END) AS mape,
       avg(abs(y - p) / greatest(abs(y), 2.22e-16)) AS mape_abs,
       CASE WHEN avg(y) = 0 THEN NULL ELSE avg(abs(y - p)) / avg(y) END AS relative_mae
FROM pairs
