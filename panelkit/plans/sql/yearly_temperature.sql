-- Yearly temperature: mean of months, distinct month count and January annual figure.
WITH m AS (
  SELECT DISTINCT nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS Entity, nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS Code, year, Day,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
         CASE WHEN isnan(temperature_2m_annual) THEN NULL ELSE temperature_2m_annual END AS temperature_2m_annual
  FROM monthly_temperature)
SELECT Entity, Code, year, avg(temperature_2m) AS avg_temp, CAST(count(DISTINCT Day) AS INTEGER) AS months,
       avg(CASE WHEN month(Day) = 1 THEN temperature_2m_annual END) AS january_annual
FROM m GROUP BY Entity, Code, year
