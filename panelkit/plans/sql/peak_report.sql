-- Peak annual CO2 per exact (uncleaned) entity text, NaN read as NULL.
SELECT Entity, max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS max_CO2_emissions
FROM indicator_rows WHERE dataset = 'annual_co2'
GROUP BY Entity
ORDER BY max_CO2_emissions ASC NULLS FIRST
