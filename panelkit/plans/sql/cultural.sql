-- Infrastructure scores (view infrastructure) and heritage site counts of all countries found on either side.
WITH h AS (
  SELECT nullif(trim(Country, ' ' || chr(9) || chr(13) || chr(10)), '') AS Country, total_sites FROM heritage_sites)
SELECT coalesce(h.Country, i.Country) AS name,
       i."Overall Infrastructure Score" AS overall_infrastructure_score, i."Basic Infrastructure Score" AS basic_infrastructure_score,
       i."Technological Infrastructure Score" AS technological_infrastructure_score,
       i."Scientific Infrastructure Score" AS scientific_infrastructure_score,
       i."Health and Environment Score" AS health_and_environment_score, i."Education Score" AS education_score,
       h.total_sites AS heritage_site_count
FROM infrastructure i FULL JOIN h ON i.Country = h.Country
