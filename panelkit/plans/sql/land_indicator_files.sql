-- Landing summary per dataset: smallest header text, row count, exact distinct entity texts.
SELECT dataset, min(measure) AS value_column, count(*) AS n_rows, count(DISTINCT Entity) AS n_entities
FROM indicator_rows GROUP BY dataset
