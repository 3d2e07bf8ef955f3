-- Cleaned indicator rows: strings trimmed of spaces, tabs, CR and LF (empty -> NULL), NaN -> NULL.
SELECT nullif(trim(dataset, ' ' || chr(9) || chr(13) || chr(10)), '') AS dataset,
       nullif(trim(measure, ' ' || chr(9) || chr(13) || chr(10)), '') AS measure,
       nullif(trim(Entity, ' ' || chr(9) || chr(13) || chr(10)), '') AS Entity,
       nullif(trim(Code, ' ' || chr(9) || chr(13) || chr(10)), '') AS Code,
       Year,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM indicator_rows
