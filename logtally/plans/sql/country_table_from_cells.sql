-- Stored country cells as a typed long table.
SELECT row_key AS bucket, qualifier AS country, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS visits FROM country_cells
