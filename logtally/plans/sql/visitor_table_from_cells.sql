-- Stored cells as a typed visitor table.
WITH rows AS (
    SELECT row_key,
        max(CASE WHEN qualifier = 'count' THEN value END) AS count_text,
        max(CASE WHEN qualifier = 'last_timestamp' THEN value END) AS ts_cell
    FROM visitor_cells WHERE qualifier IN ('count', 'last_timestamp') GROUP BY row_key
)
SELECT row_key AS ip, CASE WHEN regexp_full_match(count_text, '-?[0-9]+') THEN TRY_CAST(count_text AS BIGINT) END AS visits, ts_cell AS last_timestamp FROM rows
