-- Cell table after adding visits per address to the stored count cells.
WITH rec AS (
    SELECT partition, "offset" AS seq, "timestamp" AS ts,
        coalesce(
            try(decode(value)),
            -- Bytes that never occur in UTF-8 each become U+FFFD.
            try(decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(value), '..'),
                lambda b: CASE WHEN b IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF')
                               THEN 'EFBFBD' ELSE b END), ''))))) AS line
    FROM access_records
),
parsed AS (
    SELECT *,
        split_part(line, ' ', 1) AS ip,
        replace(replace(string_split(rtrim(line, ' '), ' ')[4], '[', ''), ']', '') AS ts_text
    FROM rec
),
lines AS (
    SELECT *,
        CASE WHEN ip IS NULL OR ip = '' THEN 'empty_ip' END AS reason_count,
        CASE WHEN ip IS NULL OR ip = '' THEN 'empty_ip'
             WHEN ts_text IS NULL OR ts_text = '' THEN 'missing_timestamp' END AS reason_last_seen
    FROM parsed
),
visits AS (
    SELECT ip, count(*)::BIGINT AS visits FROM lines WHERE reason_count IS NULL GROUP BY ip
),
deltas AS (SELECT ip AS row_key, 'count' AS qualifier, visits AS delta FROM visits)
SELECT coalesce(c.row_key, d.row_key) AS row_key, coalesce(c.qualifier, d.qualifier) AS qualifier,
    CASE WHEN c.value IS NULL THEN d.delta::VARCHAR
         WHEN d.delta IS NULL OR NOT regexp_full_match(c.value, '-?[0-9]+') THEN c.value
         ELSE (CASE WHEN regexp_full_match(c.value, '-?[0-9]+') THEN TRY_CAST(c.value AS BIGINT) END + d.delta)::VARCHAR END AS value
FROM visitor_cells c
FULL OUTER JOIN deltas d ON c.row_key = d.row_key AND c.qualifier = d.qualifier
