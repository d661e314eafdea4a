-- Cell table after writing each address's last-seen into its last_timestamp cell.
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
last_seen AS (
    SELECT ip, arg_max(ts_text, (ts, partition, seq)) AS last_timestamp
    FROM lines WHERE reason_last_seen IS NULL GROUP BY ip
),
updates AS (SELECT ip AS row_key, 'last_timestamp' AS qualifier, last_timestamp AS value FROM last_seen)
SELECT coalesce(u.row_key, c.row_key) AS row_key, coalesce(u.qualifier, c.qualifier) AS qualifier,
    CASE WHEN u.row_key IS NOT NULL THEN u.value ELSE c.value END AS value
FROM visitor_cells c
FULL OUTER JOIN updates u ON c.row_key = u.row_key AND c.qualifier = u.qualifier
