-- Stored visitor metrics plus every access record, per address.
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
last_seen AS (
    SELECT ip, arg_max(ts_text, (ts, partition, seq)) AS last_timestamp
    FROM lines WHERE reason_last_seen IS NULL GROUP BY ip
),
profile AS (
    SELECT coalesce(v.ip, l.ip) AS ip, v.visits, l.last_timestamp
    FROM visits v FULL OUTER JOIN last_seen l ON v.ip = l.ip
),
stored AS (
    SELECT row_key,
        max(CASE WHEN qualifier = 'count' THEN value END) AS count_text,
        max(CASE WHEN qualifier = 'last_timestamp' THEN value END) AS ts_cell
    FROM visitor_cells WHERE qualifier IN ('count', 'last_timestamp') GROUP BY row_key
)
SELECT coalesce(s.row_key, p.ip) AS ip,
    CASE WHEN s.count_text IS NULL AND p.visits IS NULL THEN NULL
         WHEN s.count_text IS NOT NULL AND NOT regexp_full_match(s.count_text, '-?[0-9]+') THEN NULL
         ELSE coalesce(CASE WHEN regexp_full_match(s.count_text, '-?[0-9]+') THEN TRY_CAST(s.count_text AS BIGINT) END, 0) + coalesce(p.visits, 0) END AS visits,
    coalesce(p.last_timestamp, s.ts_cell) AS last_timestamp
FROM stored s FULL OUTER JOIN profile p ON s.row_key = p.ip
