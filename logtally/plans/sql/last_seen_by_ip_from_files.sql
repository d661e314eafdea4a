-- Last-seen per address over delivered lines in (modified, path, line_no) order.
WITH files AS (
    SELECT DISTINCT path, line_no, line, modified FROM log_files
),
parsed AS (
    SELECT *,
        split_part(line, ' ', 1) AS ip,
        replace(replace(string_split(rtrim(line, ' '), ' ')[4], '[', ''), ']', '') AS ts_text
    FROM files
)
SELECT ip, arg_max(ts_text, (modified, path, line_no)) AS last_timestamp
FROM parsed WHERE ip <> '' AND ts_text IS NOT NULL AND ts_text <> ''
GROUP BY ip
