-- Visits per non-empty address over distinct delivered lines.
WITH files AS (
    SELECT DISTINCT path, line_no, line, modified FROM log_files
),
parsed AS (
    SELECT *,
        split_part(line, ' ', 1) AS ip,
        replace(replace(string_split(rtrim(line, ' '), ' ')[4], '[', ''), ']', '') AS ts_text
    FROM files
)
SELECT ip, count(*)::BIGINT AS visits FROM parsed WHERE ip <> '' GROUP BY ip
