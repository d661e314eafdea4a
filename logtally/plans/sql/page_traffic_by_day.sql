-- Requests, distinct visitors and failed requests by day and page.
WITH {lines},
pages AS (
    SELECT *, split_part(split_part(split_part(line, '"', 2), ' ', 2), '?', 1) AS page,
        regexp_matches(line, '^[^"]*"[^"]*" [45][0-9][0-9]( |$)') AS failed,
        len(string_split(line, '"')) > 2 AS quoted
    FROM lines
)
SELECT ts::DATE AS day, page, count(*) AS requests, count(DISTINCT nullif(ip, '')) AS visitors,
    count(*) FILTER (failed) AS errors
FROM pages WHERE quoted AND page <> '' GROUP BY ALL
