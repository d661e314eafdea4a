-- Moves between pages within sessions, with entries from and exits to ''.
WITH {lines},
pages AS (
    SELECT *, split_part(split_part(split_part(line, '"', 2), ' ', 2), '?', 1) AS page,
        regexp_matches(line, '^[^"]*"[^"]*" [45][0-9][0-9]( |$)') AS failed,
        len(string_split(line, '"')) > 2 AS quoted
    FROM lines
),
gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS idle FROM pages WHERE reason_count IS NULL
),
numbered AS (
    SELECT *, count(*) FILTER (idle IS NULL OR idle >= INTERVAL 30 MINUTE)
        OVER (PARTITION BY ip ORDER BY ts) AS session FROM gaps
),
steps AS (
    SELECT ip, page, lag(page) OVER w AS before, lead(page) OVER w AS after
    FROM numbered WHERE quoted AND page <> ''
    WINDOW w AS (PARTITION BY ip, session ORDER BY ts, partition, seq)
),
moves AS (
    SELECT ip, coalesce(before, '') AS from_page, page AS to_page FROM steps
    UNION ALL SELECT ip, page, '' FROM steps WHERE after IS NULL
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT ip) AS visitors FROM moves GROUP BY ALL
