-- Visitors and requests by day and by the day of the visitor's first visit.
WITH {lines},
days AS (
    SELECT ip, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY ip) AS first_day FROM lines WHERE reason_count IS NULL
)
SELECT CASE WHEN ip IN (SELECT row_key FROM visitor_cells) THEN 'earlier' ELSE first_day::VARCHAR END AS cohort,
    day, count(DISTINCT ip) AS visitors, count(*) AS requests
FROM days GROUP BY ALL
