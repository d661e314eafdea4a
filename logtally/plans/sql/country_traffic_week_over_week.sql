-- Visits by hour and country beside those of the same hour a week earlier.
WITH backfill_table AS (
{country_table_backfill}
),
parts AS (
    SELECT try_cast(bucket[1:10] || ' ' || bucket[12:13] || ':00:00' AS TIMESTAMP) AS hour, country, visits
    FROM backfill_table
    WHERE regexp_full_match(bucket, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:00|T[0-9]{2}:00:00Z)')
        AND bucket[12:13] < '24' AND bucket[1:4] > '0000'
),
hours AS (
    SELECT hour, country, CASE WHEN count(visits) = count(*) THEN sum(visits)::BIGINT END AS visits
    FROM parts WHERE hour IS NOT NULL GROUP BY ALL
),
places AS (
    SELECT hour, country FROM hours UNION SELECT hour + INTERVAL 7 DAY, country FROM hours
)
SELECT p.hour, p.country,
    CASE WHEN n.hour IS NULL THEN 0 ELSE n.visits END AS visits,
    CASE WHEN b.hour IS NULL THEN 0 ELSE b.visits END AS week_before
FROM places p
LEFT JOIN hours n ON n.hour = p.hour AND n.country = p.country
LEFT JOIN hours b ON b.hour = p.hour - INTERVAL 7 DAY AND b.country = p.country
WHERE p.hour BETWEEN (SELECT min(hour) + INTERVAL 7 DAY FROM hours) AND (SELECT max(hour) FROM hours)
