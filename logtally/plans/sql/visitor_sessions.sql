-- Sessions per address; one ends after 30 idle minutes.
WITH {lines},
gaps AS (
    SELECT ip, ts, ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS idle FROM lines WHERE reason_count IS NULL
),
numbered AS (
    SELECT ip, ts, count(*) FILTER (idle IS NULL OR idle >= INTERVAL 30 MINUTE)
        OVER (PARTITION BY ip ORDER BY ts) AS session FROM gaps
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM numbered GROUP BY ip, session
