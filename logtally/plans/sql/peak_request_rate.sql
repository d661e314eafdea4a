-- The greatest number of requests of an address within 60 seconds, and its earliest start.
WITH {lines},
starts AS (
    SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts
        RANGE BETWEEN CURRENT ROW AND INTERVAL '59.999999 seconds' FOLLOWING) AS n
    FROM lines WHERE reason_count IS NULL
)
SELECT ip, max(n) AS peak_requests, arg_max(ts, (n, -epoch_us(ts))) AS peak_start FROM starts GROUP BY ip
