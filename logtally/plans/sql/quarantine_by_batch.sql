-- Quarantined records by rule, batch and reason, beside all records of the batch.
WITH {lines},
{events},
judged AS (
    SELECT 'visits' AS rule, date_trunc('second', ts) AS batch_start, reason_count AS reason FROM lines
    UNION ALL SELECT 'last_seen', date_trunc('second', ts), reason_last_seen FROM lines
    UNION ALL SELECT 'country', make_timestamp(epoch_us(ts) // 20000000 * 20000000), reason FROM events
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY rule, batch_start) AS batch_records FROM judged
)
SELECT rule, batch_start, reason, count(*) AS records, any_value(batch_records) AS batch_records
FROM sized WHERE reason IS NOT NULL GROUP BY rule, batch_start, reason
