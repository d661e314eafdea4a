-- Archive lines split back into address and timestamp.
WITH decoded AS (
    SELECT batch_ms, value,
        string_split(rtrim(value, ','), ',')[1] AS ip,
        string_split(rtrim(value, ','), ',')[2] AS ts_text
    FROM traffic_archive
)
SELECT batch_ms, value, ip, ts_text FROM decoded
