-- Last-seen per address from the archive: latest batch, greatest text within it.
WITH decoded AS (
    SELECT batch_ms, value,
        string_split(rtrim(value, ','), ',')[1] AS ip,
        string_split(rtrim(value, ','), ',')[2] AS ts_text
    FROM traffic_archive
)
SELECT ip, max(batch_ms) AS batch_ms, arg_max(ts_text, (batch_ms, ts_text)) AS last_timestamp
FROM decoded WHERE ip <> '' AND ts_text IS NOT NULL AND ts_text <> ''
GROUP BY ip
