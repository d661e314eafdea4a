-- Valid events per (20-second batch, bucket, country).
WITH rec AS (
    SELECT partition, "offset", "timestamp" AS ts,
        coalesce(
            try(decode(value)),
            -- Bytes that never occur in UTF-8 each become U+FFFD.
            try(decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(value), '..'),
                lambda b: CASE WHEN b IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF')
                               THEN 'EFBFBD' ELSE b END), ''))))) AS line
    FROM geo_records
),
doc AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS doc_ok
    FROM rec
),
top AS (
    -- Top-level members; a repeated member keeps its last value.
    SELECT partition, "offset", key, arg_max(value, id) AS value, arg_max(type, id) AS type
    FROM (SELECT DISTINCT partition, "offset", line FROM doc WHERE doc_ok) d, json_each(d.line)
    GROUP BY partition, "offset", key
),
members AS (
    SELECT partition, "offset",
        max(CASE WHEN key = 'geoip' AND type = 'OBJECT' THEN value END) AS geoip,
        max(CASE WHEN key = 'rounded_timestamp' AND type = 'VARCHAR' THEN value ->> '$' END) AS bucket_raw
    FROM top
    GROUP BY partition, "offset"
),
geo AS (
    SELECT partition, "offset", key, arg_max(value, id) AS value, arg_max(type, id) AS type
    FROM (SELECT partition, "offset", geoip FROM members WHERE geoip IS NOT NULL) m, json_each(m.geoip)
    GROUP BY partition, "offset", key
),
country AS (
    SELECT partition, "offset",
        max(CASE WHEN type = 'VARCHAR' THEN value ->> '$' END) AS name,
        bool_or(type <> 'VARCHAR') AS bad
    FROM geo
    WHERE key = 'country_name'
    GROUP BY partition, "offset"
),
geojson AS (
    SELECT partition, "offset", '{' || string_agg(to_json(key)::VARCHAR || ':' || (
        -- A decimal with only zeros after the point is written as an integer.
        CASE WHEN type = 'DOUBLE' AND value::DOUBLE = round(value::DOUBLE) AND abs(value::DOUBLE) < 1e15
             THEN round(value::DOUBLE)::BIGINT::VARCHAR ELSE value::VARCHAR END), ',' ORDER BY key) || '}' AS geoip_json
    FROM geo
    GROUP BY partition, "offset"
),
events AS (
    SELECT d.partition, d."offset", d.ts, d.line, d.doc_ok,
        d.doc_ok AND m.geoip IS NOT NULL AS geoip_ok,
        m.bucket_raw,
        CASE WHEN m.geoip IS NOT NULL THEN coalesce(j.geoip_json, '{}') END AS geoip_json,
        CASE WHEN m.geoip IS NULL THEN NULL
             WHEN c.partition IS NULL THEN 'ALIEN'
             WHEN c.bad THEN NULL
             ELSE c.name END AS country,
        CASE WHEN NOT d.doc_ok THEN 'bad_json'
             WHEN m.geoip IS NULL THEN 'bad_geoip'
             WHEN c.bad THEN 'bad_country'
             WHEN m.bucket_raw IS NULL OR m.bucket_raw = '' THEN 'bad_bucket' END AS reason
    FROM doc d
    LEFT JOIN members m ON m.partition = d.partition AND m."offset" = d."offset"
    LEFT JOIN country c ON c.partition = d.partition AND c."offset" = d."offset"
    LEFT JOIN geojson j ON j.partition = d.partition AND j."offset" = d."offset"
)
SELECT make_timestamptz((epoch_us(ts) // 20000000) * 20000000) AS batch_start,
    bucket_raw AS bucket, country, count(*)::BIGINT AS visits
FROM events WHERE reason IS NULL
GROUP BY ALL
