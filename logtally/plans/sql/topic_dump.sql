-- Each access record rendered as a Received message line.
SELECT partition, "offset",
    'Received message: (' || coalesce(decode(key), 'null') || ', ' || coalesce(coalesce(
            try(decode(value)),
            -- Bytes that never occur in UTF-8 each become U+FFFD.
            try(decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(value), '..'),
                lambda b: CASE WHEN b IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF')
                               THEN 'EFBFBD' ELSE b END), ''))))), 'null')
        || ') at offset ' || "offset"::VARCHAR AS message
FROM access_records
