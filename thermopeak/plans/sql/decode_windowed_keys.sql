SELECT partition_id, record_offset,
       CASE WHEN record_key IS NULL THEN 'no_key'
            WHEN octet_length(record_key) < 8 THEN 'short'
            WHEN source_key IS NULL THEN 'not_utf8'
            ELSE 'ok' END AS status,
       source_key, window_start_ms,
       try_cast(window_start_ms::HUGEINT + 5000000 AS BIGINT) AS window_end_ms, value_text
FROM updates
