WITH inputs AS (
    SELECT 'queue' AS feed, 0::BIGINT AS partition_id, message_id AS source_id,
           coalesce(body_kind IN ('value', 'data'), false) AS supported, true AS timed,
           CASE body_kind WHEN 'value' THEN encode(body_text) WHEN 'data' THEN body_bytes END AS payload,
           payload_text, reading
    FROM messages
    WHERE address = 'temperature'
    UNION ALL
    SELECT 'topic', partition_id, record_offset, true, record_ts IS NOT NULL,
           record_value, payload_text, reading
    FROM records
    WHERE topic = 'kafka.temperature'
)
SELECT feed, partition_id, source_id,
       CASE WHEN NOT supported THEN 'unsupported'
            WHEN payload IS NULL THEN 'missing'
            WHEN payload_text IS NULL THEN 'not_utf8'
            WHEN NOT regexp_full_match(payload_text, '[+-]?[0-9]+') THEN 'not_integer'
            WHEN reading IS NULL THEN 'out_of_range'
            ELSE 'untimed' END AS reason,
       octet_length(payload)::INTEGER AS payload_size
FROM inputs
WHERE reading IS NULL OR NOT timed
