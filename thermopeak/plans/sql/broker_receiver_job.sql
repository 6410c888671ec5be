SELECT feed, partition_id, source_id,
       CASE WHEN body_kind = 'value' OR reading IS NOT NULL THEN 'shown'
            WHEN body_kind = 'data' THEN 'malformed'
            ELSE 'discarded' END AS outcome,
       'Received max = '
           || CASE body_kind WHEN 'value' THEN coalesce(body_text, 'null') ELSE reading::VARCHAR END
           || ' °C' AS report_line
FROM (
    SELECT 'queue' AS feed, 0::BIGINT AS partition_id, message_id AS source_id, body_kind, body_text, reading
    FROM messages WHERE address = 'max'
    UNION ALL
    SELECT 'topic', partition_id, record_offset, 'data', NULL, reported FROM updates
)
