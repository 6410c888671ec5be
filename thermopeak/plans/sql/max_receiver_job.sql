SELECT message_id, arrived_at,
       CASE WHEN body_kind = 'value' OR reading IS NOT NULL THEN 'shown'
            WHEN body_kind = 'data' THEN 'malformed'
            ELSE 'discarded' END AS outcome,
       CASE body_kind WHEN 'value' THEN body_text ELSE reading::VARCHAR END AS shown_text
FROM messages
WHERE address = 'max'
