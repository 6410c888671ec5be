SELECT message_id, address, arrived_at, payload_text, reading,
       CASE WHEN reading IS NOT NULL THEN 'ok'
            WHEN body_kind IN ('value', 'data') THEN 'malformed'
            ELSE 'unsupported' END AS status
FROM messages
