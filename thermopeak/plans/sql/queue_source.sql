SELECT message_id, arrived_at, publisher_id, body_kind, body_text, hex(body_bytes) AS body_hex
FROM queue_messages
WHERE address = 'temperature'
