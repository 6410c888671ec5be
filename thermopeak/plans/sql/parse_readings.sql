SELECT payload_text, count(*) AS deliveries, reading
FROM messages JOIN (SELECT message_id FROM queue_messages) USING (message_id)
WHERE address = 'temperature'
GROUP BY ALL
