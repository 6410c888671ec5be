SELECT publisher_id, arrived_at AS last_seen, arrived_at + INTERVAL 6 HOUR AS due_at
FROM (
    SELECT DISTINCT publisher_id, arrived_at
    FROM queue_messages
    WHERE address = 'temperature' AND publisher_id IS NOT NULL
)
QUALIFY due_at < coalesce(
    lead(arrived_at) OVER (PARTITION BY publisher_id ORDER BY arrived_at), max(arrived_at) OVER ()
)
