WITH seen AS (
    SELECT publisher_id, count(*) AS sent, count(reading) AS usable,
           count(*) FILTER (body_kind IN ('value', 'data')) AS supported,
           sum(deliveries)::BIGINT AS deliveries, max(arrived_at) AS last_seen
    FROM messages
    JOIN (SELECT message_id, count(*) AS deliveries FROM queue_messages GROUP BY ALL) USING (message_id)
    WHERE publisher_id IS NOT NULL
    GROUP BY ALL
)
SELECT publisher_id, publishers.publisher_id IS NOT NULL AS registered, protocol,
       coalesce(usable, 0) AS valid, coalesce(supported - usable, 0) AS malformed,
       coalesce(sent - supported, 0) AS unsupported, coalesce(deliveries - sent, 0) AS redeliveries,
       last_seen
FROM publishers FULL JOIN seen USING (publisher_id)
