SELECT traffic.*, addresses.address IS NOT NULL AS declared, spec.store_and_forward, spec.multicast
FROM (
    SELECT address, floor(epoch_us(arrived_at) / 3600000000)::BIGINT * 3600000 AS hour_start_ms,
           count(DISTINCT message_id) AS messages,
           count(*) - count(DISTINCT message_id) AS redeliveries,
           count(DISTINCT publisher_id) AS senders
    FROM queue_messages
    GROUP BY ALL
) traffic
LEFT JOIN addresses ON addresses.address = traffic.address
