SELECT address, make_timestamp(epoch_us(arrived_at))::DATE AS utc_day,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       sum(coalesce(strlen(body_text), 0) + coalesce(octet_length(body_bytes), 0))::BIGINT AS body_size
FROM queue_messages
GROUP BY ALL
