SELECT window_start_ms AS message_id, 'max' AS address,
       to_timestamp(window_start_ms // 1000 + 5) AS arrived_at, 'data' AS body_kind,
       hex(encode(max(reading)::VARCHAR)) AS body_hex
FROM queue_readings
GROUP BY window_start_ms
