SELECT window_start_ms, 'max' AS address, 'data' AS body_kind,
       hex(encode(max(reading)::VARCHAR)) AS body_hex
FROM queue_readings
GROUP BY window_start_ms
