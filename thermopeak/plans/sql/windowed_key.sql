SELECT DISTINCT hex(encode(sensor_key)) || lpad(hex(window_start_ms), 16, '0') AS key_hex,
       sensor_key AS source_key, window_start_ms
FROM sensor_readings
