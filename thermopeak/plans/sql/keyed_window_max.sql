SELECT sensor_key, window_start_ms, window_start_ms + 5000000 AS window_end_ms,
       max(reading) AS max_reading, arg_max(payload_text, (reading, arrival_no)) AS max_text
FROM sensor_readings
GROUP BY ALL
