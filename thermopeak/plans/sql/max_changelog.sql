SELECT partition_id, record_offset, sensor_key, window_start_ms,
       max(reading) OVER so_far AS max_reading,
       arg_max(payload_text, (reading, arrival_no)) OVER so_far AS max_text
FROM sensor_readings
WINDOW so_far AS (PARTITION BY sensor_key, window_start_ms ORDER BY arrival_no)
