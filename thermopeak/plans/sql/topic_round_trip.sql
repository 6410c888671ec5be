SELECT 'temp' AS source_key, window_start_ms, count(*) AS updates,
       arg_max(payload_text, (reading, arrival_no)) AS max_text
FROM retained_readings
GROUP BY window_start_ms
