SELECT window_start_ms, 'Received max = ' || max(reading) || ' °C' AS report_line
FROM queue_readings
GROUP BY ALL
