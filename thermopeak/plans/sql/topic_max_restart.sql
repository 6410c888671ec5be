SELECT partition_id, record_offset, window_start_ms,
       row_number() OVER so_far AS update_no, max(reading) OVER so_far AS max_reading
FROM retained_readings
WINDOW so_far AS (PARTITION BY window_start_ms ORDER BY arrival_no)
