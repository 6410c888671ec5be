SELECT later.publisher_id, later.window_start_ms, earlier.max_reading AS previous_max,
       later.max_reading, later.max_reading::BIGINT - earlier.max_reading AS rise
FROM publisher_maxima later
JOIN publisher_maxima earlier
    ON earlier.publisher_id = later.publisher_id
   AND earlier.window_start_ms = later.window_start_ms - 5000
WHERE rise >= 10
