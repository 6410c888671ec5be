SELECT publisher_id, measured_ms + age * 5000 AS window_start_ms,
       arg_min(max_reading, age) AS max_reading, min(age)::INTEGER AS age_windows
FROM (
    SELECT publisher_id, window_start_ms AS measured_ms, max_reading, unnest(range(13)) AS age
    FROM publisher_maxima
)
GROUP BY ALL
