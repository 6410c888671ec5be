SELECT load_day, sensor_key, window_start_ms,
       max(new_max) OVER (
           PARTITION BY sensor_key, window_start_ms ORDER BY load_day
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS old_max,
       new_max
FROM (
    SELECT make_timestamp(arrived_us)::DATE AS load_day, sensor_key, window_start_ms,
           max(reading) AS new_max
    FROM sensor_readings
    GROUP BY ALL
)
QUALIFY old_max IS NULL OR new_max > old_max
