SELECT publisher_id, grain, floor(window_start_ms / period_ms)::BIGINT * period_ms AS period_start_ms,
       max(max_reading) AS max_reading, sum(readings)::BIGINT AS readings,
       count(*) AS active_windows, avg(max_reading) AS mean_window_max
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS period_ms
    FROM publisher_maxima
)
GROUP BY ALL
