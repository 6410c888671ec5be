WITH judged AS (
    SELECT *, coalesce(clock_ms >= short_window_ms + 5000 + retention_seconds * 1000, false) AS too_late
    FROM (SELECT *, unnest([0, 60, 600, 3600, 86400]) AS retention_seconds FROM topic_readings)
),
windows AS (
    SELECT retention_seconds, short_window_ms,
           count(*) FILTER (NOT too_late) AS kept, count(*) FILTER (too_late) AS dropped,
           max(reading) FILTER (NOT too_late) < max(reading) AS lowered
    FROM judged
    GROUP BY ALL
)
SELECT retention_seconds,
       coalesce(sum(windows.kept), 0)::BIGINT AS kept,
       coalesce(sum(windows.dropped), 0)::BIGINT AS dropped,
       count(*) FILTER (windows.kept = 0) AS windows_lost,
       count(*) FILTER (lowered) AS windows_lowered
FROM (SELECT unnest([0, 60, 600, 3600, 86400]) AS retention_seconds)
LEFT JOIN windows USING (retention_seconds)
GROUP BY ALL
