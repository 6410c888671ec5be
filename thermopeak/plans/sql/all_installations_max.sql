SELECT window_start_ms, local_max, remote_max, greatest(local_max, remote_max) AS overall_max,
       coalesce(sources, 0) AS remote_sources
FROM (SELECT window_start_ms, max(reading) AS local_max FROM topic_readings GROUP BY ALL)
FULL JOIN (
    SELECT window_start_ms, max(reported) AS remote_max, count(DISTINCT source_key) AS sources
    FROM updates
    WHERE source_key IS NOT NULL AND reported IS NOT NULL
    GROUP BY ALL
) USING (window_start_ms)
