WITH history AS (
    SELECT *, median(max_reading::DOUBLE) OVER (PARTITION BY publisher_id) AS baseline
    FROM publisher_maxima
    WHERE utc_day < (SELECT max(utc_day) FROM publisher_maxima)
),
baselines AS (
    SELECT publisher_id, baseline, greatest(median(abs(max_reading - baseline)), 1) AS spread
    FROM history
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT publisher_id, window_start_ms, max_reading, baseline, spread,
       (max_reading - baseline) / spread AS score, abs(score) > 5 AS anomalous
FROM publisher_maxima JOIN baselines USING (publisher_id)
WHERE utc_day = (SELECT max(utc_day) FROM publisher_maxima)
