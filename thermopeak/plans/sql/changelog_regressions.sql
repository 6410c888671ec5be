SELECT partition_id, record_offset, source_key, window_start_ms, reported,
       max(reported) OVER (PARTITION BY source_key, window_start_ms ORDER BY arrival_no) AS earlier_max,
       earlier_max::BIGINT - reported AS shortfall
FROM updates
WHERE source_key IS NOT NULL AND reported IS NOT NULL
QUALIFY shortfall > 0
