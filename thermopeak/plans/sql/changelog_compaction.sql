SELECT source_key, window_start_ms, value_text, arrived_at AS updated_at
FROM updates
WHERE source_key IS NOT NULL
QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY source_key, window_start_ms)
    AND record_value IS NOT NULL
