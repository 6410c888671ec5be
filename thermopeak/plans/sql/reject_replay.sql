WITH stripped AS (
    SELECT window_start_ms, trim(payload_text, ' ' || chr(9) || chr(10) || chr(13)) AS number
    FROM messages
    WHERE address = 'temperature' AND reading IS NULL
),
floors AS (
    SELECT window_start_ms,
           try_cast(split_part(number, '.', 1) AS BIGINT)::HUGEINT
               - regexp_matches(number, '^-.*\..*[1-9]')::INTEGER AS whole
    FROM stripped
    WHERE regexp_full_match(number, '[+-]?[0-9]+(\.[0-9]+)?')
),
repairs AS (
    SELECT window_start_ms, max(whole)::INTEGER AS new_max, count(*) AS repaired
    FROM floors
    WHERE whole BETWEEN -2147483648 AND 2147483647
    GROUP BY ALL
)
SELECT window_start_ms, old_max, new_max, repaired
FROM repairs
LEFT JOIN (SELECT window_start_ms, max(reading) AS old_max FROM queue_readings GROUP BY ALL)
    USING (window_start_ms)
WHERE old_max IS NULL OR new_max > old_max
