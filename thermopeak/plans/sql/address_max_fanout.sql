SELECT CASE address WHEN 'temperature' THEN 'max' ELSE 'max/' || address END AS result_address,
       window_start_ms, hex(encode(max(reading)::VARCHAR)) AS body_hex
FROM messages
WHERE address <> 'max' AND reading IS NOT NULL
GROUP BY ALL
