SELECT message_id,
       'Received max = '
           || CASE body_kind WHEN 'value' THEN coalesce(body_text, 'null') ELSE reading::VARCHAR END
           || ' °C' AS report_line
FROM messages
WHERE address = 'max' AND (body_kind = 'value' OR reading IS NOT NULL)
