SELECT message_id, body_kind, reading FROM queue_readings
