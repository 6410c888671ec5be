WITH messages AS (
    -- Each queue message once, with its text and, if that is a 32-bit integer, its reading.
    SELECT *,
           CASE WHEN regexp_full_match(payload_text, '[+-]?[0-9]+')
                THEN try_cast(payload_text AS INTEGER) END AS reading,
           floor(epoch_us(arrived_at) / 5000000)::BIGINT * 5000 AS window_start_ms,
           floor(epoch_us(arrived_at) / 60000000)::BIGINT * 60000 AS minute_start_ms,
           floor(epoch_us(arrived_at) / 3600000000)::BIGINT * 3600000 AS hour_start_ms,
           make_timestamp(epoch_us(arrived_at))::DATE AS utc_day
    FROM (
        SELECT DISTINCT *,
               epoch_us(arrived_at) AS arrived_us,
               CASE body_kind WHEN 'value' THEN body_text
                              WHEN 'data' THEN try(decode(body_bytes)) END AS payload_text
        FROM queue_messages
    )
),
queue_readings AS (
    SELECT * FROM messages WHERE address = 'temperature' AND reading IS NOT NULL
),
publisher_readings AS (
    SELECT * FROM queue_readings WHERE publisher_id IS NOT NULL
),
publisher_maxima AS (
    SELECT publisher_id, window_start_ms, utc_day, max(reading) AS max_reading, count(*) AS readings
    FROM publisher_readings
    GROUP BY ALL
),
zoned_readings AS (
    SELECT * FROM publisher_readings JOIN publishers USING (publisher_id) JOIN zones USING (zone_id)
),
records AS (
    -- Each topic record once, with its key and value as text.
    SELECT *,
           CASE WHEN regexp_full_match(payload_text, '[+-]?[0-9]+')
                THEN try_cast(payload_text AS INTEGER) END AS reading
    FROM (
        SELECT DISTINCT *,
               epoch_us(arrived_at) AS arrived_us,
               floor(epoch_us(record_ts) / 1000)::BIGINT AS record_ms,
               try(decode(record_key)) AS sensor_key,
               try(decode(record_value)) AS payload_text
        FROM topic_records
    )
),
topic_readings AS (
    -- The clock is the greatest record time among earlier arrivals.
    SELECT *,
           floor(record_ms / 5000000)::BIGINT * 5000000 AS window_start_ms,
           floor(record_ms / 5000)::BIGINT * 5000 AS short_window_ms,
           row_number() OVER arrivals AS arrival_no,
           max(record_ms) OVER (arrivals ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM records
    WHERE topic = 'kafka.temperature' AND reading IS NOT NULL AND record_ts IS NOT NULL
    WINDOW arrivals AS (ORDER BY arrived_at, partition_id, record_offset)
),
sensor_readings AS (
    SELECT * REPLACE (
        max(record_ms) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS clock_ms
    )
    FROM topic_readings
    WHERE sensor_key IS NOT NULL
),
retained_readings AS (
    SELECT *
    FROM topic_readings
    WHERE clock_ms IS NULL OR clock_ms < window_start_ms + 5000000 + 86400000
),
updates AS (
    -- Each remote update once, with its key unpacked.
    SELECT *,
           CASE WHEN source_key IS NOT NULL
                THEN unhex(right(hex(record_key), 16))::BIT::BIGINT END AS window_start_ms,
           CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+')
                THEN try_cast(value_text AS INTEGER) END AS reported,
           row_number() OVER (ORDER BY arrived_at, partition_id, record_offset) AS arrival_no
    FROM (
        SELECT DISTINCT *,
               CASE WHEN octet_length(record_key) >= 8
                    THEN try(decode(unhex(left(hex(record_key), -16)))) END AS source_key,
               try(decode(record_value)) AS value_text
        FROM remote_updates
    )
)
