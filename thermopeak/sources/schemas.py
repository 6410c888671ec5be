"""Schemas of the input tables and the sort keys that define their arrival order."""

SCHEMAS = {
    "queue_messages": (
        "message_id BIGINT, address STRING, arrived_at TIMESTAMP, publisher_id BIGINT, "
        "body_kind STRING, body_text STRING, body_bytes BINARY"
    ),
    "topic_records": (
        "record_offset BIGINT, topic STRING, partition_id BIGINT, record_key BINARY, "
        "record_value BINARY, record_ts TIMESTAMP, arrived_at TIMESTAMP"
    ),
    "remote_updates": (
        "record_offset BIGINT, partition_id BIGINT, record_key BINARY, record_value BINARY, "
        "record_ts TIMESTAMP, arrived_at TIMESTAMP"
    ),
    "offset_commits": (
        "commit_id BIGINT, group_name STRING, topic STRING, partition_id BIGINT, "
        "next_offset BIGINT, committed_at TIMESTAMP"
    ),
    "publishers": "publisher_id BIGINT, sensor_key STRING, protocol STRING, zone_id BIGINT",
    "zones": "zone_id BIGINT, parent_id BIGINT, zone_name STRING, limit_c INT",
    "inspections": (
        "inspection_id BIGINT, publisher_id BIGINT, from_ts TIMESTAMP, to_ts TIMESTAMP, "
        "verdict STRING"
    ),
    "addresses": (
        "address STRING, "
        "spec STRUCT<store_and_forward: BOOLEAN, multicast: BOOLEAN, flavor: STRING>"
    ),
}

# Unique key of a record within a topic.
RECORD_IDENTITY = ("partition_id", "record_offset")

# Arrival order within the queue and within a topic. Rows equal in these columns are duplicates.
MESSAGE_ORDER = ("arrived_at", "message_id")
RECORD_ORDER = ("arrived_at", *RECORD_IDENTITY)
ARRIVAL_ORDERS = {"queue_messages": MESSAGE_ORDER, "topic_records": RECORD_ORDER}
