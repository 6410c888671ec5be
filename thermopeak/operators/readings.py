"""Extract readings from queue messages and topic records.

These transforms are stateless and row-wise, so they work on both batch and streaming DataFrames.
They keep duplicate deliveries: duplicates do not affect a maximum, and operators that count rows
deduplicate after pruning unused columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import (
    PLAUSIBLE_RANGE,
    POOLED_KEY,
    SOURCE_ADDRESS,
    SOURCE_TOPIC,
)
from thermopeak.functions.payloads import (
    has_supported_body,
    is_integer,
    message_text,
    parse_reading,
    utf8_text,
)
from thermopeak.sources.feeds import filter_by_address, filter_by_topic
from thermopeak.sources.schemas import RECORD_ORDER


def parse_readings(
    df: DataFrame,
    text_col: str = "payload_text",
    strict: bool = False,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Parse ``text_col`` into ``reading``, which is null if the text is not a valid reading.

    In strict mode, an invalid row fails the job instead, with an error that includes its
    ``identity`` columns and its text.
    """
    reading = parse_reading(F.col(text_col))
    if strict:
        error_context = F.to_json(
            F.struct(*identity, text_col), {"ignoreNullFields": "false"}
        )
        reading = F.coalesce(
            reading, F.raise_error(F.concat(F.lit("Not a reading: "), error_context))
        )
    return df.withColumn("reading", reading)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``payload_text``, ``reading`` and a ``status`` of ok, malformed or unsupported."""
    with_text = messages.withColumn("payload_text", message_text())
    status = (
        F.when(~has_supported_body(), "unsupported")
        .when(F.col("reading").isNull(), "malformed")
        .otherwise("ok")
    )
    return parse_readings(with_text).withColumn("status", status)


def with_record_text(records: DataFrame) -> DataFrame:
    """Decode each record's key and value as UTF-8 into ``sensor_key`` and ``payload_text``."""
    return records.withColumns(
        {
            "sensor_key": utf8_text(F.col("record_key")),
            "payload_text": utf8_text(F.col("record_value")),
        }
    )


def decode_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add the decoded key and value, ``reading`` and a ``status`` of ok, malformed or untimed."""
    identity = ["topic", "partition_id", "record_offset"]
    status = (
        F.when(F.col("reading").isNull(), "malformed")
        .when(F.col("record_ts").isNull(), "untimed")
        .otherwise("ok")
    )
    parsed = parse_readings(with_record_text(records), strict=strict, identity=identity)
    return parsed.withColumn("status", status)


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into valid and rejected DataFrames."""
    is_valid = F.col("status") == "ok"
    return decoded.filter(is_valid), decoded.filter(~is_valid)


def filter_valid_readings(df: DataFrame, text_col: Column) -> DataFrame:
    """Keep rows whose text is a valid reading, and add the parsed ``reading``."""
    return (
        df.filter(is_integer(text_col))
        .withColumn("reading", text_col.try_cast("int"))
        .filter(F.col("reading").isNotNull())
    )


def extract_queue_readings(
    messages: DataFrame, address: str = SOURCE_ADDRESS, strict: bool = False
) -> DataFrame:
    """Return ``message_id``, ``publisher_id``, ``arrived_at`` and ``reading`` for one address.

    Strict mode fails on a malformed payload. Messages with unsupported bodies are always dropped.
    """
    messages = filter_by_address(messages, address)
    if strict:
        with_text = messages.filter(has_supported_body()).withColumn(
            "payload_text", message_text()
        )
        readings = parse_readings(
            with_text, strict=True, identity=["address", "message_id"]
        )
    else:
        readings = filter_valid_readings(messages, message_text())
    return readings.select("message_id", "publisher_id", "arrived_at", "reading")


def drop_anonymous(messages: DataFrame) -> DataFrame:
    """Drop messages or readings with a null ``publisher_id``."""
    return messages.filter(F.col("publisher_id").isNotNull())


def extract_publisher_readings(
    messages: DataFrame, address: str = SOURCE_ADDRESS
) -> DataFrame:
    """Return the queue readings that have a known publisher."""
    return drop_anonymous(extract_queue_readings(messages, address))


def extract_topic_readings(
    records: DataFrame, topic: str = SOURCE_TOPIC, strict: bool = False
) -> DataFrame:
    """Return one topic's timestamped readings, with their arrival order columns and original text.

    Strict mode fails on a malformed value. Records without a timestamp are always dropped.
    """
    records = filter_by_topic(records, topic)
    if strict:
        readings, _ = split_rejects(decode_records(records, strict=True))
    else:
        timestamped = with_record_text(records.filter(F.col("record_ts").isNotNull()))
        readings = filter_valid_readings(timestamped, F.col("payload_text"))
    return readings.select(
        *RECORD_ORDER, "record_ts", "sensor_key", "payload_text", "reading"
    )


def extract_sensor_readings(
    records: DataFrame, topic: str = SOURCE_TOPIC, strict: bool = False
) -> DataFrame:
    """Return the topic readings that have a non-null ``sensor_key``."""
    return extract_topic_readings(records, topic, strict).filter(
        F.col("sensor_key").isNotNull()
    )


def rekey(readings: DataFrame, key: str = POOLED_KEY) -> DataFrame:
    """Assign the same ``sensor_key`` to all readings."""
    return readings.withColumn("sensor_key", F.lit(key))


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Drop readings outside the range that a working sensor can produce."""
    return readings.filter(F.col("reading").between(*PLAUSIBLE_RANGE))
