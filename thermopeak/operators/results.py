"""Encode maxima as queue messages and topic records for consumers, and decode them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import (
    REPORT_FORMAT,
    RESULT_ADDRESS,
    RESULT_TOPIC,
    SOURCE_ADDRESS,
    WINDOW_MS,
)
from thermopeak.functions.payloads import (
    DATA_BODY,
    VALUE_BODY,
    encode_reading,
    has_supported_body,
    parse_reading,
    utf8_text,
)
from thermopeak.functions.window_keys import key_name, key_window_start, pack_window_key
from thermopeak.operators.ordered import MAX, agg_preceding, scan
from thermopeak.operators.readings import filter_valid_readings
from thermopeak.sources.schemas import RECORD_ORDER


def result_address(source_address: Column) -> Column:
    """Return the address that a source address's maxima are published to."""
    per_source_address = F.concat(F.lit(f"{RESULT_ADDRESS}/"), source_address)
    return F.when(source_address == SOURCE_ADDRESS, RESULT_ADDRESS).otherwise(
        per_source_address
    )


def encode_results(
    maxima: DataFrame, address: Column | str = RESULT_ADDRESS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Encode each maximum as a queue message whose data body is decimal text.

    The window start is used as the message ID within its address, and the window end as the arrival
    time, so reruns publish identical messages. Other columns are kept as message properties.
    """
    start = F.col("window_start_ms")
    return maxima.withColumns(
        {
            "message_id": start,
            "address": F.lit(address),
            "arrived_at": F.timestamp_millis(start + size_ms),
            "publisher_id": F.lit(None).cast("long"),
            "body_kind": F.lit(DATA_BODY),
            "body_text": F.lit(None).cast("string"),
            "body_bytes": encode_reading(F.col("max_reading")),
        }
    ).drop("max_reading")


def parse_published_max() -> Column:
    """Parse ``max_reading`` from a result message's data body."""
    return parse_reading(F.col("body_bytes").cast("string")).alias("max_reading")


def decode_results(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each result message as a receiver would, into ``outcome`` and ``shown_text``.

    Value bodies are shown as is, data bodies only if numeric, and other body kinds are discarded.
    """
    body_kind = F.col("body_kind")
    shown_text = F.when(body_kind == VALUE_BODY, F.col("body_text")).when(
        body_kind == DATA_BODY, parse_published_max().cast("string")
    )
    outcome = (
        F.when(~has_supported_body(), "discarded")
        .when((body_kind == DATA_BODY) & F.col("shown_text").isNull(), "malformed")
        .otherwise("shown")
    )
    return messages.withColumn("shown_text", shown_text).select(
        "message_id",
        "arrived_at",
        outcome.alias("outcome"),
        "shown_text",
        *passthrough_cols,
    )


def format_report_line() -> Column:
    """Format a received maximum as a human-readable ``report_line``."""
    return F.format_string(REPORT_FORMAT, "shown_text").alias("report_line")


def encode_updates(maxima: DataFrame, topic: str = RESULT_TOPIC) -> DataFrame:
    """Add ``topic``, a windowed ``record_key`` and ``max_text`` encoded as ``record_value``."""
    return maxima.withColumns(
        {
            "topic": F.lit(topic),
            "record_key": pack_window_key(
                F.col("sensor_key"), F.col("window_start_ms")
            ),
            "record_value": F.col("max_text").cast("binary"),
        }
    )


def printable_record_columns() -> list[Column]:
    """Return a result record's ``topic``, ``key_hex`` and ``max_text`` as string columns."""
    return [
        F.col("topic"),
        F.hex("record_key").alias("key_hex"),
        F.col("record_value").cast("string").alias("max_text"),
    ]


def decode_updates(records: DataFrame) -> DataFrame:
    """Add ``source_key``, ``window_start_ms``, ``value_text`` and the ``status`` of the key."""
    key = F.col("record_key")
    has_valid_key = F.col("source_key").isNotNull()
    start = key_window_start(key)
    status = (
        F.when(has_valid_key, "ok")
        .when(key.isNull(), "no_key")
        .when(start.isNull(), "short")
        .otherwise("not_utf8")
    )
    return records.withColumn("source_key", key_name(key)).withColumns(
        {
            "window_start_ms": F.when(has_valid_key, start),
            "value_text": utf8_text(F.col("record_value")),
            "status": status,
        }
    )


def decode_valid_updates(records: DataFrame) -> DataFrame:
    """Decode result topic records and keep those with a valid key."""
    return decode_updates(records).filter(F.col("source_key").isNotNull())


def extract_reported_maxima(records: DataFrame) -> DataFrame:
    """Return the result topic records that have a valid key and a numeric value (``reading``)."""
    updates = filter_valid_readings(decode_valid_updates(records), F.col("value_text"))
    return updates.select(*RECORD_ORDER, "source_key", "window_start_ms", "reading")


def find_regressions(records: DataFrame) -> DataFrame:
    """Find updates lower than an earlier update for the same key, e.g. after state loss."""
    updates = scan(
        extract_reported_maxima(records),
        ["window_start_ms", "source_key"],
        RECORD_ORDER,
        earlier_max=agg_preceding(MAX, "reading"),
    )
    return updates.filter(F.col("reading") < F.col("earlier_max")).select(
        "partition_id",
        "record_offset",
        "source_key",
        "window_start_ms",
        F.col("reading").alias("reported"),
        "earlier_max",
        (F.col("earlier_max").cast("long") - F.col("reading")).alias("shortfall"),
    )


def compute_overall_max(
    local_maxima: DataFrame, remote_records: DataFrame
) -> DataFrame:
    """Return the local, remote and overall maximum for each window."""
    local = local_maxima.withColumnRenamed("max_reading", "local_max")
    remote = (
        extract_reported_maxima(remote_records)
        .groupBy("window_start_ms")
        .agg(
            F.max("reading").alias("remote_max"),
            F.count_distinct("source_key").alias("sources"),
        )
    )
    return local.join(remote, "window_start_ms", "full").select(
        "window_start_ms",
        "local_max",
        "remote_max",
        F.greatest("local_max", "remote_max").alias("overall_max"),
        F.zeroifnull("sources").alias("remote_sources"),
    )
