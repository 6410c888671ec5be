"""Plans that encode, publish and decode results as queue messages and topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import RESULT_ADDRESS, TOPIC_WINDOW_MS, WINDOW_MS
from thermopeak.functions.payloads import message_text
from thermopeak.operators import results
from thermopeak.operators.maxima import (
    keyed_window_max,
    max_changelog,
    window_max,
    with_window_end,
)
from thermopeak.operators.readings import (
    filter_valid_readings,
    extract_queue_readings,
    rekey,
    extract_sensor_readings,
    extract_topic_readings,
)
from thermopeak.operators.repeats import deduplicate_rows
from thermopeak.plans.places import Places
from thermopeak.session import resolve_work_folder
from thermopeak.sources.feeds import (
    filter_by_address,
    read_table,
    table_path,
    write_messages,
    write_records,
)
from thermopeak.sources.schemas import RECORD_ORDER
from thermopeak.streaming.current import read_compacted, run_compaction


def _build_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = extract_queue_readings(read_table(spark, data_dir, "queue_messages"))
    return results.encode_results(window_max(readings))


def encode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the five-second maxima as messages with an address and a data body."""
    return _build_result_messages(spark, data_dir).select(
        "message_id",
        "address",
        "arrived_at",
        "body_kind",
        F.hex("body_bytes").alias("body_hex"),
    )


def queue_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the five-second maxima to the result address, and decode the written messages."""
    path = f"{resolve_work_folder(spark, work_dir)}/messages"
    written = write_messages(_build_result_messages(spark, data_dir), path)
    return written.select("address", "window_start_ms", results.parse_published_max())


def address_max_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the five-second maxima of every source address to its own result address."""
    queue_messages = read_table(spark, data_dir, "queue_messages")
    source_messages = queue_messages.filter(F.col("address") != RESULT_ADDRESS)
    maxima = window_max(
        filter_valid_readings(source_messages, message_text()), ["address"]
    )
    result_messages = results.encode_results(
        maxima, results.result_address(F.col("address"))
    )
    return write_messages(
        result_messages, f"{resolve_work_folder(spark, work_dir)}/messages"
    ).select(
        F.col("address").alias("result_address"),
        "window_start_ms",
        F.hex("body_bytes").alias("body_hex"),
    )


def decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages at the result address into the report lines a receiver would print."""
    messages = filter_by_address(
        read_table(spark, data_dir, "queue_messages"), RESULT_ADDRESS
    )
    shown_results = results.decode_results(messages).filter(F.col("outcome") == "shown")
    return deduplicate_rows(
        shown_results.select("message_id", results.format_report_line()), "message_id"
    )


def windowed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary key for each sensor and topic window, with its decoded fields."""
    readings = extract_sensor_readings(read_table(spark, data_dir, "topic_records"))
    records = results.encode_updates(keyed_window_max(readings, TOPIC_WINDOW_MS))
    return results.decode_updates(records).select(
        F.hex("record_key").alias("key_hex"), "source_key", "window_start_ms"
    )


def topic_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the result topic from stored records, including all late ones, and read it back."""
    readings = rekey(
        extract_topic_readings(read_table(spark, data_dir, "topic_records"))
    )
    updates = results.encode_updates(max_changelog(readings, TOPIC_WINDOW_MS))
    records = updates.select(
        "topic", "record_key", "record_value", "record_ts", *RECORD_ORDER
    )
    written = write_records(records, f"{resolve_work_folder(spark, work_dir)}/records")
    return written.select(
        "partition_id", "record_offset", *results.printable_record_columns()
    )


def topic_max_five_seconds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reprocess the topic with five-second windows, and publish one final record per window."""
    readings = rekey(
        extract_topic_readings(read_table(spark, data_dir, "topic_records"))
    )
    updates = results.encode_updates(keyed_window_max(readings, WINDOW_MS))
    records = updates.select("topic", "record_key", "record_value")
    written = write_records(records, f"{resolve_work_folder(spark, work_dir)}/records")
    return written.select(*results.printable_record_columns())


def decode_windowed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the windowed keys of updates published by remote installations."""
    decoded = results.decode_updates(read_table(spark, data_dir, "remote_updates"))
    columns = ("status", "source_key", "window_start_ms", "window_end_ms", "value_text")
    windows = with_window_end(decoded, TOPIC_WINDOW_MS)
    return deduplicate_rows(
        windows.select("partition_id", "record_offset", *columns), "record_offset"
    )


def changelog_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact remote installations' updates to the latest value per key, applying tombstones."""
    source = table_path(data_dir, "remote_updates")
    paths = Places.under(spark, work_dir)
    run_compaction(spark, source, paths.output, paths.checkpoint)
    return read_compacted(spark, paths.output)
