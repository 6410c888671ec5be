"""Feed ingestion: reading, decoding, quarantining rejects, archiving and mirroring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import SOURCE_ADDRESS, SOURCE_TOPIC
from thermopeak.functions.payloads import message_text
from thermopeak.jobs import quarantine
from thermopeak.jobs.archive_upkeep import keep_up
from thermopeak.jobs.feed_conversion import bridge_queue, merge_backlog
from thermopeak.operators import readings
from thermopeak.operators.repeats import count_distinct_ids, deduplicate_rows
from thermopeak.plans.places import Places
from thermopeak.session import resolve_work_folder
from thermopeak.sources.feeds import (
    filter_by_address,
    filter_by_topic,
    read_table,
    table_path,
)
from thermopeak.sources.tables import Log, overwrite_table
from thermopeak.streaming import copies
from thermopeak.streaming.runner import (
    CATCH_UP,
    read_message_stream,
    read_record_stream,
    run_to_files,
)


def _read_source_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_address(
        read_table(spark, data_dir, "queue_messages"), SOURCE_ADDRESS
    )


def _read_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_topic(read_table(spark, data_dir, "topic_records"), SOURCE_TOPIC)


def _total_bytes(first_col: str, second_col: str) -> Column:
    return F.zeroifnull(F.octet_length(first_col)) + F.zeroifnull(
        F.octet_length(second_col)
    )


def _drain_stream(stream: DataFrame, work_dir: str | None) -> DataFrame:
    """Write all available stream data to Parquet and read the output back as a batch."""
    spark = stream.sparkSession
    paths = Places.under(spark, work_dir)
    run_to_files(stream, paths.output, paths.checkpoint, CATCH_UP)
    return spark.read.schema(stream.schema).parquet(paths.output)


def queue_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Subscribe to the temperature address, and return every delivery."""
    stream = read_message_stream(
        spark, table_path(data_dir, "queue_messages"), CATCH_UP
    )
    messages = _drain_stream(filter_by_address(stream, SOURCE_ADDRESS), work_dir)
    return messages.withColumn("body_hex", F.hex("body_bytes")).drop(
        "address", "body_bytes"
    )


def topic_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the temperature topic from the beginning, and return every fetched record as text."""
    stream = read_record_stream(spark, table_path(data_dir, "topic_records"), CATCH_UP)
    decoded = readings.with_record_text(filter_by_topic(stream, SOURCE_TOPIC)).select(
        "partition_id", "record_offset", "record_ts", "sensor_key", "payload_text"
    )
    return _drain_stream(decoded, work_dir)


def decode_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write deduplicated queue messages with their payload text, reading and status."""
    decoded = readings.decode_messages(
        read_table(spark, data_dir, "queue_messages")
    ).select("message_id", "address", "arrived_at", "payload_text", "reading", "status")
    deduplicated = deduplicate_rows(decoded, "message_id")
    return overwrite_table(
        deduplicated, f"{resolve_work_folder(spark, work_dir)}/queue_readings"
    )


def parse_topic_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write deduplicated temperature topic records with their sensor key, reading and status."""
    columns = ("record_ts", "sensor_key", "payload_text", "reading", "status")
    decoded = readings.decode_records(_read_source_records(spark, data_dir))
    deduplicated = deduplicate_rows(
        decoded.select("partition_id", "record_offset", *columns), "record_offset"
    )
    return overwrite_table(
        deduplicated, f"{resolve_work_folder(spark, work_dir)}/topic_readings"
    )


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct payload sent to the temperature address and count its deliveries."""
    by_payload = _read_source_messages(spark, data_dir).groupBy(
        message_text().alias("payload_text")
    )
    return readings.parse_readings(by_payload.agg(F.count("*").alias("deliveries")))


def drop_unsupported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated temperature messages, excluding unsupported and malformed bodies."""
    valid, _ = readings.split_rejects(
        readings.decode_messages(_read_source_messages(spark, data_dir))
    )
    return deduplicate_rows(
        valid.select("message_id", "body_kind", "reading"), "message_id"
    )


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the topic's readings to a single key, as the topic job does."""
    rekeyed = readings.rekey(
        readings.extract_topic_readings(read_table(spark, data_dir, "topic_records"))
    )
    records = rekeyed.select("partition_id", "record_offset", "sensor_key", "reading")
    return deduplicate_rows(records, "record_offset")


def reject_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split both feeds into accepted and quarantine tables, and return the quarantined rows."""
    output_dir = resolve_work_folder(spark, work_dir)
    validated = quarantine.validate_messages(
        _read_source_messages(spark, data_dir)
    ).unionByName(
        quarantine.validate_records(_read_source_records(spark, data_dir)),
        allowMissingColumns=True,
    )
    quarantine.write_accepted(validated, f"{output_dir}/accepted")
    rejected = quarantine.write_rejected(validated, f"{output_dir}/quarantine")
    return rejected.select(
        "feed", "partition_id", "source_id", "reason", "payload_size"
    )


def reject_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store maxima and rejects, replay the repairable rejects, and return the corrected windows."""
    maxima_store = quarantine.RepairedMaxima(
        spark, resolve_work_folder(spark, work_dir)
    )
    maxima_store.take_in(_read_source_messages(spark, data_dir))
    maxima_store.replay()
    return maxima_store.corrections()


def queue_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the whole queue, and summarize the archive per address and day."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    copies.run_queue_archive(spark, source, paths.output, paths.checkpoint)
    archived = copies.read_archive(spark, paths.output).withColumns(
        {"deliveries": F.lit(1), "body_size": _total_bytes("body_text", "body_bytes")}
    )
    keys = ["address", "utc_day"]
    totals = count_distinct_ids(
        archived, keys, ["message_id"], deliveries=F.sum, body_size=F.sum
    )
    return totals.select(
        *keys, "deliveries", F.col("count").alias("messages"), "body_size"
    )


def archive_upkeep(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    retention_days: int = 2,
) -> DataFrame:
    """Archive the queue, compact completed days, and downsample days past retention to maxima."""
    source = table_path(data_dir, "queue_messages")
    paths = Places.under(spark, work_dir)
    copies.run_queue_archive(spark, source, paths.output, paths.checkpoint)
    return keep_up(spark, paths.output, retention_days)


def topic_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror all topics without duplicates, and summarize the mirror per partition."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    copies.run_topic_mirror(spark, source, paths.output, paths.checkpoint)
    mirrored = Log(spark, paths.output).read()
    return mirrored.groupBy("topic", "partition_id").agg(
        F.count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.sum(_total_bytes("record_key", "record_value")).alias("stored_size"),
    )


def topic_backlog_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the topic's partitions into one feed so that no partition expires another's readings."""
    source = table_path(data_dir, "topic_records")
    output = f"{resolve_work_folder(spark, work_dir)}/feed"
    merged = merge_backlog(spark, source, output)
    return merged.select(
        "partition_id", "record_offset", "partition_time", "replay_no", "expired"
    )


def queue_to_topic_bridge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, partitions: int = 8
) -> DataFrame:
    """Write deduplicated queue messages as keyed topic records that the topic job can read."""
    table_paths = (
        table_path(data_dir, name) for name in ("queue_messages", "publishers")
    )
    output = f"{resolve_work_folder(spark, work_dir)}/records"
    return bridge_queue(spark, *table_paths, output, partitions=partitions).select(
        "message_id",
        "topic",
        "partition_id",
        "record_offset",
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
        "record_ts",
    )
