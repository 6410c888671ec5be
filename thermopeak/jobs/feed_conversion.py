"""Convert queue history or a fetched topic backlog into an input feed for the topic job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import (
    RETENTION_MS,
    SOURCE_ADDRESS,
    SOURCE_TOPIC,
    TOPIC_WINDOW_MS,
)
from thermopeak.operators.lateness import is_past_deadline
from thermopeak.operators.offsets import with_replay_order, messages_to_records
from thermopeak.operators.readings import filter_valid_readings
from thermopeak.sources.feeds import filter_by_address, filter_by_topic, read_feed
from thermopeak.sources.tables import Log, overwrite_table


def bridge_queue(
    spark: SparkSession,
    source: str,
    publishers: str,
    output: str,
    address: str = SOURCE_ADDRESS,
    topic: str = SOURCE_TOPIC,
    partitions: int = 8,
) -> DataFrame:
    """Append new queue messages to ``output`` as keyed records and return all its records.

    Offsets continue from each partition's end offset. The number of ``partitions`` cannot change
    between runs, because keys would map to different partitions.
    """
    output_log = Log(spark, output)
    messages = read_feed(spark, source, "queue_messages")
    messages = filter_by_address(messages, address)
    latest_version = output_log.latest()
    if latest_version is not None:
        if output_log.note(latest_version) != partitions:
            raise ValueError(
                f"{output} has {output_log.note(latest_version)} partitions, not {partitions}."
            )
        messages = messages.join(
            output_log.read().select("message_id"), "message_id", "left_anti"
        )

    publishers_df = read_feed(spark, publishers, "publishers")
    records = messages_to_records(messages, publishers_df, topic, partitions)
    if latest_version is None:
        output_log.append(0, records, note=partitions)
    elif not records.isEmpty():
        end_offsets = F.broadcast(output_log.read().groupBy("partition_id").count())
        offset = F.col("record_offset") + F.zeroifnull("count")
        rebased_records = records.join(end_offsets, "partition_id", "left").withColumn(
            "record_offset", offset
        )
        output_log.append(
            latest_version + 1, rebased_records.select(records.columns), note=partitions
        )
    return output_log.read()


def merge_backlog(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = SOURCE_TOPIC,
    size_ms: int = TOPIC_WINDOW_MS,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Merge the partitions of a backlog without arrival times into one feed for the topic job.

    Each reading's arrival time is set to its ``partition_time``, so partitions stay aligned in time
    and a reading's ``expired`` flag depends only on its own partition. A rerun overwrites the table
    at ``output``; use its latest ``commit`` directory as the feed.
    """
    records = filter_by_topic(read_feed(spark, source, "topic_records"), topic).drop(
        "arrived_at"
    )
    timestamped_records = records.dropna(subset="record_ts")
    readings = filter_valid_readings(
        timestamped_records, F.col("record_value").cast("string")
    )
    partition_time = F.col("partition_time")
    replay_df = with_replay_order(readings.drop("reading")).withColumns(
        {
            "arrived_at": partition_time,
            "expired": is_past_deadline(partition_time, size_ms, retention_ms),
        }
    )
    return overwrite_table(replay_df, output)
