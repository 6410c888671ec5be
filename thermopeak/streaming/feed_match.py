"""Reconcile the feeds to identify queue readings that also reached the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import SOURCE_ADDRESS, SOURCE_TOPIC
from thermopeak.functions.times import MICROS_PER_MS, SECOND_MS
from thermopeak.operators.joins import join_dimension
from thermopeak.operators.readings import (
    filter_valid_readings,
    extract_publisher_readings,
    with_record_text,
)
from thermopeak.operators.spans import compute_trailing_totals
from thermopeak.operators.traffic import get_sensor_keys
from thermopeak.sources.arrival_log import ArrivalLog
from thermopeak.sources.feeds import filter_by_topic, read_feed
from thermopeak.sources.tables import Table
from thermopeak.streaming.runner import (
    CATCH_UP,
    StreamConfig,
    read_message_stream,
    read_record_stream,
    run_batches,
)

_JOIN_KEYS = ["sensor_key", "reading"]


def count_topic_matches(readings: DataFrame, tolerance_us: int) -> DataFrame:
    """Return queue readings that match topic readings, with the match count in ``twins``.

    A match has the same sensor and value, and an arrival time within ``tolerance_us`` in either
    direction. Matches are counted without materializing the pairs.
    """
    is_from_queue = F.col("from_queue")
    totals = compute_trailing_totals(
        readings,
        _JOIN_KEYS,
        identity=["partition_id", "source_id"],
        time=F.unix_micros("arrived_at")
        + F.when(is_from_queue, tolerance_us).otherwise(0),
        length=2 * tolerance_us + 1,
        is_event=~is_from_queue,
        is_probe=is_from_queue,
    )
    return totals.filter(F.col("span_events") > 0).select(
        F.col("source_id").alias("message_id"),
        "arrived_at",
        *_JOIN_KEYS,
        F.col("span_events").alias("twins"),
    )


def run_feed_match(
    spark: SparkSession,
    queue_source: str,
    topic_source: str,
    output: str,
    checkpoint: str,
    publishers: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    topic: str = SOURCE_TOPIC,
    tolerance_ms: int = SECOND_MS,
) -> StreamingQuery:
    """Maintain a table of the queue readings that have a match in the topic.

    Readings from both feeds are logged in the checkpoint directory, and each batch recomputes only
    the time ranges it affects. Either feed can therefore lag the other by any amount.
    """
    tolerance_us = tolerance_ms * MICROS_PER_MS
    readings_log = ArrivalLog(spark, f"{checkpoint}/readings")
    table = Table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_log.add(
            batch_id,
            _resolve_sensor_keys(batch_df, read_feed(spark, publishers, "publishers")),
        )
        # A new record affects readings within the tolerance, whose other matches can be twice as
        # far away. Boundary readings may be undercounted, but the merge keeps the highest count.
        matched_df = count_topic_matches(
            readings_log.around(batch_id, 2 * tolerance_us), tolerance_us
        )
        keys = ["message_id", "arrived_at", *_JOIN_KEYS]
        table.merge(batch_id, matched_df, keys, {"twins": F.max})

    readings = _union_feeds(
        extract_publisher_readings(
            read_message_stream(spark, queue_source, pace), address
        ),
        filter_by_topic(read_record_stream(spark, topic_source, pace), topic),
    )
    return run_batches(readings, process_batch, output, checkpoint, pace)


def _union_feeds(queue_readings: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Union readings from both feeds. Queue rows have a publisher; topic rows have a sensor key."""
    queue_df = queue_readings.withColumnRenamed("message_id", "source_id").withColumns(
        {"from_queue": F.lit(True), "partition_id": F.lit(0)}
    )
    topic_df = filter_valid_readings(
        with_record_text(topic_records), F.col("payload_text")
    ).select(
        F.lit(False).alias("from_queue"),
        "partition_id",
        F.col("record_offset").alias("source_id"),
        *_JOIN_KEYS,
        "arrived_at",
    )
    return queue_df.unionByName(topic_df, allowMissingColumns=True)


def _resolve_sensor_keys(readings: DataFrame, publishers: DataFrame) -> DataFrame:
    """Fill missing sensor keys from the publisher dimension and drop unresolved readings."""
    sensor_lookup = get_sensor_keys(publishers).withColumnRenamed(
        "sensor_key", "registered_key"
    )
    return (
        join_dimension(readings, sensor_lookup, "publisher_id", "left")
        .withColumn("sensor_key", F.coalesce("sensor_key", "registered_key"))
        .dropna(subset="sensor_key")
        .drop("publisher_id", "registered_key")
    )
