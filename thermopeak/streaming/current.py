"""Streaming jobs that maintain a table by upserting each micro-batch into it.

Max and latest-value aggregations are order-independent and idempotent, so these jobs need no
watermark and drop no late data. The target table is their only state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import SOURCE_ADDRESS, SOURCE_TOPIC, WINDOW_MS
from thermopeak.functions.times import window_start
from thermopeak.operators.readings import (
    filter_valid_readings,
    extract_publisher_readings,
    extract_queue_readings,
    extract_sensor_readings,
)
from thermopeak.operators.results import decode_valid_updates
from thermopeak.operators.zones import join_publisher_zones, compute_zone_window_max
from thermopeak.sources.feeds import filter_by_topic, read_feed
from thermopeak.sources.schemas import RECORD_ORDER
from thermopeak.sources.tables import Table
from thermopeak.streaming.runner import (
    CATCH_UP,
    StreamConfig,
    read_message_stream,
    read_feed_stream,
    read_record_stream,
    run_batches,
)


def _make_max_upsert(
    table: Table, keys: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` function that upserts the per-key maximum of each non-key column."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = {name: F.max for name in batch_df.columns if name not in keys}
        table.merge(batch_id, batch_df, keys, aggregates)

    return process_batch


def run_latest_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    topic: str = SOURCE_TOPIC,
) -> StreamingQuery:
    """Maintain a table of each sensor's latest temperature and all-time maximum."""
    readings = extract_sensor_readings(
        read_record_stream(spark, source, pace), topic
    ).select(
        "sensor_key",
        F.struct("record_ts", *RECORD_ORDER, "reading").alias("latest"),
        F.col("reading").alias("max_reading"),
    )
    process_batch = _make_max_upsert(Table(spark, output), ["sensor_key"])
    return run_batches(readings, process_batch, output, checkpoint, pace)


def read_latest_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the current snapshot of the table maintained by ``run_latest_readings``."""
    sensors = Table(spark, output).read()
    return sensors.select(
        "sensor_key",
        F.col("latest.reading").alias("latest_reading"),
        F.col("latest.record_ts").alias("latest_ts"),
        "max_reading",
    )


def run_zone_max(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    publishers: str,
    zones: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    size_ms: int = WINDOW_MS,
) -> StreamingQuery:
    """Maintain a table of each zone's window maxima for comparison with its limit.

    Dimension tables are reloaded for every batch, so changes to them need no restart. Each window
    is compared with the limit in effect when it last received a reading.
    """
    upsert = _make_max_upsert(Table(spark, output), ["zone_id", "window_start_ms"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        publisher_zones = join_publisher_zones(
            read_feed(spark, publishers, "publishers"), read_feed(spark, zones, "zones")
        )
        limit = F.struct(
            F.lit(batch_id).cast("long").alias("batch_id"), "limit_c"
        ).alias("latest")
        upsert(
            compute_zone_window_max(batch_df, publisher_zones, size_ms)
            .select("*", limit)
            .drop("limit_c"),
            batch_id,
        )

    readings = extract_publisher_readings(
        read_message_stream(spark, source, pace), address
    ).drop("message_id")
    return run_batches(readings, process_batch, output, checkpoint, pace)


def read_zone_max(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by ``run_zone_max`` and flag windows that exceed their limit."""
    over_limit = F.col("max_reading") > F.col("latest.limit_c")
    return (
        Table(spark, output).read().withColumn("over_limit", over_limit).drop("latest")
    )


def run_both_feeds_max(
    spark: SparkSession,
    queue_source: str,
    topic_source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    topic: str = SOURCE_TOPIC,
    size_ms: int = WINDOW_MS,
) -> StreamingQuery:
    """Maintain a table of window maxima across the queue and topic, even if either feed lags."""

    def select_windowed_readings(readings: DataFrame, alias: str) -> DataFrame:
        return readings.select(
            window_start("arrived_at", size_ms), F.col("reading").alias(alias)
        )

    queue_df = extract_queue_readings(
        read_message_stream(spark, queue_source, pace), address
    )
    records = filter_by_topic(read_record_stream(spark, topic_source, pace), topic)
    topic_df = filter_valid_readings(records, F.col("record_value").cast("string"))
    combined_df = (
        select_windowed_readings(queue_df, "queue_max")
        .unionByName(
            select_windowed_readings(topic_df, "topic_max"), allowMissingColumns=True
        )
        .withColumn("max_reading", F.coalesce("queue_max", "topic_max"))
    )
    process_batch = _make_max_upsert(Table(spark, output), ["window_start_ms"])
    return run_batches(combined_df, process_batch, output, checkpoint, pace)


def run_compaction(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Compact a result topic into a table of the latest record per windowed key.

    Deletes are retained as tombstones so that an older record in a later batch cannot undo them.
    """
    keys = ["source_key", "window_start_ms"]
    is_deleted = F.col("record_value").isNull().alias("deleted")
    updates = decode_valid_updates(
        read_feed_stream(spark, source, "remote_updates", pace)
    )
    latest_df = updates.select(
        *keys, F.struct(*RECORD_ORDER, is_deleted, "value_text").alias("latest")
    )
    process_batch = _make_max_upsert(Table(spark, output), keys)
    return run_batches(latest_df, process_batch, output, checkpoint, pace)


def read_compacted(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by ``run_compaction``, excluding tombstones."""
    active_df = Table(spark, output).read().filter(~F.col("latest.deleted"))
    return active_df.select(
        "source_key",
        "window_start_ms",
        "latest.value_text",
        F.col("latest.arrived_at").alias("updated_at"),
    )
