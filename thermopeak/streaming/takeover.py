"""Resume consumption from the committed offsets of a stopped consumer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import CONSUMER_GROUP, SOURCE_TOPIC, TOPIC_WINDOW_MS
from thermopeak.functions.bitmaps import word_bits, word_index
from thermopeak.functions.folds import build_aggregations
from thermopeak.functions.times import SECOND_MS, window_start
from thermopeak.operators.joins import join_dimension
from thermopeak.operators.offsets import get_committed_offsets
from thermopeak.operators.readings import decode_records
from thermopeak.sources.arrival_log import ArrivalLog
from thermopeak.sources.feeds import filter_by_topic, read_feed
from thermopeak.sources.schemas import RECORD_ORDER
from thermopeak.sources.tables import Table
from thermopeak.streaming.runner import (
    CATCH_UP,
    StreamConfig,
    read_record_stream,
    run_batches,
)

# Duplicates share an arrival time, so they fall into the same log bucket at any granularity.
_ARRIVAL_GRAIN_MS = 30 * SECOND_MS
_WINDOW_KEYS = ["partition_id", "window_start_ms"]
_WINDOW_AGGREGATES = {"first_offset": F.min, "max_reading": F.max}


def run_takeover(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    commits: str,
    pace: StreamConfig = CATCH_UP,
    group: str = CONSUMER_GROUP,
    topic: str = SOURCE_TOPIC,
    size_ms: int = TOPIC_WINDOW_MS,
) -> StreamingQuery:
    """Consume each partition from a group's committed offset, or from its start if there is none.

    Maintains the tables ``output/maxima``, per partition and window, and ``output/positions``,
    whose offsets also advance past rejected records. Committed offsets are read on the first start
    only. For deduplication, consumed offsets are checkpointed as bitmaps of up to 64 per row.
    """
    committed_offsets = get_committed_offsets(
        read_feed(spark, commits, "offset_commits"), group, topic
    )
    start_offsets = (
        Table(spark, f"{checkpoint}/starts").replace(committed_offsets, number=0).read()
    )
    offset_log = ArrivalLog(spark, f"{checkpoint}/consumed")
    maxima_table = Table(spark, f"{output}/maxima")
    positions_table = Table(spark, f"{output}/positions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_pending = F.coalesce(
            F.col("record_offset") >= F.col("next_offset"), F.lit(True)
        )
        pending_df = join_dimension(
            batch_df, start_offsets, "partition_id", "left"
        ).filter(is_pending)
        offset_log.add(batch_id, _build_offset_bitmaps(pending_df, size_ms, batch_id))

        reading_counts = _count_new_readings(offset_log.around(batch_id, 0), batch_id)
        maxima_table.merge(
            batch_id,
            reading_counts,
            _WINDOW_KEYS,
            {"readings": F.sum, **_WINDOW_AGGREGATES},
        )

        next_offsets = (
            offset_log.read([batch_id])
            .select("partition_id", "next_offset")
            .union(start_offsets)
        )
        positions_table.merge(
            batch_id, next_offsets, ["partition_id"], {"next_offset": F.max}
        )

    records = decode_records(
        filter_by_topic(read_record_stream(spark, source, pace), topic)
    )
    return run_batches(
        records.select(*RECORD_ORDER, "record_ts", "reading"),
        process_batch,
        output,
        checkpoint,
        pace,
    )


def _build_offset_bitmaps(records: DataFrame, size_ms: int, batch_id: int) -> DataFrame:
    """Aggregate offsets into bitmaps by partition, window and arrival-time bucket.

    Rejected records have a null window.
    """
    offset = F.col("record_offset")
    window = F.when(F.col("reading").isNotNull(), window_start("record_ts", size_ms))
    arrival_bucket = F.timestamp_millis(window_start("arrived_at", _ARRIVAL_GRAIN_MS))
    return (
        records.withColumns({"window_start_ms": window, "arrived_at": arrival_bucket})
        .groupBy(*_WINDOW_KEYS, "arrived_at", word_index(offset))
        .agg(
            word_bits(offset),
            F.min(offset).alias("first_offset"),
            (F.max(offset) + 1).alias("next_offset"),
            F.max("reading").alias("max_reading"),
        )
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    )


def _count_new_readings(bitmaps: DataFrame, batch_id: int) -> DataFrame:
    """Count the ``readings`` not seen in earlier batches, per partition, window and bitmap word."""
    previous_bits = F.when(F.col("batch_id") < batch_id, F.col("bits")).otherwise(0)
    new_count = F.bit_count(F.bit_or("bits")) - F.bit_count(F.bit_or(previous_bits))
    grouped = bitmaps.dropna(subset="window_start_ms").groupBy(*_WINDOW_KEYS, "word")
    return grouped.agg(
        new_count.alias("readings"), *build_aggregations(_WINDOW_AGGREGATES)
    ).filter("readings > 0")
