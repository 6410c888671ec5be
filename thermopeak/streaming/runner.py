"""Start streaming queries with an available-now or processing-time trigger."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermopeak.sources.feeds import stream_feed
from thermopeak.sources.files import Folder


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and lateness settings for a streaming job.

    Attributes:
        every: the trigger interval, such as ``"1 second"``. If set, the job keeps running after its
            function returns. By default it processes the available data and returns once stopped.
        files_per_batch: splits a backlog into micro-batches by file count instead of by size.
        disorder_ms: how far a file that has not landed yet may lag behind the latest arrival. Jobs
            that depend on arrival order delay their results by this amount. Files already in the
            backlog need no allowance, regardless of their order.
        mb_per_core: the micro-batch size limit in MB per core; 0 for no limit.
    """

    every: str | None = None
    files_per_batch: int | None = None
    disorder_ms: int = 0
    mb_per_core: int = 64


CATCH_UP = StreamConfig()
LIVE = StreamConfig(every="1 second", mb_per_core=0)


def read_feed_stream(
    spark: SparkSession, source: str, table: str, pace: StreamConfig
) -> DataFrame:
    """Read the files under ``source`` as a stream, using the declared schema of ``table``."""
    return stream_feed(spark, source, table, pace.files_per_batch, pace.mb_per_core)


def read_message_stream(
    spark: SparkSession, source: str, pace: StreamConfig
) -> DataFrame:
    """Read the queue messages under ``source`` as a stream."""
    return read_feed_stream(spark, source, "queue_messages", pace)


def read_record_stream(
    spark: SparkSession, source: str, pace: StreamConfig
) -> DataFrame:
    """Read the topic records under ``source`` as a stream."""
    return read_feed_stream(spark, source, "topic_records", pace)


def claim_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Create a job's output directory, raising if it is non-empty and the checkpoint is new.

    A new checkpoint restarts batch IDs at 0, so the sink would treat new batches as replays and
    silently skip them.
    """
    folder = Folder(spark, output)
    if not Folder(spark, checkpoint).has("metadata") and folder.names():
        raise ValueError(
            f"{output} is not empty, and {checkpoint} is not its checkpoint."
        )
    folder.create()


def start_query(
    writer: DataStreamWriter, checkpoint: str, pace: StreamConfig
) -> StreamingQuery:
    """Start a query, blocking until it terminates unless a trigger interval is set."""
    writer = writer.option("checkpointLocation", checkpoint)
    if pace.every:
        return writer.trigger(processingTime=pace.every).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def stop_between_batches(query: StreamingQuery, patience_seconds: float = 20) -> None:
    """Stop a query gracefully, waiting up to ``patience_seconds`` for the current batch to finish.

    An interrupted batch is replayed on restart.
    """
    deadline = time.monotonic() + patience_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.02)
    query.stop()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    checkpoint: str,
    pace: StreamConfig,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` per micro-batch. The last one may be replayed."""
    claim_output(stream.sparkSession, output, checkpoint)
    return start_query(stream.writeStream.foreachBatch(process_batch), checkpoint, pace)


def run_to_files(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    pace: StreamConfig,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once semantics."""
    claim_output(stream.sparkSession, output, checkpoint)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output)
        .partitionBy(*partition_by)
    )
    return start_query(writer, checkpoint, pace)
