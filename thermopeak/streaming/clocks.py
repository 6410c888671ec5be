"""Processing-time watermarks that close the queue's windows on time even when sensors are idle.

Spark emits a window once the watermark passes its end, and only rows can advance a watermark. The
readings are therefore unioned with *heartbeats*: one row per second containing only a timestamp.
"""

import json
import time
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import SECOND_MS
from thermopeak.sources.tables import Log
from thermopeak.streaming.runner import stop_between_batches


def with_processing_time(readings: DataFrame) -> DataFrame:
    """Timestamp readings with processing time and add heartbeats to advance the watermark."""
    arrival = F.current_timestamp().alias("arrived_at")
    rate_df = readings.sparkSession.readStream.format("rate").load(
        rowsPerSecond=1, numPartitions=1
    )
    combined = readings.withColumn("arrived_at", arrival).unionByName(
        rate_df.select(arrival), True
    )
    return combined.withWatermark("arrived_at", "0 seconds")


def get_first_start_ms(spark: SparkSession, checkpoint: str) -> int:
    """Return when the job with this checkpoint first started, in epoch ms truncated to seconds."""
    start_log = Log(spark, f"{checkpoint}/first_start")
    if start_log.latest() is None:
        start_log.append(
            int(time.time()) * SECOND_MS, spark.range(0, 0, numPartitions=1)
        )
    return start_log.latest()


def await_published(query: StreamingQuery, size_ms: int = WINDOW_MS) -> None:
    """Wait until a processing-time job has published the windows for all currently pending input.

    Does not wait for input that arrives later, so it also returns under continuous traffic.
    """
    called_at = datetime.now(UTC)
    target_offset = None
    read_at = None
    for batch in _batches(query):
        started_at = datetime.fromisoformat(batch["timestamp"])
        source = batch["sources"][0]
        if started_at < called_at:
            continue
        target_offset = (
            target_offset or source.get("latestOffset") or source["endOffset"]
        )
        if read_at is None and _has_reached(source["endOffset"], target_offset):
            read_at = started_at + timedelta(
                milliseconds=batch["durationMs"]["triggerExecution"]
            )
        watermark = batch.get("eventTime", {}).get("watermark")
        if read_at and watermark:
            if datetime.fromisoformat(watermark) >= read_at + timedelta(
                milliseconds=size_ms
            ):
                return


def stop_when_published(query: StreamingQuery, size_ms: int = WINDOW_MS) -> None:
    """Stop a processing-time job once it has published the windows for currently pending input."""
    try:
        await_published(query, size_ms)
    finally:
        stop_between_batches(query, patience_seconds=2)


def _batches(query: StreamingQuery) -> Iterator[dict]:
    """Poll the query while it runs, yielding the latest batch's progress report each time."""
    while not query.awaitTermination(0.1):
        if progress := query.lastProgress:
            yield json.loads(progress.json)


def _has_reached(offset: dict | int | None, target: dict | int | None) -> bool:
    """Return whether ``offset`` has reached ``target``. Both are ints or topic/partition maps."""
    if isinstance(target, dict):
        return all(
            _has_reached((offset or {}).get(key), value)
            for key, value in target.items()
        )
    return target is None or (offset is not None and offset >= target)
