"""Streaming jobs for per-record window maximum updates and variants with the same late-data rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import (
    RESULT_TOPIC,
    RETENTION_MS,
    SOURCE_TOPIC,
    TOPIC_WINDOW_MS,
    WINDOW_MS,
)
from thermopeak.functions.folds import build_aggregations
from thermopeak.functions.times import MINUTE_MS, window_start
from thermopeak.operators.lateness import flag_late_readings, is_past_deadline
from thermopeak.operators.maxima import (
    max_candidate_struct,
    max_changelog,
    unpack_max_struct,
)
from thermopeak.operators.readings import (
    rekey,
    extract_sensor_readings,
    extract_topic_readings,
)
from thermopeak.operators.repeats import count_distinct_ids
from thermopeak.operators.results import encode_updates, decode_valid_updates
from thermopeak.operators.slices import SamplingSource
from thermopeak.session import materialize
from thermopeak.sources.feeds import TOPIC_FOLDER, filter_by_topic, with_topic_folder
from thermopeak.sources.schemas import RECORD_IDENTITY, RECORD_ORDER
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming.in_order import BatchStats, OrderedJob, run_in_order
from thermopeak.streaming.runner import (
    CATCH_UP,
    StreamConfig,
    read_record_stream,
    run_batches,
)

CONSUMED_SCHEMA = "source_key STRING, window_start_ms BIGINT, updates BIGINT, latest STRUCT<value_text: STRING>"


def build_window_updates(
    readings: DataFrame,
    result_topic: str,
    size_ms: int,
    sampling_source: SamplingSource | None = None,
) -> DataFrame:
    """Build one result record per new reading.

    A maximum carried over in state counts as itself plus the ``others`` compacted into it.
    """
    changelog = max_changelog(readings, size_ms, 1 + F.col("others"), sampling_source)
    return encode_updates(changelog.filter(~F.col("carried")), result_topic).select(
        "topic", "record_key", "record_value", "record_ts", *RECORD_ORDER, "update_no"
    )


def compact_window_state(readings: DataFrame, size_ms: int) -> DataFrame:
    """Compact each sensor's window to its maximum reading and a count of the rest, ``others``.

    Each row keeps the window's latest ``record_ts`` so that stream time can also be restored.
    """
    candidates = readings.select(
        "*", window_start("record_ts", size_ms), max_candidate_struct().alias("winner")
    )
    agg_funcs = dict.fromkeys(("winner", "record_ts", "others"), F.max)
    windows = count_distinct_ids(
        candidates, ["sensor_key", "window_start_ms"], RECORD_IDENTITY, **agg_funcs
    )
    other_count = (F.col("others") + F.col("count") - 1).alias("others")
    return windows.select("sensor_key", "winner.*", "record_ts", other_count)


def run_topic_max(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    topic: str = SOURCE_TOPIC,
    result_topic: str = RESULT_TOPIC,
    size_ms: int = TOPIC_WINDOW_MS,
    retention_ms: int = RETENTION_MS,
    per_sensor: bool = False,
    strict: bool = False,
) -> StreamingQuery:
    """Publish the running maximum of each reading's window under a windowed key.

    All sensors share one key unless ``per_sensor`` is set. Each result record keeps the partition,
    offset and timestamps of its input reading. ``strict`` fails the job on a malformed value.
    """
    records = read_record_stream(spark, source, pace)
    if per_sensor:
        readings = extract_sensor_readings(records, topic, strict)
    else:
        readings = rekey(extract_topic_readings(records, topic, strict))
    result_log = Log(spark, output)

    def write_batch(batch_id: int, updates: DataFrame) -> None:
        result_log.append(batch_id, with_topic_folder(updates), [TOPIC_FOLDER])

    def process_batch(
        batch: DataFrame, stats: BatchStats
    ) -> tuple[DataFrame, DataFrame]:
        flagged = flag_late_readings(
            batch, size_ms, (stats.rows, stats.span_ms), expired=retention_ms
        )
        unexpired = flagged.filter(~F.col("expired"))
        sampling_source = SamplingSource(batch, stats.rows)
        retained = batch.filter(~is_past_deadline(stats.clock, size_ms, retention_ms))
        return build_window_updates(
            unexpired, result_topic, size_ms, sampling_source
        ), compact_window_state(retained, size_ms)

    job = OrderedJob("topic_records", process_batch, write_batch)
    readings = readings.withColumn("others", F.lit(0))
    return run_in_order(readings, job, source, output, checkpoint, pace)


def run_update_consumer(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    topic: str = RESULT_TOPIC,
) -> StreamingQuery:
    """Maintain a table of each window's ``latest`` update and update count from the topic job."""
    records = filter_by_topic(read_record_stream(spark, source, pace), topic)
    return consume_updates(records, RECORD_ORDER, output, checkpoint, pace)


def consume_updates(
    records: DataFrame,
    order_cols: Sequence[str],
    output: str,
    checkpoint: str,
    pace: StreamConfig,
) -> StreamingQuery:
    """Merge streamed result records into a table, keeping each window's latest by ``order_cols``."""
    table = Table(records.sparkSession, output)
    merge_keys = ["source_key", "window_start_ms"]
    updates = decode_valid_updates(records).select(
        *merge_keys,
        F.struct(*order_cols, "value_text").alias("latest"),
        F.lit(1).alias("updates"),
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch, merge_keys, {"latest": F.max, "updates": F.sum})

    return run_batches(updates, merge_batch, output, checkpoint, pace)


def read_consumed(spark: SparkSession, output: str) -> DataFrame:
    """Read the current rows of the table maintained by ``run_update_consumer``."""
    windows = Table(spark, output, CONSUMED_SCHEMA).read()
    return windows.select(
        "source_key",
        "window_start_ms",
        "updates",
        F.col("latest.value_text").alias("max_text"),
    )


def run_topic_round_trip(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
) -> list[StreamingQuery]:
    """Run the topic job into ``output/published`` and its consumer into ``output/latest``."""
    published_path = f"{output}/published"
    return [
        run_topic_max(spark, source, published_path, f"{checkpoint}/max", pace),
        run_update_consumer(
            spark, published_path, f"{output}/latest", f"{checkpoint}/consumer", pace
        ),
    ]


def run_late_updates(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    topic: str = SOURCE_TOPIC,
    size_ms: int = TOPIC_WINDOW_MS,
    retention_ms: int = RETENTION_MS,
) -> StreamingQuery:
    """Maintain a table of per-sensor window maxima, applying late readings until a window expires.

    The job's state holds only the reading that determines stream time. Readings for an expired
    window are dropped before the merge, so that window is not loaded again.
    """
    table = Table(spark, output)

    def process_batch(
        batch: DataFrame, stats: BatchStats
    ) -> tuple[DataFrame, DataFrame]:
        count_and_span = (stats.rows, stats.span_ms)
        flagged = flag_late_readings(
            batch, size_ms, count_and_span, late=0, expired=retention_ms
        )
        candidates = flagged.filter(~F.col("expired") & ~F.col("carried")).select(
            "sensor_key",
            window_start("record_ts", size_ms),
            max_candidate_struct().alias("winner"),
            F.col("late").cast("long").alias("late_readings"),
        )
        # Only late readings are counted, so only they need deduplication.
        is_late = F.col("late_readings") > 0
        updates = candidates.filter(~is_late).union(
            candidates.filter(is_late).distinct()
        )
        return updates, batch.orderBy(F.desc("record_ts")).limit(1)

    def merge_batch(batch_id: int, updates: DataFrame) -> None:
        merge_keys = ["sensor_key", "window_start_ms"]
        agg_funcs = {"winner": F.max, "late_readings": F.sum}
        table.merge(batch_id, updates, merge_keys, agg_funcs)

    readings = extract_sensor_readings(read_record_stream(spark, source, pace), topic)
    job = OrderedJob("topic_records", process_batch, merge_batch)
    return run_in_order(readings, job, source, output, checkpoint, pace)


def read_late_updates(spark: SparkSession, output: str) -> DataFrame:
    """Read the current rows of the table maintained by ``run_late_updates``."""
    return unpack_max_struct(Table(spark, output).read()).select(
        "sensor_key", "window_start_ms", "max_reading", "max_text", "late_readings"
    )


def run_closed_window_max(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    topic: str = SOURCE_TOPIC,
    size_ms: int = WINDOW_MS,
    wait_ms: int = 10 * MINUTE_MS,
) -> StreamingQuery:
    """Append one final maximum per event-time window after a grace period for late readings."""

    def process_batch(
        batch: DataFrame, stats: BatchStats
    ) -> tuple[DataFrame, DataFrame]:
        accepted_readings = (
            flag_late_readings(
                batch, size_ms, (stats.rows, stats.span_ms), overdue=wait_ms
            )
            .filter(~F.col("overdue") & ~F.col("carried"))
            .withColumn("window_start_ms", window_start("record_ts", size_ms))
        )
        agg_funcs = {"reading": F.max, "record_ts": F.max, "arrived_at": F.min}
        new_aggregates = count_distinct_ids(
            accepted_readings, ["window_start_ms"], RECORD_IDENTITY, **agg_funcs
        )
        windows = materialize(
            new_aggregates.unionByName(
                batch.filter("carried"), allowMissingColumns=True
            )
            .groupBy("window_start_ms")
            .agg(*build_aggregations({"count": F.sum, **agg_funcs}))
        )
        is_closed = is_past_deadline(stats.clock, size_ms, wait_ms)
        final_maxima = windows.filter(is_closed).select(
            "window_start_ms",
            F.col("reading").alias("max_reading"),
            F.col("count").alias("readings"),
        )
        return final_maxima, windows.filter(~is_closed)

    readings = extract_topic_readings(read_record_stream(spark, source, pace), topic)
    numeric_readings = readings.drop("sensor_key", "payload_text")
    job = OrderedJob("topic_records", process_batch, Log(spark, output).append)
    return run_in_order(numeric_readings, job, source, output, checkpoint, pace)
