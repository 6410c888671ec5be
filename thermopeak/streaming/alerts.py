"""Per-publisher queue monitoring: record highs, overheating, rapid rises, sessions and silence."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import SOURCE_ADDRESS, WINDOW_MS
from thermopeak.functions.times import HOUR_MS, MICROS_PER_MS, SECOND_MS, utc_day
from thermopeak.operators.alerts import (
    RAISED,
    find_alert_transitions,
    find_alert_triggers,
    rapid_rises,
    find_record_highs,
)
from thermopeak.operators.intervals import merge_events
from thermopeak.operators.readings import (
    drop_anonymous,
    extract_publisher_readings,
    extract_queue_readings,
)
from thermopeak.operators.repeats import deduplicate_messages
from thermopeak.operators.zones import join_publisher_zones
from thermopeak.session import materialize
from thermopeak.sources.feeds import filter_by_address, read_feed
from thermopeak.sources.schemas import MESSAGE_ORDER
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming.closed_windows import WindowJob, run_closed_windows
from thermopeak.streaming.in_order import BatchStats, OrderedJob, run_in_order
from thermopeak.streaming.runner import CATCH_UP, StreamConfig, read_message_stream

RISE_SCHEMA = "publisher_id BIGINT, window_start_ms BIGINT, previous_max INT, max_reading INT, rise BIGINT"


def _get_max_per_publisher(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each publisher's highest row when ordered by those columns."""
    max_rows = df.groupBy("publisher_id").agg(
        F.max(F.struct(*columns)).alias("greatest")
    )
    return max_rows.select("publisher_id", "greatest.*")


def _to_point_intervals(df: DataFrame) -> DataFrame:
    """Add a zero-length interval at each row's arrival time."""
    return df.withColumns(dict.fromkeys(("start", "end"), F.unix_micros("arrived_at")))


def run_record_highs(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
) -> StreamingQuery:
    """Log each reading that sets a new maximum for its publisher and UTC day."""

    def process_batch(df: DataFrame, stats: BatchStats) -> tuple[DataFrame, DataFrame]:
        highs = find_record_highs(df).filter(~F.col("carried"))
        columns = (
            "message_id",
            "publisher_id",
            "utc_day",
            "max_reading",
            "previous_max",
        )
        current_day_readings = df.filter(utc_day("arrived_at") == utc_day(stats.now))
        return (
            highs.withColumnRenamed("reading", "max_reading").select(*columns),
            _get_max_per_publisher(current_day_readings, "reading", *MESSAGE_ORDER),
        )

    readings = extract_publisher_readings(
        read_message_stream(spark, source, pace), address
    )
    job = OrderedJob("queue_messages", process_batch, Log(spark, output).append)
    return run_in_order(readings, job, source, output, checkpoint, pace)


def run_overheat_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    publishers: str,
    zones: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    clear_margin: int = 3,
) -> StreamingQuery:
    """Log an alert above a zone's limit, and clear it ``clear_margin`` degrees below the limit.

    The publisher and zone lookup tables are reloaded every batch, so changes need no restart.
    """

    def prepare(batch: DataFrame) -> DataFrame:
        publisher_zones = join_publisher_zones(
            read_feed(spark, publishers, "publishers"), read_feed(spark, zones, "zones")
        )
        return find_alert_triggers(batch, publisher_zones, clear_margin)

    def process_batch(df: DataFrame, stats: BatchStats) -> tuple[DataFrame, DataFrame]:
        transitions = (
            find_alert_transitions(df).filter(~F.col("carried")).drop("carried")
        )
        latest_states = _get_max_per_publisher(df, *MESSAGE_ORDER, "alert")
        return transitions, latest_states.filter(F.col("alert") == RAISED)

    readings = extract_publisher_readings(
        read_message_stream(spark, source, pace), address
    )
    job = OrderedJob(
        "queue_messages", process_batch, Log(spark, output).append, prepare
    )
    return run_in_order(readings, job, source, output, checkpoint, pace)


def run_rapid_rises(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    size_ms: int = WINDOW_MS,
    min_rise: int = 10,
    close_last_window: bool = False,
) -> StreamingQuery:
    """Log a warning when a publisher's maximum rises sharply between consecutive windows."""
    readings = extract_queue_readings(read_message_stream(spark, source, pace), address)
    find_rises = partial(rapid_rises, min_rise=min_rise, size_ms=size_ms)
    job = WindowJob(
        size_ms, ["publisher_id"], {"reading": F.max}, find_rises, looks_back=1
    )
    return run_closed_windows(
        readings, job, source, output, checkpoint, pace, close_last_window
    )


def read_rapid_rises(spark: SparkSession, output: str) -> DataFrame:
    """Read the warnings written by ``run_rapid_rises``."""
    return Log(spark, output, RISE_SCHEMA).read()


def run_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    gap_ms: int = 30 * SECOND_MS,
) -> StreamingQuery:
    """Maintain a table of each publisher's sessions, including open ones.

    An inactivity gap longer than ``gap_ms`` ends a session.
    """
    table = Table(spark, output)
    gap_us = gap_ms * MICROS_PER_MS

    def prepare(batch: DataFrame) -> DataFrame:
        return _to_point_intervals(batch).withColumn("readings", F.lit(1))

    def process_batch(df: DataFrame, stats: BatchStats) -> tuple[DataFrame, DataFrame]:
        deduped = deduplicate_messages(df.filter(~F.col("carried"))).unionByName(
            df.filter("carried")
        )
        sessions = materialize(
            merge_events(
                deduped, ["publisher_id"], gap_us, readings=F.sum, reading=F.max
            )
        )
        return sessions, sessions.filter(
            F.col("end") + gap_us >= F.unix_micros(stats.now)
        )

    def upsert_sessions(batch_id: int, sessions: DataFrame) -> None:
        updates = sessions.withColumns(
            {
                "started_at": F.timestamp_micros("start"),
                "ended_at": F.timestamp_micros("end"),
                "max_reading": F.col("reading"),
            }
        )
        # These values never decrease within a session, so the maximum is also the latest.
        aggregations = dict.fromkeys(("ended_at", "readings", "max_reading"), F.max)
        table.merge(batch_id, updates, ["publisher_id", "started_at"], aggregations)

    readings = extract_publisher_readings(
        read_message_stream(spark, source, pace), address
    )
    job = OrderedJob("queue_messages", process_batch, upsert_sessions, prepare)
    return run_in_order(readings, job, source, output, checkpoint, pace)


def run_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = SOURCE_ADDRESS,
    silence_ms: int = 6 * HOUR_MS,
) -> StreamingQuery:
    """Log an alert once other messages advance stream time past a publisher's silence timeout."""
    silence_us = silence_ms * MICROS_PER_MS

    def process_batch(df: DataFrame, stats: BatchStats) -> tuple[DataFrame, DataFrame]:
        sessions = materialize(merge_events(df, ["publisher_id"], silence_us))
        due_at = F.timestamp_micros(F.col("end") + silence_us)
        alerts = sessions.filter(due_at < stats.now).select(
            "publisher_id",
            F.timestamp_micros("end").alias("last_seen"),
            due_at.alias("due_at"),
        )
        return alerts, sessions.filter(due_at >= stats.now)

    messages = drop_anonymous(
        filter_by_address(read_message_stream(spark, source, pace), address)
    )
    events = _to_point_intervals(messages.select("publisher_id", *MESSAGE_ORDER))
    job = OrderedJob("queue_messages", process_batch, Log(spark, output).append)
    return run_in_order(events, job, source, output, checkpoint, pace)
