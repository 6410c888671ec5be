"""End-to-end plans for the topic job, including late record handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import RETENTION_MS, SOURCE_TOPIC, TOPIC_WINDOW_MS, WINDOW_MS
from thermopeak.operators.lateness import (
    find_expired_readings,
    compute_retention_losses,
)
from thermopeak.operators.readings import extract_topic_readings
from thermopeak.operators.results import decode_updates, printable_record_columns
from thermopeak.plans.places import Places
from thermopeak.sources.feeds import filter_by_topic, read_table, table_path
from thermopeak.sources.replay import find_peak_traffic_time, replay_deliveries
from thermopeak.sources.tables import Log, Table
from thermopeak.streaming import topic_max
from thermopeak.streaming.takeover import run_takeover

RETENTION_CHOICES_SECONDS = (0, 60, 600, 3_600, 86_400)


def topic_max_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic, and return the update published for each reading not dropped as late."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    topic_max.run_topic_max(spark, source, paths.output, paths.checkpoint)
    return (
        Log(spark, paths.output)
        .read()
        .select("partition_id", "record_offset", *printable_record_columns())
    )


def stream_max_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the topic job keyed by sensor, and decode its updates."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    topic_max.run_topic_max(
        spark, source, paths.output, paths.checkpoint, per_sensor=True
    )
    return decode_updates(Log(spark, paths.output).read()).select(
        "partition_id",
        "record_offset",
        "source_key",
        "window_start_ms",
        "update_no",
        "value_text",
    )


def topic_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all updates, consume them, and return each window's latest value."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    topic_max.run_topic_round_trip(spark, source, paths.output, paths.checkpoint)
    return topic_max.read_consumed(spark, f"{paths.output}/latest")


def topic_max_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stop the topic job at peak traffic, resume it, and rerun it with no new input."""
    paths = Places.under(spark, work_dir)
    records = filter_by_topic(
        read_table(spark, data_dir, "topic_records"), SOURCE_TOPIC
    )
    for _ in replay_deliveries(records, paths.inbox, [find_peak_traffic_time(records)]):
        topic_max.run_topic_max(spark, paths.inbox, paths.output, paths.checkpoint)
    topic_max.run_topic_max(spark, paths.inbox, paths.output, paths.checkpoint)
    return decode_updates(Log(spark, paths.output).read()).select(
        "partition_id",
        "record_offset",
        "window_start_ms",
        "update_no",
        F.col("value_text").cast("int").alias("max_reading"),
    )


def late_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each sensor's window maxima, updating them with records up to a day late."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    topic_max.run_late_updates(spark, source, paths.output, paths.checkpoint)
    return topic_max.read_late_updates(spark, paths.output)


def stream_closed_window_max(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit final five-second maxima by event time, after waiting ten minutes for late records."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    topic_max.run_closed_window_max(spark, source, paths.output, paths.checkpoint)
    return Log(spark, paths.output).read()


def resume_from_offsets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume from the stopped consumer group's offsets, and return the remaining records' maxima."""
    source = table_path(data_dir, "topic_records")
    paths = Places.under(spark, work_dir)
    run_takeover(
        spark,
        source,
        paths.output,
        paths.checkpoint,
        table_path(data_dir, "offset_commits"),
    )
    return Table(spark, f"{paths.output}/maxima").read()


def expired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records the topic job drops as too late, and flag those that would affect the result."""
    readings = extract_topic_readings(read_table(spark, data_dir, "topic_records"))
    return find_expired_readings(readings, TOPIC_WINDOW_MS, RETENTION_MS)


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the loss of readings and five-second maxima for each candidate retention period."""
    readings = extract_topic_readings(read_table(spark, data_dir, "topic_records"))
    return compute_retention_losses(readings, WINDOW_MS, RETENTION_CHOICES_SECONDS)
