"""Batch plans that compute window maxima from stored feeds."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import SOURCE_ADDRESS, TOPIC_WINDOW_MS
from thermopeak.functions.times import SECOND_MS, window_start
from thermopeak.jobs.backfill import backfill_maxima, write_rollups
from thermopeak.jobs.daily_load import load_days
from thermopeak.operators import maxima
from thermopeak.operators.readings import (
    extract_publisher_readings,
    extract_queue_readings,
    extract_sensor_readings,
    extract_topic_readings,
)
from thermopeak.operators.results import compute_overall_max
from thermopeak.session import resolve_work_folder
from thermopeak.sources.feeds import filter_by_address, read_table


def window_max(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the table of five-second maxima from stored queue messages."""
    readings = extract_queue_readings(read_table(spark, data_dir, "queue_messages"))
    return backfill_maxima(readings, f"{resolve_work_folder(spark, work_dir)}/maxima")


def sliding_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maxima over five-second windows that slide every second."""
    return maxima.compute_sliding_window_max(
        extract_queue_readings(read_table(spark, data_dir, "queue_messages"))
    )


def start_aligned_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window maxima as if a live run had started in the first stored message's second."""
    messages = read_table(spark, data_dir, "queue_messages")
    origin = filter_by_address(messages, SOURCE_ADDRESS).agg(
        F.min(window_start("arrived_at", SECOND_MS))
    )
    return maxima.compute_window_max_from_origin(
        extract_queue_readings(messages), origin.scalar()
    )


def hottest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten hottest windows, with the source message and publisher of each."""
    return maxima.find_hottest_windows(
        extract_queue_readings(read_table(spark, data_dir, "queue_messages"))
    )


def max_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write minute, hour and day rollups of each publisher's maxima, and return their union."""
    readings = extract_publisher_readings(read_table(spark, data_dir, "queue_messages"))
    columns = (
        "period_start_ms",
        "max_reading",
        "readings",
        "active_windows",
        "mean_window_max",
    )
    rollups = [
        rollup.select("publisher_id", F.lit(grain).alias("grain"), *columns)
        for grain, rollup in write_rollups(
            readings, resolve_work_folder(spark, work_dir)
        ).items()
    ]
    return functools.reduce(DataFrame.union, rollups)


def keyed_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's maximum per topic window, with the original text of that reading."""
    readings = extract_sensor_readings(read_table(spark, data_dir, "topic_records"))
    windows = maxima.keyed_window_max(readings, TOPIC_WINDOW_MS)
    return maxima.with_window_end(windows, TOPIC_WINDOW_MS).select(
        "sensor_key", "window_start_ms", "window_end_ms", "max_reading", "max_text"
    )


def max_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog of each sensor's running window maximum, one update per stored record."""
    readings = extract_sensor_readings(read_table(spark, data_dir, "topic_records"))
    return maxima.max_changelog(readings, TOPIC_WINDOW_MS).select(
        "partition_id",
        "record_offset",
        "sensor_key",
        "window_start_ms",
        "max_reading",
        "max_text",
    )


def incremental_max_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the topic into a table of sensor maxima day by day, and return each load's changes."""
    readings = extract_sensor_readings(read_table(spark, data_dir, "topic_records"))
    return load_days(readings, resolve_work_folder(spark, work_dir))


def all_installations_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum per topic window across the local and remote installations."""
    readings = extract_topic_readings(read_table(spark, data_dir, "topic_records"))
    local_maxima = maxima.window_max(
        readings, size_ms=TOPIC_WINDOW_MS, time="record_ts"
    )
    return compute_overall_max(
        local_maxima, read_table(spark, data_dir, "remote_updates")
    )
