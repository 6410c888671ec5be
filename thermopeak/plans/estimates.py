"""Approximate queries based on fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import SOURCE_TOPIC
from thermopeak.functions.times import DAY_MS, HOUR_MS
from thermopeak.operators import sketches
from thermopeak.operators.readings import extract_queue_readings
from thermopeak.session import resolve_work_folder
from thermopeak.sources.feeds import filter_by_topic, read_table
from thermopeak.sources.tables import overwrite_table


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly temperature percentiles, which, unlike the maximum, are robust to a spike."""
    return sketches.estimate_reading_quantiles(
        extract_queue_readings(read_table(spark, data_dir, "queue_messages"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail latency of records per topic and day, to choose how long windows stay open."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "topic_records")
    )


def approx_active_publishers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate hourly and daily distinct publishers per address from stored hourly sketches."""
    hourly_sketches = sketches.build_publisher_sketches(
        read_table(spark, data_dir, "queue_messages")
    )
    stored = overwrite_table(
        hourly_sketches, f"{resolve_work_folder(spark, work_dir)}/publisher_sketches"
    )
    hourly, daily = (
        sketches.active_publishers(stored, period_ms).withColumn("grain", F.lit(grain))
        for grain, period_ms in {"hour": HOUR_MS, "day": DAY_MS}.items()
    )
    return hourly.union(daily).select(
        "address", "grain", "period_start_ms", "active_publishers"
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in each partition of the temperature topic."""
    return sketches.find_heavy_hitters(
        filter_by_topic(read_table(spark, data_dir, "topic_records"), SOURCE_TOPIC)
    )
