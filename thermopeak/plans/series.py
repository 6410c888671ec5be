"""Plans for time series analysis of each publisher's readings."""

from pyspark.sql import DataFrame, SparkSession

from thermopeak.operators import series
from thermopeak.operators.readings import (
    extract_publisher_readings,
    extract_queue_readings,
)
from thermopeak.sources.feeds import read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_publisher_readings(read_table(spark, data_dir, "queue_messages"))


def trailing_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publisher's trailing five-second maximum for each reading."""
    return series.trailing_max(_load_readings(spark, data_dir))


def filled_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's five-second maxima, forward-filling gaps of up to a minute."""
    return series.forward_fill_window_max(_load_readings(spark, data_dir))


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics alongside the maximum for each publisher and minute."""
    return series.compute_window_stats(_load_readings(spark, data_dir))


def despiked_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-second maxima with isolated spikes removed, alongside the raw maxima."""
    return series.compute_despiked_window_max(
        extract_queue_readings(read_table(spark, data_dir, "queue_messages"))
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor repeated the same value, which could mask a real maximum."""
    return series.find_stuck_runs(_load_readings(spark, data_dir))
