"""Audits of the senders, brokers and consumers that the maxima depend on."""

from pyspark.sql import DataFrame, SparkSession

from thermopeak.defaults import SOURCE_ADDRESS, SOURCE_TOPIC
from thermopeak.operators import offsets, series, traffic
from thermopeak.operators.readings import (
    drop_anonymous,
    extract_publisher_readings,
    extract_sensor_readings,
)
from thermopeak.operators.results import find_regressions
from thermopeak.sources.feeds import filter_by_address, filter_by_topic, read_table


def address_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly traffic per address, exposing messages sent to undeclared addresses."""
    messages = read_table(spark, data_dir, "queue_messages")
    return traffic.summarize_address_traffic(
        messages, read_table(spark, data_dir, "addresses")
    )


def publisher_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message validity per publisher, including inactive and unregistered publishers."""
    messages = read_table(spark, data_dir, "queue_messages")
    return traffic.publisher_health(messages, read_table(spark, data_dir, "publishers"))


def skipped_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sends that publishers skipped per hour, a sign that their send queues were full."""
    messages = filter_by_address(
        read_table(spark, data_dir, "queue_messages"), SOURCE_ADDRESS
    )
    return series.count_skipped_ticks(drop_anonymous(messages))


def sensor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sensor delays to find clock skew or late uploads that put records in the wrong window."""
    return traffic.compute_clock_skew(
        filter_by_topic(read_table(spark, data_dir, "topic_records"), SOURCE_TOPIC)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether queue and topic maxima match for sensors that publish to both."""
    return traffic.reconcile_feeds(
        extract_publisher_readings(read_table(spark, data_dir, "queue_messages")),
        extract_sensor_readings(read_table(spark, data_dir, "topic_records")),
        read_table(spark, data_dir, "publishers"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition, where a maximum may have been lost."""
    return offsets.offset_gaps(read_table(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit."""
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_lag(commits, read_table(spark, data_dir, "topic_records"))


def strict_stop_points(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find where a malformed number would halt each partition; ``strict`` fails on it instead."""
    return offsets.find_stop_offsets(
        read_table(spark, data_dir, "topic_records"), strict
    )


def changelog_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in the running maxima from other deployments, which indicate state loss."""
    return find_regressions(read_table(spark, data_dir, "remote_updates"))
