"""Run the queue and topic max jobs and their receiver on the transport set by the environment."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.defaults import RESULT_ADDRESS, RESULT_TOPIC
from thermopeak.functions.payloads import parse_reading
from thermopeak.plans.places import Places
from thermopeak.sources import brokers
from thermopeak.sources.feeds import table_path
from thermopeak.sources.tables import Log
from thermopeak.streaming.clocks import stop_when_published
from thermopeak.streaming.live import run_live_queue_max, run_live_topic_max
from thermopeak.streaming.queue_max import read_results, run_queue_max
from thermopeak.streaming.receivers import read_reports, run_result_receiver
from thermopeak.streaming.runner import CATCH_UP
from thermopeak.streaming.topic_max import run_topic_max

logger = logging.getLogger(__name__)


def live_broker_max_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    close_last_window: bool = True,
) -> DataFrame:
    """Run both jobs until they catch up with the brokers, and summarize the published results.

    If no brokers are configured in the environment, the jobs read the stored feeds and write to
    directories. The ``transport`` column reports which mode was used. In file-based mode, disable
    ``close_last_window`` if a later run may add readings to that window.
    """
    paths = Places.under(spark, work_dir)
    if brokers.resolve_topic_broker():
        transport = "kafka"
        published = _run_with_brokers(spark, paths)
    else:
        logger.warning(
            "The environment names no brokers; using the feeds in %s", data_dir
        )
        transport = "folders"
        published = _run_with_folders(spark, data_dir, paths, close_last_window)
    return (
        published.toDF("destination", "payload")
        .groupBy(F.lit(transport).alias("transport"), "destination")
        .agg(
            F.count("*").alias("results"),
            F.max(parse_reading(F.col("payload").cast("string"))).alias("max_reading"),
        )
    )


def broker_receiver_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the result queue and the result topic, and report every maximum received.

    Each feed is read from its broker if the environment configures one, or else from ``data_dir``.
    """
    paths = Places.under(spark, work_dir)
    queue_source = brokers.resolve_queue_broker() or table_path(
        data_dir, "queue_messages"
    )
    topic_source = brokers.resolve_topic_broker() or table_path(
        data_dir, "remote_updates"
    )
    run_result_receiver(
        spark, queue_source, topic_source, paths.output, paths.checkpoint
    )
    return read_reports(spark, paths.output).drop("arrived_at")


def _run_with_brokers(spark: SparkSession, at: Places) -> DataFrame:
    """Run both jobs concurrently until each has processed its backlog."""
    queue_query = run_live_queue_max(spark, f"{at.checkpoint}/live_queue")
    try:
        run_live_topic_max(spark, f"{at.checkpoint}/live_topic", pace=CATCH_UP)
        stop_when_published(queue_query)
    finally:
        queue_query.stop()
    messages = brokers.resolve_queue_broker().read(spark, RESULT_ADDRESS)
    return messages.union(
        brokers.resolve_topic_broker().read(spark, RESULT_TOPIC)
    ).select("topic", "value")


def _run_with_folders(
    spark: SparkSession, data_dir: str, at: Places, close_last_window: bool
) -> DataFrame:
    messages_path = f"{at.output}/messages"
    records_path = f"{at.output}/records"
    run_queue_max(
        spark,
        table_path(data_dir, "queue_messages"),
        messages_path,
        f"{at.checkpoint}/queue",
        close_last_window=close_last_window,
    )
    run_topic_max(
        spark,
        table_path(data_dir, "topic_records"),
        records_path,
        f"{at.checkpoint}/topic",
    )
    queue_results = read_results(spark, messages_path).select("address", "body_bytes")
    return queue_results.union(
        Log(spark, records_path).read().select("topic", "record_value")
    )
