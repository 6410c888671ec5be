"""A receiver that consumes the result queue and the result topic from separate endpoints."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermopeak.defaults import RECEIVER_GROUP, RESULT_ADDRESS, RESULT_TOPIC
from thermopeak.functions.payloads import DATA_BODY
from thermopeak.operators.results import decode_results, format_report_line
from thermopeak.sources.arrival_log import ArrivalLog
from thermopeak.sources.brokers import Broker, kafka_to_messages, kafka_to_records
from thermopeak.sources.feeds import filter_by_address
from thermopeak.sources.tables import Log
from thermopeak.streaming.runner import (
    CATCH_UP,
    StreamConfig,
    read_message_stream,
    read_record_stream,
    run_batches,
)

BROKER_PREFIX = "kafka://"
REPORT_SCHEMA = (
    "feed STRING, partition_id BIGINT, source_id BIGINT, arrived_at TIMESTAMP, "
    "outcome STRING, report_line STRING"
)


def run_result_receiver(
    spark: SparkSession,
    queue_endpoint: str | Broker,
    topic_endpoint: str | Broker,
    output: str,
    checkpoint: str,
    pace: StreamConfig = CATCH_UP,
    address: str = RESULT_ADDRESS,
    topic: str = RESULT_TOPIC,
    group: str = RECEIVER_GROUP,
    queue_config: str | None = None,
    topic_config: str | None = None,
) -> list[StreamingQuery]:
    """Log each maximum from both result feeds once, as shown, malformed or discarded.

    An endpoint is a directory, or ``kafka://host:port`` with its own client configuration file.
    Stored records with a null topic are treated as belonging to ``topic``. The queue is consumed
    once, whereas each consumer ``group`` reads the topic from its own offsets into its own log.
    """
    if broker := _parse_broker_endpoint(queue_endpoint, queue_config):
        messages = kafka_to_messages(broker.subscribe(spark, address))
    else:
        messages = filter_by_address(
            read_message_stream(spark, queue_endpoint, pace), address
        )
    if broker := _parse_broker_endpoint(topic_endpoint, topic_config):
        records = kafka_to_records(broker.subscribe(spark, topic, group))
    else:
        records = read_record_stream(spark, topic_endpoint, pace)
        records = records.filter(F.coalesce("topic", F.lit(topic)) == topic)

    queue_df = messages.withColumns(
        {"feed": F.lit("queue"), "partition_id": F.lit(0).cast("long")}
    )
    topic_df = records.withColumns(
        {
            "feed": F.lit("topic"),
            "message_id": F.col("record_offset"),
            "body_kind": F.lit(DATA_BODY),
            "body_text": F.lit(None).cast("string"),
            "body_bytes": F.col("record_value"),
        }
    )
    return [
        _run_report_stream(deliveries, f"{output}/{name}", f"{checkpoint}/{name}", pace)
        for name, deliveries in zip(_group_folder_names(group), (queue_df, topic_df))
    ]


def read_reports(
    spark: SparkSession, output: str, group: str = RECEIVER_GROUP
) -> DataFrame:
    """Return the union of the receiver's queue log and one consumer group's topic log."""
    queue_log, topic = (
        Log(spark, f"{output}/{name}", REPORT_SCHEMA)
        for name in _group_folder_names(group)
    )
    return queue_log.read().union(topic.read())


def _parse_broker_endpoint(endpoint: str | Broker, config: str | None) -> Broker | None:
    if isinstance(endpoint, Broker):
        return endpoint
    if endpoint.startswith(BROKER_PREFIX):
        return Broker.configured(endpoint.removeprefix(BROKER_PREFIX), config)
    return None


def _group_folder_names(group: str) -> tuple[str, str]:
    """Return the queue and topic directory names for a consumer group.

    Group names are hashed because they may contain arbitrary characters or differ only in case.
    """
    return "queue", f"topic-{hashlib.sha256(group.encode()).hexdigest()[:16]}"


def _run_report_stream(
    deliveries: DataFrame, output: str, checkpoint: str, pace: StreamConfig
) -> StreamingQuery:
    report_log = ArrivalLog(deliveries.sparkSession, output)
    reports = decode_results(deliveries, "feed", "partition_id").select(
        "feed",
        "partition_id",
        F.col("message_id").alias("source_id"),
        "arrived_at",
        "outcome",
        F.when(F.col("outcome") == "shown", format_report_line()).alias("report_line"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_log.add(batch_id, batch_df, once_per=["partition_id", "source_id"])

    return run_batches(reports, process_batch, output, checkpoint, pace)
