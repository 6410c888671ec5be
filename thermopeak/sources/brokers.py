"""Kafka source and sink adapters that use the same schemas as the file-based feeds.

Requires Spark's ``spark-sql-kafka-0-10`` package. Queues are accessed through a bridge that maps
each address to a topic, since Spark has no AMQP or MQTT connector.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.functions.payloads import DATA_BODY

RECORDS_PER_BATCH = 1_000_000
UPDATE_HEADER = "update_no"


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster's bootstrap ``servers`` and client ``settings``, such as SASL or TLS."""

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, servers: str, path: str | None = None) -> "Broker":
        """Create a broker with settings from the file at ``path``, one ``name=value`` per line."""
        lines = map(
            str.strip, Path(path).read_text("utf-8").splitlines() if path else []
        )
        pairs = (
            line.partition("=") for line in lines if line and not line.startswith("#")
        )
        return cls(servers, {name.strip(): value.strip() for name, _, value in pairs})

    def options(self, group: str | None = None) -> dict[str, str]:
        """Return the connection options for Spark's Kafka source and sink."""
        settings = {**self.settings, "bootstrap.servers": self.servers}
        settings |= {"group.id": group} if group else {}
        return {
            f"kafka.{name.removeprefix('kafka.')}": value
            for name, value in settings.items()
        }

    def subscribe(
        self, spark: SparkSession, topic: str, group: str | None = None
    ) -> DataFrame:
        """Stream a topic, starting from the earliest offset on the first run."""
        return spark.readStream.format("kafka").load(
            subscribe=topic,
            startingOffsets="earliest",
            includeHeaders=True,
            maxOffsetsPerTrigger=RECORDS_PER_BATCH,
            minPartitions=spark.sparkContext.defaultParallelism,
            **self.options(group),
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all records currently in a topic as a batch."""
        return spark.read.format("kafka").load(subscribe=topic, **self.options())

    def send(self, df: DataFrame) -> None:
        """Publish rows with at-least-once delivery. A failed send fails the batch for a retry."""
        df.write.format("kafka").options(**self.options()).save()


def resolve_topic_broker(env: Mapping[str, str] = os.environ) -> Broker | None:
    """Resolve the broker from ``KAFKA_BOOTSTRAP_SERVERS`` or the Kubernetes service ``kafka``."""
    servers = env.get("KAFKA_BOOTSTRAP_SERVERS")
    if not servers and (host := env.get("KAFKA_SERVICE_HOST")):
        servers = f"{host}:{env.get('KAFKA_SERVICE_PORT', 9092)}"
    return (
        Broker.configured(servers, env.get("KAFKA_CLIENT_CONFIG")) if servers else None
    )


def resolve_queue_broker(env: Mapping[str, str] = os.environ) -> Broker | None:
    """Resolve the queue broker from the environment, falling back to the topic broker."""
    if servers := env.get("QUEUE_BOOTSTRAP_SERVERS"):
        return Broker.configured(servers, env.get("QUEUE_CLIENT_CONFIG"))
    return resolve_topic_broker(env)


def kafka_to_records(kafka_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert Kafka source rows to topic records, with the batch timestamp as arrival time."""
    return kafka_df.select(
        F.col("offset").alias("record_offset"),
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("timestamp").alias("record_ts"),
        F.current_timestamp().alias("arrived_at"),
        *extra_columns,
    )


def kafka_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows from a bridged queue to anonymous messages with data bodies."""
    offset_bits = 48
    message_id = F.shiftleft(F.col("partition").cast("long"), offset_bits) + F.col(
        "offset"
    )
    return kafka_df.select(
        message_id.alias("message_id"),
        F.col("topic").alias("address"),
        F.current_timestamp().alias("arrived_at"),
        F.lit(None).cast("long").alias("publisher_id"),
        F.lit(DATA_BODY).alias("body_kind"),
        F.lit(None).cast("string").alias("body_text"),
        F.col("value").alias("body_bytes"),
    )


def updates_to_kafka(updates: DataFrame, preserve_order: bool = False) -> DataFrame:
    """Convert a micro-batch of result records to rows for the Kafka sink.

    Tasks send in parallel, and a header carries each update's per-key sequence number. Kafka only
    preserves a key's order if a single producer sends it. ``preserve_order`` ensures this at the
    cost of sending each key from one task, whose load is bounded by ``RECORDS_PER_BATCH``.
    """
    if preserve_order:
        updates = updates.repartition("record_key").sortWithinPartitions(
            "record_key", "update_no"
        )
    update_no = F.col("update_no").cast("string").cast("binary")
    header = F.struct(F.lit(UPDATE_HEADER).alias("key"), update_no.alias("value"))
    return updates.select(
        "topic",
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        F.array(header).alias("headers"),
    )


def parse_update_number() -> Column:
    """Parse ``update_no`` from a Kafka record's headers, returning null if it is missing."""
    header = F.get(F.filter("headers", lambda h: h["key"] == UPDATE_HEADER), 0)
    return header["value"].cast("string").try_cast("long").alias("update_no")


def messages_to_kafka(messages: DataFrame) -> DataFrame:
    """Convert a micro-batch of result messages, one per closed window, to Kafka sink rows."""
    return (
        messages.repartition("address")
        .sortWithinPartitions("address", "message_id")
        .select(F.col("address").alias("topic"), F.col("body_bytes").alias("value"))
    )
